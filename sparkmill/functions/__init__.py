"""Column expressions shared by the operators. All are built-in Spark SQL expressions (no Python UDFs)."""

from sparkmill.functions.fields import (field, fail_unless, split_fields, strict_decimal, strict_integer,
                                        strip_trailing)
from sparkmill.functions.text import TOKEN_PATTERN, tokens, utf16_length
from sparkmill.functions.times import minutes_between, parse_timestamp
from sparkmill.functions.crypto import aes_base64, check_aes_key

__all__ = [
    "field", "fail_unless", "split_fields", "strict_decimal", "strict_integer", "strip_trailing",
    "TOKEN_PATTERN", "tokens", "utf16_length", "minutes_between", "parse_timestamp",
    "aes_base64", "check_aes_key",
]
