"""Column encryption for de-identification.

AES in ECB mode with PKCS#7 padding, Base64 encoded, computed by Spark's built-in ``aes_encrypt`` inside
generated code. ECB maps equal values to equal ciphertexts (so joins and counts on encrypted columns still
work, but value frequencies leak), and a literal key is visible in query plans and logs: pass keys from a
secret store and do not log plans of encryption jobs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AES_KEY_BYTES = (16, 24, 32)


def check_aes_key(key: str | bytes) -> bytes:
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) not in AES_KEY_BYTES:
        raise ValueError(f"AES keys are 16, 24 or 32 bytes long, not {len(raw)}")
    return raw


def aes_base64(col: Column, key: str | bytes) -> Column:
    """Base64 text, without line breaks, of the UTF-8 bytes of ``col`` encrypted with AES/ECB/PKCS#7."""
    raw = check_aes_key(key)
    cipher = F.aes_encrypt(col.cast("string"), F.lit(raw), F.lit("ECB"), F.lit("PKCS"))
    # base64() wraps its output every 76 characters; records must stay on one line.
    return F.regexp_replace(F.base64(cipher), "[\r\n]", "")


def aes_decrypt_base64(col: Column, key: str | bytes) -> Column:
    """Inverse of ``aes_base64``: the original text."""
    raw = check_aes_key(key)
    return F.aes_decrypt(F.unbase64(col), F.lit(raw), F.lit("ECB"), F.lit("PKCS")).cast("string")
