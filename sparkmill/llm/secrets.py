"""Secrets in texts: known forms by pattern, others by tests of randomness."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmill.llm.tables import Scratch, read_rows
from sparkmill.llm.words import Texts, slices

ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
KEYWORDS = (b"passw", b"secret", b"token", b"api_key", b"apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

#: Alphabets in which keys are written, smallest first: hexadecimal, letters, base 32, letters and digits, base 64.
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
             "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdefghijklmnopqrstuvwxyz",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
             "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
             "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
             "-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz")
#: Letters and digits, base 64, and base 64 for addresses: what may stand between the ends of one key.
PARTS = tuple(re.compile(p) for p in (r"[A-Za-z0-9]{20,}", r"[A-Za-z0-9+/]{20,}", r"[A-Za-z0-9_-]{20,}"))
#: Letters from frequent to rare in texts of European languages.
BY_USE = "eainrtosldcumhgpbfvkwzyjxq"
LEAST = 20
STEPS = 4
IN_KEY = np.zeros(256, dtype=bool)
IN_KEY[[ord(c) for c in set("".join(ALPHABETS))]] = True

SPANS = "array<struct<start:long,kind:int,end:long>>"


def normal_tail(z: np.ndarray) -> np.ndarray:
    """Chance of a standard normal beyond z."""
    from math import erfc
    return np.array([erfc(x / 2 ** 0.5) / 2 for x in np.atleast_1d(z)])


def usage(alphabet: str) -> np.ndarray:
    """How common each character is in words, with mean 0 and variance 1 over the alphabet; digits count as average."""
    ranks = np.array([BY_USE.find(c) for c in alphabet.lower()], dtype=float)
    letters = ranks >= 0
    common = np.where(letters, ranks[letters].mean() - ranks, 0)
    common[~letters] = 0
    return common / common.std()


USAGE = {a: usage(a) for a in ALPHABETS}


def randomness(text: str) -> float | None:
    """How likely a random string of the same alphabet and length is to look less random than ``text``.

    The alphabet is the smallest that has all characters. Four tests are combined by the smallest of their
    chances times four: even use of the alphabet (chi-squared), runs above and below its middle, correlation of
    neighbours, and preference for the letters that are common in words. None for numbers.
    """
    if not any(c.isalpha() for c in text):
        return None
    alphabet = next((a for a in ALPHABETS if set(text) <= set(a)), None)
    if alphabet is None:
        return None
    codes, m, n = np.array([alphabet.index(c) for c in text]), len(alphabet), len(text)
    counts = np.bincount(codes, minlength=m)
    free = m - 1
    even = ((counts - n / m) ** 2).sum() * m / n
    even_z = (even - free) / np.sqrt(2 * free * (1 - 1 / n))
    high = codes * 2 >= m
    runs = 1 + (high[1:] != high[:-1]).sum()
    runs_z = abs(runs - (n + 1) / 2) / np.sqrt((n - 1) / 4)
    centred = (codes - (m - 1) / 2) / np.sqrt((m * m - 1) / 12)
    serial_z = abs((centred[1:] * centred[:-1]).sum()) / np.sqrt(n - 1)
    words_z = USAGE[alphabet][codes].sum() / np.sqrt(n)
    tails = normal_tail(np.array([even_z, runs_z, serial_z, words_z])) * (1, 2, 2, 1)
    return float(min(1.0, 4 * tails.min()))


def key_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the longest runs of key characters, at least LEAST long, none across two texts."""
    inside = np.append(IN_KEY[texts.bytes], False)
    edge = np.zeros(len(inside), dtype=bool)
    edge[texts.offsets] = True
    before = np.append(False, inside[:-1])
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    long = ends - starts >= LEAST
    return starts[long], ends[long]


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) -> the spans of known forms, and random-looking runs with their length class and chance."""
    base_type = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    more_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("size", pa.int32()), ("step", pa.int32())]))
    for batch in batches:
        for part, texts in slices(batch, "text"):
            data, offsets = texts.bytes.tobytes(), texts.offsets.tolist()
            starts, ends = key_runs(texts)
            owner = np.searchsorted(texts.offsets, starts, side="right") - 1
            runs: dict[int, list[tuple[int, int]]] = {}
            for i, a, b in zip(owner.tolist(), starts.tolist(), ends.tolist(), strict=True):
                runs.setdefault(i, []).append((a, b))
            base, more = [], []
            for i, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
                text = data[begin:end]
                small = text.lower()
                spans, others = [], []
                if i in runs or any(k in small for k in KEYWORDS):
                    known = text.decode()
                    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(known) if len(m[1]) >= 6]
                    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(known) if len(m[0]) >= 20]
                    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(known)]
                    spans.sort()
                    for a, b in runs.get(i, []):
                        at, run = len(data[begin:a].decode()), data[a:b].decode()
                        for start, end in sorted({m.span() for p in PARTS for m in p.finditer(run)}):
                            if any(s[0] < at + end and at + start < s[2] for s in spans):
                                continue
                            chance = randomness(run[start:end])
                            if chance is not None:
                                others.append({"start": at + start, "end": at + end, "size": int(2 * np.log2(end - start)),
                                               "step": int(STEPS * -np.log2(max(chance, 1e-30)))})
                base.append([dict(zip(("start", "kind", "end"), x, strict=True)) for x in spans])
                more.append(others)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(base, base_type), pa.array(more, more_type)],
                                             ["doc_id", "base", "more"])


def ordinary_from(found: DataFrame, rate: float) -> DataFrame:
    """Per length class, the step from which a string counts as ordinary: Benjamini and Hochberg's rule over all
    strings of that class, so that at most ``rate`` of those called ordinary are random. One small row a step."""
    steps = found.select(F.explode("more").alias("x")).groupBy("x.size", "x.step").count()
    total = F.sum("count").over(Window.partitionBy("size"))
    beyond = F.sum("count").over(Window.partitionBy("size").orderBy(F.desc("step")))
    passed = F.pow(F.lit(2.0), -F.col("step") / STEPS) <= rate * beyond / total
    return steps.withColumn("passed", passed).where("passed").groupBy("size").agg(F.min("step").alias("step"))


def choose(batches: Iterator[pa.RecordBatch], limits: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Keep the strings that are not ordinary, those that overlap as one."""
    for batch in batches:
        added = []
        for strings in batch["more"].to_pylist():
            spans: list[dict] = []
            for x in strings:
                if x["step"] >= limits.get(x["size"], x["step"] + 1):
                    continue
                if spans and x["start"] < spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], x["end"])
                else:
                    spans.append({"start": x["start"], "kind": 3, "end": x["end"]})
            added.append(spans)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["base"], pa.array(added, batch["base"].type)],
                                         ["doc_id", "base", "added"])


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """Find secrets in every whole text of the documents (doc_id, text).

    A row per input row: ``base``, the spans of assigned passwords and keys, access keys and long hexadecimal
    strings, and ``added``, the spans of other strings that pass for random (see ``randomness``), all as
    (start, kind, end) in code points, ordered, ends exclusive; kinds count from 0 as in KINDS. A key that
    hyphens or slashes join to its surroundings is found by its own characters, and its span may take in the
    words joined to it. Strings that overlap a span of ``base`` are not added. Null and empty texts have no spans.
    """
    found = Scratch(docs.sparkSession, "secrets").write("found", docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, f"doc_id long, base {SPANS}, more array<struct<start:long,end:long,size:int,step:int>>"))
    limits = {row.size: row.step for row in ordinary_from(found, rate).select(F.col("size").alias("size"), "step").collect()}
    return found.mapInArrow(partial(choose, limits=limits), f"doc_id long, base {SPANS}, added {SPANS}")


def joined(spans: Column) -> Column:
    """kind:start:end of each span, by start, then kind, with commas between."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.element_at(kinds, x["kind"] + 1), x["start"], x["end"])), ",")


def count_of(kind: int) -> Column:
    return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the known forms, and all spans."""
    found = find_secrets(read_rows(spark, folder, "documents"))
    counts = [count_of(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        joined(F.concat("base", "added")).alias("spans"))
