"""Seeded random made-up lines, odd characters included, each compared in one Spark job with plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from sparkmill.operators import plays, words
from tests.helpers import line_table

# Separators, characters that must stay inside tokens (vertical tab, no-break space, an emoji outside the
# Basic Multilingual Plane, accents, punctuation) and plain letters.
ALPHABET = [" ", "\t", "\n", "\r", "\f", "\v", " ", "\U0001F600", "é", "ß", "-", "'", ",", "a", "b", "Z", "9"]


def _corpus(seed: int, n: int, alphabet, max_len: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, max_len))) for _ in range(n)]


def _py_tokens(line: str) -> list[str]:
    return [t for t in re.split(r"[ \t\n\r\f]+", line) if t]


def test_word_counts_and_lengths_match_python(spark):
    lines = _corpus(7, 1500, ALPHABET, 30)
    df = line_table(spark, lines).repartition(4)
    expected = Counter(t for line in lines for t in _py_tokens(line))
    got = {r.word: r.n for r in words.word_count(df).collect()}
    assert got == dict(expected)
    lengths = Counter()
    for token, n in expected.items():
        lengths[len(token.encode("utf-16-le")) // 2] += n
    assert {r.word_length: r.n for r in words.word_length_histogram(df).collect()} == dict(lengths)


def _java_split(line: str, sep: str) -> list[str]:
    """Java's String.split with a literal separator: trailing empty fields dropped, and an empty line
    has one empty field."""
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_play_validity_and_metrics_match_python(spark):
    rng = random.Random(11)

    def field() -> str:
        r = rng.random()
        return "" if r < 0.03 else "x" if r < 0.05 else str(rng.randint(0, 1) if rng.random() < 0.7 else
                                                             rng.randint(-3, 40))

    lines = ["|".join(field() for _ in range(rng.choice([3, 4, 5, 5, 5, 5, 6]))) + "|" * rng.choice([0, 0, 1, 3])
             for _ in range(3000)]
    lines += ["1|2|0|1|1", "3|2|1|0|0||", "|||", "", "1|2|3|4|5|6"]
    df = line_table(spark, lines).repartition(4)
    valid, bad = [], 0
    for line in lines:
        fields = _java_split(line, "|")
        if len(fields) != 5:
            bad += 1
            continue
        try:
            values = [int(f) for f in fields]
        except ValueError:
            values = None
        valid.append((line, values))
    # lines with five fields that are not all integers fail the job, so keep only clean ones
    clean = [line for line, values in valid if values is not None and all(re.fullmatch(r"[+-]?\d+", f)
                                                                          for f in _java_split(line, "|"))]
    counts = plays.invalid_record_count(df).first()
    assert (counts.total, counts.invalid) == (len(lines), bad)
    stats = {r.track_id: r for r in plays.track_stats(plays.play_records(line_table(spark, clean))).collect()}
    expected = {}
    for line in clean:
        user, track, shared, radio, skipped = (int(f) for f in _java_split(line, "|"))
        e = expected.setdefault(track, {"users": set(), "shares": 0, "radio": 0, "completed": 0, "skips": 0})
        e["users"].add(user)
        e["shares"] += shared
        e["radio"] += radio
        e["completed"] += 1 - skipped
        e["skips"] += int(radio + skipped == 2)
    assert set(stats) == set(expected)
    for track, e in expected.items():
        r = stats[track]
        assert (r.listeners, r.shares, r.radio_plays, r.completed_plays, r.radio_skips) == (
            len(e["users"]), e["shares"], e["radio"], e["completed"], e["skips"])


def _py_time(text: str):
    """A call time as the job reads it: ``yyyy-M-d H:m:s`` or a bare date; None when not a real time."""
    import datetime as dt
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?", text):
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def test_call_minutes_match_python(spark):
    from sparkmill.operators import calls
    rng = random.Random(5)

    def stamp() -> str:
        r = rng.random()
        if r < 0.05:
            return f"2024-02-{rng.randint(28, 31)} 10:00:00"
        if r < 0.1:
            return f"2024-{rng.randint(1, 12)}-{rng.randint(1, 28)}"
        if r < 0.12:
            return "2024-01-01T10:00:00"
        return (f"2024-{rng.randint(1, 2)}-{rng.randint(1, 3):0{rng.choice([1, 2])}d} "
                f"{rng.randint(0, 23)}:{rng.randint(0, 59):02d}:{rng.randint(0, 59)}")

    lines = [f"{rng.randint(1, 30)}|900|{stamp()}|{stamp()}|{rng.choice(['1', '1', '0', '01'])}" for _ in range(2000)]
    got = {r.line_no: r.minutes for r in calls.call_records(line_table(spark, lines)).collect()}
    totals = {}
    for no, line in enumerate(lines, start=1):
        caller, _, start, end, flag = line.split("|")
        s, e = _py_time(start), _py_time(end)
        minutes = None if s is None or e is None else int((e - s).total_seconds() / 60)
        assert got[no] == minutes, line
        if flag == "1" and minutes is not None:
            totals[caller] = totals.get(caller, 0) + minutes
    per_caller = {r.phone: r.minutes for r in calls.std_minutes_per_caller(
        calls.call_records(line_table(spark, lines))).collect() if r.minutes is not None}
    assert per_caller == totals


def test_hot_cold_days_match_python(spark):
    from sparkmill.operators import weather
    rng = random.Random(3)

    def reading() -> str:
        return "-9999.0" if rng.random() < 0.03 else f"{rng.uniform(-30, 55):.1f}"

    lines = []
    for _ in range(2000):
        head = f"{rng.randint(1, 40):05d} 2024{rng.randint(1, 3):02d}{rng.randint(1, 28):02d}"
        lines.append(f"{head:<38}{reading():>7} {reading():>7}" + " " * rng.choice([0, 0, 4]))
    got = sorted(tuple(r) for r in weather.hot_cold_days(weather.weather_records(line_table(spark, lines))).collect())
    expected, extreme = [], {}
    for line in lines:
        date, tmax, tmin = line[6:14], float(line[39:45].strip()), float(line[47:53].strip())
        if tmax > 40:
            expected.append(("Hot Day", date, tmax))
            extreme[("Hot Day", date)] = max(tmax, extreme.get(("Hot Day", date), tmax))
        if tmin < 10:
            expected.append(("Cold Day", date, tmin))
            extreme[("Cold Day", date)] = min(tmin, extreme.get(("Cold Day", date), tmin))
    assert got == sorted(expected)
    deduped = weather.hot_cold_days(weather.weather_records(line_table(spark, lines)), dedupe=True).collect()
    assert {(r.kind, r.date): r.temperature for r in deduped} == extreme
