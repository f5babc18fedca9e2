"""Ranked search against scores computed for every pair in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from sparkmill.llm import ranking
from tests.llm.helpers import WORDS, odd_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def every_score(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    bags = [(i, Counter(terms(text))) for i, text in docs]
    sizes = [sum(bag.values()) for _, bag in bags]
    count, total, found = sum(n > 0 for n in sizes), sum(sizes), []
    held = Counter(t for _, bag in bags for t in bag)
    weight = {t: math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) for t in held}
    for item, text in items:
        scores = []
        for (i, bag), n in zip(bags, sizes, strict=True):
            score = sum(weight[t] * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * (25 + 75 * n * count // total))) for t in terms(text) if t in bag)
            scores += [(-score, i)] if score else []
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(found)


@pytest.mark.parametrize("entries", [50, 1 << 18])
def test_the_best_documents_are_found(spark, monkeypatch, entries):
    monkeypatch.setattr(ranking, "ENTRIES", entries)
    draw = random.Random(4)

    def text(words: int) -> str:
        return "".join(draw.choice([*WORDS, "Straße", "ÉTÉ", "k2"]).title() + str(int(draw.paretovariate(0.4)) % 500) + draw.choice([" ", ", ", "_", "\n"])
                       for _ in range(words))
    docs = [(i, text(draw.randrange(1, 120))) for i in range(600)] + [(1000 + i, "copy of river9 and lamp7") for i in range(30)] + [(2000, ""), (2001, None)]
    items = [(i, text(25)) for i in range(12)] + [(12, "river9 RIVER9 lamp7"), (13, "..."), (14, None), (15, "unheard of copy")]
    found = ranking.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                                   spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, found)) == every_score(docs, items, 10)


def test_odd_and_no_rows(spark):
    docs, items = odd_documents(spark), spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "b")], "item_id long, text string")
    assert sorted((r.rank, r.doc_id) for r in ranking.rank_documents(docs, items).where("item_id = 1").collect()) == [(1, 4), (2, 4)]
    assert ranking.rank_documents(docs.limit(0), items).count() == 0
    assert ranking.rank_documents(docs, items.limit(0)).count() == 0
