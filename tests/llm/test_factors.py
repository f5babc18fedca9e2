"""Passages known from earlier documents, against a look at every window in plain Python."""

from __future__ import annotations

import random

import pytest

from sparkmill.llm import factors
from tests.llm.helpers import odd_documents, prose


def words_left(docs: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    first: dict[tuple, int] = {}
    texts = {i: (text or "").replace("\n", " ").replace("\t", " ").split(" ") for i, text in docs}
    texts = {i: [w for w in words if w] for i, words in texts.items()}
    for i, words in texts.items():
        for k in range(len(words) - 12):
            window = tuple(words[k:k + 13])
            first[window] = min(i, first.get(window, i))
    found = {}
    for i, words in texts.items():
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for j in range(k, k + 13)}
        found[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    return found


@pytest.mark.parametrize("seed", range(3))
def test_every_known_window_goes_and_nothing_else(spark, seed):
    draw = random.Random(seed)
    shared = [prose(seed * 100 + k, draw.randrange(8, 60)) for k in range(25)]
    docs = [(draw.randrange(10 ** 9), f"{prose(k, draw.randrange(30))}{draw.choice([' ', '\n', '  '])}" + " ".join(
        draw.choice([prose(k * 7 + j, draw.randrange(1, 20)), draw.choice(shared), draw.choice(shared)]) for j in range(draw.randrange(6))))
        for k in range(250)]
    docs += [(k, " ".join(["again"] * (10 + k))) for k in range(8)] + [(8 + k, " ".join(["to", "and", "fro"] * (4 + k))) for k in range(4)]
    docs += [(20 + k, shared[0] + " " + shared[1]) for k in range(40)] + [(90, None), (91, ""), (92, " \n")]
    found = factors.without_known_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(6)).collect()
    want = words_left(docs)
    assert len(found) == len(want)
    assert {r.doc_id: (r.n_words, r.n_removed, r.new_text) for r in found} == want


def test_phrases_of_one_anchor_across_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        passage = prose(1, 20).split()
        docs = [(k, " ".join([*prose(10 + k, 9).split(), *passage[k % 7:k % 7 + 13], *prose(50 + k, 9).split()])) for k in range(30)]
        found = factors.without_known_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.new_text) for r in found} == words_left(docs)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_odd_and_no_rows(spark):
    docs = odd_documents(spark)
    found = factors.without_known_passages(docs, docs.columns).collect()
    assert len(found) == 9 and {r.n_removed for r in found} == {0}
    late = spark.createDataFrame([(None, prose(1, 40)), (None, prose(1, 40)), (7, prose(1, 40)), (7, prose(1, 40))], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in factors.without_known_passages(late).collect()) == [(0, 40), (0, 40), (7, 0), (7, 0)]
    assert factors.without_known_passages(docs.limit(0)).count() == 0
