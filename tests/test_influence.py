"""Patent influence against the defining equation, solved for a small graph in plain Python."""

from __future__ import annotations

import random

import pytest

from sparkmill.operators.patents import influence


def solved(links: set[tuple[str, str]]) -> dict[str, float]:
    nodes = {p for link in links for p in link}
    out = {p: sum(a == p for a, _ in links) for p in nodes}
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(300):
        idle = sum(rank[p] for p in nodes if not out[p])
        fresh = dict.fromkeys(nodes, 0.15 / len(nodes) + 0.85 * idle / len(nodes))
        for a, b in links:
            fresh[b] += 0.85 * rank[a] / out[a]
        rank = fresh
    return rank


def test_influence_solves_its_equation(spark):
    draw = random.Random(4)
    links = {(str(draw.randrange(40)), str(draw.randrange(25))) for _ in range(90)} | {("7", "7"), ("007", "1")}
    rows = [*links, *list(links)[:20], ("CITING", "CITED"), ("1", "2\n")]
    found = {r.patent: r["rank"] for r in influence(spark.createDataFrame(rows, "patent string, cited string")).collect()}
    assert found == pytest.approx(solved(links), rel=1e-3)
    assert sum(found.values()) == pytest.approx(1)


def test_influence_without_citations(spark):
    assert influence(spark.createDataFrame([], "patent string, cited string")).count() == 0
