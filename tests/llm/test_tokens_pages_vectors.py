"""Packing, token files, page text and vector searches: round trips and brute force."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmill.llm import exact_search, graph_search, packing, pages, token_files
from tests.llm.helpers import odd_documents, prose

BYTES, WORDS = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
TEXTS = ["", None, "a", "  a  b\n\n c ", "x  y", "tab\t\tt \n", "It's the　 end<|endoftext|> ok", " ́mark x", prose(1, 5000)]


def ids(path: str, text: str | None, end: int) -> np.ndarray:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], dtype="<u4")


def test_packing_covers_every_id_once(spark):
    found = packing.pack(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"), BYTES, 1).collect()
    for i, text in enumerate(TEXTS):
        want, at = ids(BYTES, text, 1), 0
        for r in sorted((r for r in found if r.doc_id == i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(want), zlib.crc32(want[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(want)
    ends: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048
    assert packing.pack(odd_documents(spark), BYTES, 1).where("start = 0").count() == 9


def test_differencing_balances_windows():
    sizes = np.random.default_rng(0).integers(1, 512, size=400)
    sums = np.bincount(packing.difference(sizes, 50), sizes, minlength=50)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() <= 10


def test_token_files_give_back_all_ids_in_order(spark, scratch_dir):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    token_files.write_token_files(docs.repartition(3), f"{scratch_dir}/ids", WORDS, 2)
    at = 0
    for r in token_files.read_token_files(spark, f"{scratch_dir}/ids").orderBy("doc_id").collect():
        want = ids(WORDS, TEXTS[r.doc_id], 2)
        assert (r.start, r.n_tokens, bytes(r.ids)) == (at, len(want), want.tobytes())
        at += len(want)
    some = np.random.default_rng(1).integers(0, 49_000, size=200_000)
    ends, planes = token_files.to_planes(some)
    assert (token_files.from_planes(ends, planes, 1, 3) == some[65536:3 * 65536]).all()


def test_page_text_is_the_article(spark):
    page = ("<html><head><title>T</title></head><body><header><h1>Site</h1></header><div id=sidebar>side</div>"
            "<div class='cookie-notice'>ok?</div><div class='content'><h2>Fish &amp; chips</h2><p>One <b>bold</b>\n two<p>Three<br>four"
            "<form><input>send</form><ul><li>i<li>j</ul><div class=comments><p>me</p></div></div>"
            "<script>'</p>' < 1</script><footer>&copy;</footer>")
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", page), (3, None, None), (4, "x", "<p"), (None, "http://b.example", "plain")]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = "Fish & chips\nOne bold two\nThree four\ni\nj"
    assert found == {1: want, 2: want, 3: "", 4: "", None: "plain"}


def page_texts(spark, *bodies: str) -> list[str]:
    rows = [(i, f"http://host{i}.example/", body) for i, body in enumerate(bodies)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found)]


def test_wrappers_named_after_menus_keep_their_article(spark):
    text, side = "<p>one two three four five</p><p>six seven</p>", "<div class=sidebar>side</div>"
    replies = f"<div class=comments><p>{'me too ' * 30}</p></div>"
    assert page_texts(spark, f"<body class='has-sidebar'>{text}{side}", f"<div class='layout no-sidebar'>{text}{side}</div>",
                      f"<article class='post category-social'>{text}</article>{side}",
                      f"<div class=post>{text}</div>{replies}") == ["one two three four five\nsix seven"] * 4


def test_titles_and_leads_beside_the_longest_block_stay(spark):
    long = "word " * 40 + "end"
    assert page_texts(spark, f"<nav>menu</nav><div class=post><h1>Title</h1><p>{long}</p></div>",
                      f"<div class=lead>Title</div><div class=body><p>{long}</p></div>") == [f"Title\n{long}"] * 2


def test_text_on_every_page_of_a_host_goes(spark):
    rows = [(i, "http://one.example/", f"<div class=x1>Home About Contact Imprint</div><div><p>{prose(i, 40)}</p></div><div>(c) One</div>") for i in range(6)]
    rows += [(10 + i, "http://copies.example/", f"<p>{prose(99, 40)}</p><p>version {i}</p>") for i in range(5)]
    found = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: prose(i, 40) for i in range(6)} | {10 + i: f"{prose(99, 40)}\nversion {i}" for i in range(5)}


def test_headings_and_formulas_of_an_article_stay(spark):
    text = "<p>one two three four five six seven</p>"
    assert page_texts(spark, f"<header>Site</header><article><header><h1>Title</h1></header>{text}</article>",
                      f"<div class=site-header>Site</div><div class=post><div class='section-header'>Title</div>{text}</div>",
                      f"<div><math><mi>Title</mi></math>{text}</div>") == ["Title\none two three four five six seven"] * 3


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(i, x.tolist()) for i, x in enumerate(draw.normal(size=(1500, 12)))]
    rows += [(2000 + i, rows[0][1]) for i in range(40)]
    rows += [(3000, None), (3001, []), (3002, [0.0] * 12), (3003, [1.0, None] * 6), (3004, [float("nan")] * 12), (None, [1.0] * 12), (3005, [1.0, 2.0])]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>"), {i: np.float32(x).astype(float) for i, x in rows[:1540]}


def test_exact_search_matches_brute_force(vectors):
    table, known = vectors
    known = known | {3002: np.zeros(12)}
    codes = {i: np.floor(256 * x).astype(int) for i, x in known.items()}
    found: dict[int, list] = {}
    for r in exact_search.exact_neighbours(table, "vec_id % 50 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {q: sorted(((i, int(x @ codes[q])) for i, x in codes.items() if i != q), key=lambda p: (-p[1], p[0]))[:5]
                     for q in codes if q % 50 == 0}
    assert exact_search.exact_neighbours(table.limit(0), "true").count() == 0


def test_graph_search_finds_most_neighbours(vectors):
    table, known = vectors
    found: dict[int, set] = {}
    for r in graph_search.near_neighbours(table.withColumn("label", F.lit(1)), "vec_id % 20 = 0").collect():
        assert np.isclose(r.score, known[r.query_id] @ known[r.vec_id])
        found.setdefault(r.query_id, set()).add(r.vec_id)
    want = {q: {i for _, i in sorted((-(x @ known[q]), i) for i, x in known.items() if i != q)[:20]} for q in known if q % 20 == 0}
    assert sum(len(found[q] & want[q]) for q in want) >= 0.9 * 20 * len(want)
    assert graph_search.near_neighbours(table.limit(0), "true").count() == 0


def test_small_groups_and_tables_get_all_their_neighbours(spark):
    draw = np.random.default_rng(5)
    rows = [(i, ((1 if i < 12 else -1) * (1 + 0.01 * draw.normal(size=16))).tolist()) for i in range(1000)]
    rows += [(2000 + i, [1.0, float(i)]) for i in range(7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, int] = {}
    for r in graph_search.near_neighbours(table, "vec_id % 20 = 0").collect():
        found[r.query_id] = found.get(r.query_id, 0) + 1
    assert found == {i: 20 for i in range(0, 1000, 20)} | {2000: 6}


def test_one_long_vector_leaves_the_others_their_neighbours(spark):
    rows = np.random.default_rng(4).normal(size=(1500, 64))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    rows[7] *= 1000
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)], "vec_id long, embedding array<float>")
    found: dict[int, set] = {}
    for r in graph_search.near_neighbours(table, "vec_id % 20 = 0").collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    want = {q: set(np.argsort(-(rows @ rows[q]) + np.where(np.arange(1500) == q, np.inf, 0))[:20].tolist()) for q in range(0, 1500, 20)}
    assert sum(len(found[q] & want[q]) for q in want) >= 0.9 * 20 * len(want)


def test_a_crowd_of_hundreds_meets_as_a_whole():
    rows = np.random.default_rng(6).normal(size=(600, 16))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    vectors = pa.RecordBatch.from_pydict({"vec_id": np.arange(600), "embedding": rows.tolist()})
    nodes = next(graph_search.encode(iter([vectors]), 1.0, {16: graph_search.lifted(pa.array(rows[:4].tolist()), 1.0)}, 2))
    crowd = pa.RecordBatch.from_pydict({"centre": np.zeros(600, np.int64), "id": nodes["id"], "code": nodes["code"], "worst": np.full(600, -np.inf, np.float32)})
    found = next(graph_search.meet(iter([crowd]), 5)).to_pylist()
    nearest = np.argmax(rows @ rows.T - 3 * np.eye(600), axis=1)
    assert all(len(r["others"]) == 5 for r in found) and np.mean([nearest[r["id"]] in r["others"] for r in found]) > 0.99
