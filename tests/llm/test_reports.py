"""What the reports over a folder of tables return, checksums included, and empty tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib

import pytest

from ledgerline.llm import archives, decontamination, embeddings, minhash, mixing, phrases, repeats, token_store

SHARED = "a passage that several of these documents have in common, long enough to count as one"
TEXTS = [(3, "First. " + SHARED), (1, "Second: " + SHARED + " and more"), (2, None), (7, ""), (5, "One, two; THREE four."), (4, "é ß x")]
ITEMS = [(10, SHARED), (9, "three four"), (2, SHARED + " indeed"), (8, None)]
PAGES = [(1, "http://a.example/", "<p>é</p>"), (2, "http://a.example/b", "<p>é</p>"), (3, None, None), (4, "http://c.example/", "")]
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string", "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>"}


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = {"documents": [(i, t, "en", "s") for i, t in TEXTS], "benchmark": ITEMS, "pages": PAGES,
            "embeddings": [(2, [1.0, 0.0]), (1, [2.0, 0.1]), (3, [0.0, 1.0]), (4, None)]}
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_contamination_report(spark, folder):
    got = {r.doc_id: r for r in decontamination.contamination_report(spark, folder).collect()}
    # Item 2 has one window more than item 10, which no document holds; both share the others.
    assert {i: r.items_sha256 for i, r in got.items()} == {
        3: sha256(b"10,2"), 1: sha256(b"10,2"), 5: sha256(b"9"), **{i: sha256(b"") for i in (2, 4, 7)}}
    assert [(got[i].n_words, got[i].n_hit, got[i].n_items, got[i].contaminated) for i in (3, 5, 4, 2)] \
        == [(17, 16, 2, True), (4, 2, 1, True), (3, 0, 0, False), (0, 0, 0, False)]


def test_repeats_report(spark, folder):
    got = {r.doc_id: tuple(r)[1:] for r in repeats.repeats_report(spark, folder).collect()}
    # The blank before the passage is shared as well.
    assert got[3] == (len(SHARED) + 7, len(SHARED) + 1, 1, sha256(b"First."))
    assert {i: r for i, r in got.items() if i != 3} == {
        i: (len((t or "").encode()), 0, 0, sha256((t or "").encode())) for i, t in TEXTS if i != 3}


def test_archive_report(spark, folder):
    digest = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    got = {r.page_id: tuple(r)[1:5] for r in archives.archive_report(spark, folder).collect()}
    assert got == {
        1: (9, digest("<p>é</p>"), "revisit", 2), 2: (9, digest("<p>é</p>"), "response", None),
        3: (0, digest(None), "revisit", 4), 4: (0, digest(""), "response", None)}


def test_token_report(spark, folder):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE))
    start, expected = 0, []
    for doc, text in sorted(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    got = token_store.token_report(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, got)) == expected


def test_near_vector_report(spark, folder):
    got = embeddings.near_vector_report(spark, folder).select("vec_id", "n_links", "component_id", "kept").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]


@pytest.mark.parametrize("report", [
    decontamination.contamination_report, repeats.repeats_report, archives.archive_report, token_store.token_report,
    embeddings.near_vector_report, minhash.near_duplicate_report, mixing.mixture_report, phrases.collocation_report])
def test_empty_tables_give_no_rows(spark, empty, report):
    assert report(spark, empty).collect() == []


def test_tables_for_vectors_grow_slowly():
    tables, projections = zip(*(embeddings.table_shape(10 ** n) for n in range(2, 10)))
    assert all(b > a for a, b in zip(projections, projections[1:])) and tables[-1] < 30 * tables[0]


def test_excess_of_small_sources_is_shared_again(spark):
    chance = random.Random(5)
    sources = ["a", "B", "é", "zz", "c", None]
    rows = [(n, "w " * chance.randint(1, 30), chance.choices(sources, [50, 1, 20, 3, 9, 2])[0]) for n in range(600)]
    sizes = {s: sum(t.count("w") for _, t, own in rows if own == s) for s in sources}
    order = sorted(s for s in sources if s is not None) + [None]
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    targets, left, open_sources = {}, 1.5 * sum(sizes.values()), set(sources)
    while True:
        shares = {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if shares[s] > 2 * sizes[s]}
        if not full:
            break
        targets |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_sources -= full
    targets |= shares
    assert any(targets[s] == 2 * sizes[s] for s in sources)
    got = mixing.plan_mixture(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.source: r.target for r in got.select("source", "target").distinct().collect()} == pytest.approx(targets)
