"""Corpus analytics, the language classifier, product extraction and the film report."""

from __future__ import annotations

import html as htmllib
import re

import duckdb
import pyarrow as pa
import pytest

from ledgerline.operators.extract import parse_cards
from ledgerline.plans import catalogue, corpus
from tests.oracle import assert_same_rows, duckdb_frame


def test_corpus_queries_match_sql(spark, small):
    assert_same_rows(corpus.corpus_profile_query(spark, small), duckdb_frame(small, corpus.CORPUS_PROFILE_SQL))
    assert_same_rows(corpus.term_document_frequency_query(spark, small), duckdb_frame(small, corpus.TERM_FREQUENCY_SQL))
    assert_same_rows(corpus.article_keywords(spark, small), duckdb_frame(small, corpus.KEYWORDS_SQL))


def test_top_rated_matches_sql(spark, small):
    assert_same_rows(catalogue.top_rated_titles(spark, small), duckdb_frame(small, catalogue.TOP_RATED_SQL))


def test_rating_text_rules(spark):
    rows = [("m1", "a", "g", "1990", r) for r in ["7", "7.1", "10", " 8 ", "", None, "NaN", "7,5", "abc", "1e1"]]
    df = spark.createDataFrame(rows, "movies string, title string, genresgenregenre string, year string, rating string")
    got = sorted(r.Valutazione for r in catalogue.top_rated(df).collect())
    assert got == sorted(["7.1", "10", " 8 ", "1e1"])


def test_classifier_beats_majority(spark, small):
    pred = corpus.classify_articles(spark, small).toPandas()
    majority = pred.lang.value_counts(normalize=True).max()
    assert (pred.lang == pred.predicted_lang).mean() > majority
    again = corpus.classify_articles(spark, small).toPandas().sort_values("doc_id")
    assert list(again.predicted_lang) == list(pred.sort_values("doc_id").predicted_lang)


# Invented page markup with the odd cases: entities, unknown rating word, missing nodes.
ODD_PAGE = """<html><body><ol>
<li><article class="product_pod"><p class="star-rating Three"></p>
<h3><a href="x" title="Tom &amp; Jerry&#39;s">Tom...</a></h3>
<p class="price_color">  £1.00 </p><p class="instock availability"><i></i>
  In stock </p></article></li>
<li><article class="product_pod"><p class="star-rating Zero"></p><h3><a href="y">no title</a></h3>
<p class="instock availability">Out</p></article></li>
<li><article class="product_pod"><h3><a title="Ém">E</a></h3><p class="price_color">£2</p></article></li>
<li><article class="other">ignored</article></li>
</ol></body></html>"""


def test_parse_odd_cards():
    cards = parse_cards(ODD_PAGE)
    assert cards == [
        {"title": "Tom & Jerry's", "rating": 3, "price": "£1.00", "availability": "In stock"},
        {"title": None, "rating": 0, "price": None, "availability": "Out"},
        {"title": "Ém", "rating": 0, "price": "£2", "availability": None},
    ]
    assert parse_cards("<html><body>no cards</body></html>") == [] and parse_cards(None) == []


def _regex_cards(page: str):
    out = []
    for body in re.findall(r'<article class="product_pod">(.*?)</article>', page, re.S):
        title = re.search(r'<h3>\s*<a [^>]*title="([^"]*)"', body)
        first_p = re.search(r'<p(?: class="([^"]*)")?', body)
        price = re.search(r'<p class="price_color">(.*?)</p>', body, re.S)
        avail = re.search(r'<p class="instock availability">(.*?)</p>', body, re.S)
        words = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}
        out.append((htmllib.unescape(title.group(1)) if title else None,
                    (words.get((first_p.group(1) or "").split()[1:2][0], 0)
                     if len((first_p.group(1) or "").split()) > 1 else 0) if first_p else None,
                    price.group(1).strip() if price else None,
                    re.sub(r"<[^>]+>", "", avail.group(1)).strip() if avail else None))
    return out


def test_catalog_matches_regex_reading(spark, small):
    got = {(r.page_id, r.position): (r.title, r.rating, r.price, r.availability)
           for r in catalogue.product_catalog(spark, small).collect()}
    pages = duckdb.connect().execute(f"SELECT page_id, html FROM '{small}/product_pages.parquet'").fetchall()
    want = {}
    for pid, page in pages:
        for i, card in enumerate(_regex_cards(page), start=1):
            want[(pid, i)] = card
    assert got == want


def test_unclosed_paragraphs_end_at_the_next_one():
    # A made-up card whose price paragraph lacks its end tag.
    card = parse_cards('<article class="product_pod"><p class="star-rating Two"></p>'
                       '<p class="price_color">£5<p class="instock availability"> In stock </p></article>')[0]
    assert (card["rating"], card["price"], card["availability"]) == (2, "£5", "In stock")


def test_single_csv_keeps_padding_and_quotes(spark, tmp_path):
    import csv

    from ledgerline.sources.files import write_csv_single
    rows = [("  padded ", 'a "quoted", text'), ("line\nbreak", ""), (None, "x")]
    write_csv_single(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "out"), "rows.csv")
    with open(tmp_path / "out" / "rows.csv", newline="", encoding="utf-8") as f:
        got = list(csv.reader(f))
    assert got[0] == ["a", "b"] and sorted(got[1:]) == sorted([r[0] or "", r[1]] for r in rows)
