"""Catalogue and film reports: product records from stored pages, and top-rated film titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.extract import extract_records
from ledgerline.operators.links import extract_links
from ledgerline.operators.relational import filter_numeric_text, select_rename
from ledgerline.operators.statistics import spread
from ledgerline.session import read_table, run_dir
from ledgerline.sources.files import text_columns, write_csv, write_csv_single, write_parquet

# Declared columns of the film list, read as text by name.
MOVIE_COLUMNS = ["movies", "title", "genresgenregenre", "year", "rating"]
# Report column names.
MOVIE_REPORT = {"title": "Film", "genresgenregenre": "Genere", "rating": "Valutazione"}


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One record per product card of the stored pages; also written as UTF-8 CSV with header."""
    out = run_dir(spark, "product_catalog")
    write_parquet(extract_records(spread(read_table(spark, root, "product_pages"))), f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    write_csv(records, f"{out}/products")
    return records


def product_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link inside a list item of the stored web pages, with its address, text and position."""
    return extract_links(spread(read_table(spark, root, "pages")))


def top_rated(movies: DataFrame, above: float = 7) -> DataFrame:
    """Films whose rating text is a decimal number strictly above ``above``, renamed for the report."""
    return select_rename(filter_numeric_text(text_columns(movies, MOVIE_COLUMNS), "rating", above), MOVIE_REPORT)


def top_rated_titles(spark: SparkSession, root: str) -> DataFrame:
    """Top-rated films, exported as exactly one named CSV file."""
    out = run_dir(spark, "top_rated_titles")
    write_parquet(top_rated(read_table(spark, root, "movie_titles")), f"{out}/rows")
    report = spark.read.parquet(f"{out}/rows")
    write_csv_single(report, f"{out}/export", "top_rated_titles.csv")
    return report


# Expected results stated in DuckDB SQL.
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_RATING = f"regexp_replace(rating, '^{_WS}+|{_WS}+$', '', 'g')"
TOP_RATED_SQL = f"""
SELECT title AS Film, genresgenregenre AS Genere, rating AS Valutazione FROM movie_titles
WHERE regexp_full_match({_RATING}, '[+-]?\\d+(\\.\\d+)?([eE][+-]?\\d+)?') AND TRY_CAST({_RATING} AS DOUBLE) > 7
"""
