"""Customer validation, cleaning and first-wins deduplication."""

from __future__ import annotations

import datetime as dt

# Invented customer rows covering every rule.
ROWS = [
    (1, "b1", "1001", "mario", "rossi", "  Mario.Rossi@Example.COM ", "333", "rome", "italy", "2024-01-15", "1000", "yes"),
    (2, "b1", "1002", "anna", "o'neil jean-luc", "anna@ex.it", "", "milan", "ITALIA", "15/02/2024", "2.5e3", "True"),
    (3, "b1", "1003", "luca", "bianchi", "luca@localhost", "1", "turin", "italy", "2024-01-01", "1", "1"),
    (4, "b1", "1004", "gio", "verdi", "gio@ex.it", None, "bari", "italy", "2024-01-01", "not_available", "1"),
    (5, "b1", "1005", "eva", "neri", "eva@ex.it", "5", "como", "France", "2024/3/5", "-12", "0"),
    (6, "b1", "1005", "eva", "neri", "eva@ex.it", "5", "como", "France", "2024/3/5", "-12", "0"),
    (7, "b1", "1006", " ", "neri", "x@ex.it", "5", "como", "italy", "2024-01-01", "1", "1"),
    (8, "b2", "1008", "ugo", "blu", "ugo@ex.it", "5", "\tcosenza ", " france ", "2024-13-01", "1", "1"),
    (9, "b2", "1009", "ada", "gialli", "ada@ex.it", "5", "lecce", "spain", "1/2/2024", "1,234", "no"),
    (10, "b2", "1010", "ida", "viola", "ida@ex.it", "5", "lecce", "spain", "1/2/2024", "3", ""),
    (11, "b2", None, "x", "y", "z@ex.it", "5", "lecce", "spain", "1/2/2024", "3", "no"),
    (12, "b2", "1012", "x", None, "bad email@ex.it", "5", "lecce", "spain", "31/02/2024", "3", "maybe"),
    (13, "b2", " 0012 ", "Tom", "Ford", "t@ex.it", "5", "lecce", "spain", "2024-2-29", "3", " FALSE "),
    (14, "b2", "12", "Tom", "Ford", "t@ex.it", "5", "lecce", "spain", "2024-2-29", "3", "no"),
    (15, "b3", "1020", "bad", "row", "no-at-sign", "5", "x", "y", "2024-01-01", "1", "1"),
    (16, "b3", "1020", "good", "row", "ok@ex.it", "5", "x", "y", "2024-01-01", "1", "1"),
    (17, "b3", "1020", "later", "row", "ok2@ex.it", "5", "x", "y", "2024-01-01", "2", "1"),
]


def test_title_case_is_stable(spark):
    from ledgerline.functions.columns import title_case
    names = spark.createDataFrame([("ßaum",), ("o'neil JEAN-luc",), ("straße",)], "name string")
    once = names.select(title_case("name").alias("name"))
    assert [r.name for r in once.collect()] == ["Ssaum", "O'Neil Jean-Luc", "Straße"]
    assert once.select(title_case("name").alias("name")).collect() == once.collect()
