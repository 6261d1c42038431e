"""Files that share no key or declare no types, written here in several cuts."""

import csv

import pytest

from ledgerline.plans.delivered import attach_labels, load_csv_tables


@pytest.mark.parametrize("cuts", [([5], [1, 2, 4]), ([2, 3], [5]), ([1, 1, 3], [4, 4])])
def test_labels_follow_row_order(spark, tmp_path, cuts):
    values = {"features": [7.0, 7.0, None, 1.0, 7.0], "labels": list("abcdefgh")[:sum(cuts[1])]}
    for (side, rows), sizes in zip(values.items(), cuts):
        start = 0
        for i, size in enumerate(sizes):
            part = [(v,) for v in rows[start:start + size]]
            spark.createDataFrame(part, f"{side} {'double' if side == 'features' else 'string'}").coalesce(1) \
                .write.parquet(str(tmp_path / side / f"part={i}"))
            start += size
    # Files in subfolders carry random names, so they are read from one folder in a known order.
    for side in values:
        (tmp_path / f"all_{side}").mkdir()
        for i, part in enumerate(sorted((tmp_path / side).iterdir())):
            next(part.glob("*.parquet")).rename(tmp_path / f"all_{side}" / f"{i:03}.parquet")
    got = attach_labels(spark, str(tmp_path / "all_features"), str(tmp_path / "all_labels")).orderBy("position").collect()
    labels = [*values["labels"], *[None] * 5][:5]
    assert [tuple(r) for r in got] == list(zip(range(1, 6), values["features"], labels))


def test_every_value_counts_for_the_type(spark, tmp_path):
    rows = [["a", "b", "c", "d", "e", "f", "g"],
            ["1", " 2 ", "true", "x, \"y\"", "", "9223372036854775807", "1"],
            ["+2", "3", "FALSE ", "line\nbreak", "NA", "9223372036854775808", "2"],
            ["-3", "1e3", "", "NULL", "nan", "5", "2,5"],
            ["None", "", "n/a", "", "null", "", ""]]
    folder = tmp_path / "t"
    folder.mkdir()
    for i, part in enumerate((rows[1:3], rows[3:])):
        with open(folder / f"{i}.csv", "w", newline="") as out:
            csv.writer(out).writerows([rows[0], *part])
    got = {r.column_name: tuple(r)[2:] for r in load_csv_tables(spark, str(tmp_path), ["t"]).collect()}
    assert got == {
        "a": (1, "bigint", 1, -3.0, 2.0), "b": (2, "double", 1, 2.0, 1000.0), "c": (3, "boolean", 2, None, None),
        "d": (4, "string", 2, None, None), "e": (5, "double", 4, None, None),
        "f": (6, "double", 1, 5.0, 9223372036854775808.0), "g": (7, "string", 1, None, None)}
