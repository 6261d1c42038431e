"""Layers written in folders hold few files, and each file its rows in order."""

from ledgerline.sources.files import write_parquet


def test_folders_hold_few_files(spark, tmp_path):
    df = spark.range(20_000).selectExpr("id % 5 AS asset", "20000 - id AS day").repartition(16)
    write_parquet(df, str(tmp_path / "layer"), ["asset"], order=["day"])
    folders = sorted((tmp_path / "layer").glob("asset=*"))
    assert len(folders) == 5 and all(len(list(f.glob("*.parquet"))) <= 2 for f in folders)
    days = [r.day for r in spark.read.parquet(str(next(folders[0].glob("*.parquet")))).collect()]
    assert days == sorted(days) and spark.read.parquet(str(tmp_path / "layer")).count() == 20_000
