"""Tables the corpus operators hand from one step to the next.

Intermediate results are written below the session's shared folder and read back, which
cuts the lineage: a lost executor costs a re-read of finished files, not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh shared folder and return the written table."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame, name: str = "components") -> DataFrame:
    """Connected components of undirected links.

    ``links`` has long columns ``a`` and ``b``; the result has one row per linked node with
    ``node`` and ``root``, the smallest node of its component. Each pass lets every node
    point to its smallest neighbour, follows the pointers to their ends and contracts the
    links onto those ends, so the remaining links shrink at least by half of their nodes per
    pass. NULL ends and self-links are ignored; an input without links gives no rows.
    """
    pairs = stage(
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        f"{name}-links")
    result = None
    while result is None or not pairs.isEmpty():
        ends = pairs.select(F.col("a").alias("node"), F.col("b").alias("other")).union(pairs.select("b", "a"))
        roots = stage(ends.groupBy("node").agg(F.min("other").alias("other"))
                      .select("node", F.least("node", "other").alias("root")), f"{name}-roots")
        moved = True
        while moved:
            above = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = stage(roots.join(above, "root").select(
                "node", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), f"{name}-roots")
            moved = not roots.where("moved").isEmpty()
            roots = roots.select("node", "root")
        if result is None:
            result = roots
        else:
            above = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
            result = result.join(above, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
        for end in ("a", "b"):
            pairs = pairs.join(roots.select(F.col("node").alias(end), "root"), end).drop(end).withColumnRenamed("root", end)
        pairs = stage(pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                      f"{name}-links")
    return result
