"""Mix document sources to target weights with Efraimidis-Spirakis sampling.

Every source gets a budget of words. Complete passes over the source come first; what is
left of the budget is filled by weighted sampling without replacement: each document draws
an exponential key divided by its quality weight, documents are taken in key order, and a
running sum of their sizes tells where the budget ends.

Everything is expressed with built-in column functions. Running sums are split: a source is
cut into key ranges, ranges are summed first, and only the rows of one range are ordered
together, so no source is ever ordered in one task. Ranges are equally wide in the logarithm of
the key. An exponential key has at most 1/e of its probability in any unit of its logarithm,
whatever its weight, so a range stays small however quality is spread over the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stage
from ledgerline.session import read_table

SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_PASSES = 2.0
ROWS_PER_RANGE = 100_000
# Key ranges per unit of the key's logarithm, for every ROWS_PER_RANGE documents of a source.
RANGES_PER_UNIT = 32

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """Sampling weight from 0.1 to 1: the share of characters that are letters or white space."""
    odd = F.regexp_count(text, F.lit(r"[^\p{L}\s]"))
    return F.greatest(F.lit(0.1), F.coalesce(1 - odd / F.nullif(F.length(text), F.lit(0)), F.lit(1.0)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                   total_share: float = TOTAL_SHARE, most_passes: float = MOST_PASSES) -> DataFrame:
    """Word budget of each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in code-point order,
    NULL last, take the ``weights`` in turn and share ``total_share`` of all words by them. No
    budget exceeds ``most_passes`` times its source's size: the excess goes to the others by
    weight. With sources ordered by the level at which they fill up, running sums give the
    common level at once. Adds ``source_no`` and ``target``.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    most = numbered.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most_passes)))
    fills = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, onward = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(total_share))
    level = (budget - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = most.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))).over(everything)
    return levels.withColumn("common", open_level).select(
        "source", "source_no", "source_size",
        F.least("most", F.coalesce(F.col("common") * F.col("weight"), "most")).alias("target"))


def plan_mixture(docs: DataFrame, quality: Column | None = None, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                 total_share: float = TOTAL_SHARE, most_passes: float = MOST_PASSES, seed: int = 17) -> DataFrame:
    """What the mixture takes from each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; ``quality`` is a positive weight (by
    default ``text_quality``). One row per document row: ``doc_id``, ``text_hash``, ``source``,
    ``size`` in words, ``source_size``, ``target`` of the source, ``taken`` words with repeats,
    and ``copies``, the whole documents to emit: a document cut by the budget's end counts when
    at least half of it fits.

    Keys depend only on ``seed``, id and text, so reruns agree; ties order by id and text, and
    rows equal in both are interchangeable. A NULL source is a source of its own. NULL and empty
    texts have size 0: nothing is taken from them, and they are emitted once per complete pass.
    An empty table gives no rows. NULL or non-positive weights count as the smallest weight.
    """
    text = F.col("text")
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weight = F.greatest(F.coalesce(quality if quality is not None else text_quality(text), F.lit(0.0)), F.lit(1e-6))
    sized = stage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", word_count(text).alias("size"),
                              (-F.log(draw) / weight).alias("key")), "mixture-sizes")
    sums = stage(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")),
                 "mixture-sources")
    targets = source_targets(sums.select("source", "source_size"), weights, total_share, most_passes)
    sources = stage(targets.join(sums.select(F.col("source").alias("name"), "n_docs"),
                                 F.col("source").eqNullSafe(F.col("name"))).drop("name"), "mixture-targets")
    ranges = F.ceil(F.col("n_docs") / ROWS_PER_RANGE) * RANGES_PER_UNIT
    placed = sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))) \
        .drop("name").withColumn("range", F.floor(F.log("key") * ranges))
    earlier = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stage(placed.groupBy("source_no", "range").agg(F.sum("size").alias("range_size")), "mixture-ranges") \
        .select("source_no", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("range_start"))
    inside = Window.partitionBy("source_no", "range").orderBy("key", "doc_id", "text_hash") \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("range_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    passes = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    rest = F.floor(F.col("target") - F.col("passes") * F.col("source_size"))
    part = F.least("size", F.greatest(F.col("rest") - F.col("before"), F.lit(0)))
    return placed.join(starts, ["source_no", "range"]).withColumn("before", before).withColumn("passes", passes) \
        .withColumn("rest", rest).withColumn("part", part).select(
            "doc_id", "text_hash", "source", "size", "source_size", "target",
            (F.col("passes") * F.col("size") + F.col("part")).cast("long").alias("taken"),
            (F.col("passes") + ((F.col("part") * 2 >= F.col("size")) & (F.col("size") > 0)).cast("int"))
            .cast("int").alias("copies"))


def mixture_report(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mixture takes from every document, beside its source's budget."""
    return plan_mixture(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed collection: each document as often as the mixture takes it, with all its columns."""
    plan = plan_mixture(docs).where("copies > 0").groupBy("doc_id", "text_hash").agg(F.max("copies").alias("__copies"))
    plan = plan.withColumnsRenamed({"doc_id": "__doc_id", "text_hash": "__hash"})
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.xxhash64("text") == F.col("__hash"))
    return docs.join(plan, same).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(
        *[docs[c] for c in docs.columns])
