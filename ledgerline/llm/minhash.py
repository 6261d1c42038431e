"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

Two fixed permutations make the whole signature: the first scatters shingles over a circle of
positions, the second ranks the positions, and coordinate k is the smallest rank after the
second permutation is shifted by k. Bands of the signature bring similar documents together;
each compared pair is then decided on the full shingle sets.

Texts with equal sets are one class and take part once. In a band's bucket every class is
compared with one centre only, taken from the bucket's largest group, so even a bucket that holds a
third of all classes gives one comparison per member. As long as this joins groups, those still
apart are compared with new centres. What then remains is decided exactly: two sets are only
similar enough if they share one of their rarest shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.shingles import shingle_sets, text_chunks
from ledgerline.llm.tables import connected, stage
from ledgerline.session import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS = 20
ROWS = 4
# New centres, so many per bucket, are tried as long as one comparison in WORTHWHILE finds a link.
CENTRES = 4
WORTHWHILE = 50
# 64-bit numbers that hold the bitmap of a shingle set.
BITMAP = 16


def _rank(places: np.ndarray) -> np.ndarray:
    """The second permutation: a fixed shuffle of the 2^32 places on the circle."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        places ^= places >> np.uint32(shift)
        places *= np.uint32(factor)
    places ^= places >> np.uint32(16)
    return places


def circulant_signature(sets: list[np.ndarray], count: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``count`` coordinates per non-empty set of hashes.

    The first permutation is the hash itself, which scatters shingles over the circle.
    """
    starts = np.cumsum([0, *[len(s) for s in sets]])[:-1]
    places = (np.concatenate(sets) >> np.uint64(20)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(_rank(places + np.uint32(k)), starts) for k in range(count)], axis=1)


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITMAP * 64, dtype=bool)
    bits[(shingles >> np.uint64(8)) % np.uint64(len(bits))] = True
    return np.packbits(bits).view(np.int64)


def _may_be_similar(x: str, y: str, percent: int) -> Column:
    """False only where the bitmaps prove that the sets share less than ``percent`` % of their union.

    Every bit that one set has and the other lacks stands for at least one shingle of its own.
    """
    missing = lambda a, b: sum((F.bit_count(F.col(f"{a}_bits{i}").bitwiseAND(F.bitwise_not(F.col(f"{b}_bits{i}"))))
                                for i in range(BITMAP)), F.lit(0))
    n_x, n_y = F.col(f"{x}_n"), F.col(f"{y}_n")
    common = F.least(n_x - missing(x, y), n_y - missing(y, x))
    return common * 100 >= (n_x + n_y - common) * percent


def sign_documents(docs: DataFrame, words: int = SHINGLE_WORDS, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``class`` and ``buckets`` of each document row.

    ``class`` is a hash of the whole shingle set; it and ``buckets`` are NULL for documents
    without words.
    """
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in text_chunks(t.as_py() for t in batch.column("text")):
                sets = shingle_sets(texts, words)
                full = [s for s in sets if len(s)]
                if full:
                    cut = circulant_signature(full, bands * rows).reshape(len(full), bands, rows)
                    keys = iter([[int.from_bytes(hashlib.blake2b(b.tobytes() + bytes([i]), digest_size=8).digest(),
                                                 "little", signed=True) for i, b in enumerate(one)] for one in cut])
                classes = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)
                           if len(s) else None for s in sets]
                part = batch.slice(row, len(texts))
                row += len(texts)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(classes, pa.int64()),
                    pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ], ["doc_id", "text_hash", "n_shingles", "class", "buckets"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(sign, "doc_id long, text_hash long, n_shingles long, class long, buckets array<long>")


def _full_sets(texts: DataFrame, words: int) -> DataFrame:
    """``class``, its whole shingle set and a bitmap with a bit for every shingle, from one text per class."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for group in text_chunks(t.as_py() for t in batch.column("text")):
                sets = shingle_sets(group, words)
                yield pa.RecordBatch.from_arrays([
                    batch.column("class").slice(row, len(group)), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                    pa.array([_bitmap(s) for s in sets], pa.list_(pa.int64()))], ["class", "shingles", "bitmap"])
                row += len(group)

    return texts.mapInArrow(cut, "class long, shingles array<long>, bitmap array<long>")


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``share`` of their union that the full sets of each pair have in common, and whether it is ``percent`` %."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b").select(
        "a", "b", (F.size("of_a") + F.size("of_b")).alias("n"), F.size(F.array_intersect("of_a", "of_b")).alias("common"))
    union = F.col("n") - F.col("common")
    return both.select("a", "b", (F.col("common") / union).alias("share"), (F.col("common") * 100 >= union * percent).alias("linked"))


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``class`` and each of its rarest shingles that another class has too.

    Of two sets that share ``percent`` % of their union, each has at least that part of itself in
    common with the other. It cannot leave out all of a set's rarest shingles if one more of them is taken
    than the rest of the set may hold.
    """
    single = sets.select("class", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    known = single.groupBy("shingle").agg(F.count("*").alias("held"))
    ordered = single.join(known, "shingle").groupBy("class", "n").agg(F.array_sort(F.collect_list(F.struct("held", "shingle"))).alias("all"))
    return ordered.select("class", F.explode(F.slice("all", 1, F.expr(f"n - cast(ceil(n * {percent} / 100.0) as int) + 1"))).alias("one")) \
        .where("one.held > 1").select("class", "one.shingle")


def _merge(names: DataFrame, links: DataFrame) -> DataFrame:
    """Join the groups in ``names`` (``class`` and ``root``) that ``links`` connects."""
    ends = links
    for end in ("a", "b"):
        ends = ends.join(names.select(F.col("class").alias(end), "root"), end).drop(end).withColumnRenamed("root", f"{end}_")
    joined = connected(ends.withColumnsRenamed({"a_": "a", "b_": "b"}), "near-joined").select(
        F.col("node").alias("root"), F.col("root").alias("over"))
    return stage(names.join(joined, "root", "left").select("class", F.coalesce("over", "root").alias("root")), "near-groups")


def group_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT,
                          bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Assign every document to its group of near duplicates.

    ``docs`` needs ``doc_id`` and ``text``. One row per document row: ``doc_id``, ``text_hash``,
    ``n_shingles`` (distinct runs of ``words`` words), ``group``, a key of the documents reachable
    over pairs that share ``percent`` % of their shingles, ``component_id``, the smallest id among
    them, and ``kept``, true where that is the document's own id. Groups of different texts under one
    id, or without any, share a ``component_id`` but never a ``group``.

    NULL, empty and blank texts have no shingles and no ``group``, link with nothing and are kept. Repeated rows
    and equal texts are linked. A NULL id takes part but is never the smallest; a document whose
    group has no id at all keeps a NULL ``component_id`` and is kept. An empty table gives none.
    """
    signed = stage(docs.transform(lambda d: sign_documents(d, words, bands, rows)), "near-signatures")
    classes = signed.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.min(F.struct("text_hash", "doc_id")).alias("text"),
        F.first("buckets").alias("buckets"), F.first("n_shingles").alias("n_shingles"))
    classes = stage(classes, "near-classes")
    placed = classes.select("class", F.explode("buckets").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stage(placed.join(shared, "bucket"), "near-members")
    wanted = members.select("class").distinct().join(classes, "class").select(
        "class", F.col("text.doc_id").alias("of_id"), F.col("text.text_hash").alias("of_hash"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    found = texts.join(wanted, (F.col("text_hash") == F.col("of_hash")) & F.col("doc_id").eqNullSafe(F.col("of_id"))) \
        .select("class", "text")
    sets = stage(_full_sets(found, words).dropDuplicates(["class"]), "near-sets")

    roots = stage(members.select("class").distinct().withColumn("root", F.col("class")), "near-groups")
    compared, tried = None, 0
    while True:
        # A large group gets many centres: first one by chance in each bucket, then the members that
        # were most similar to those, as they are the likeliest to resemble what is still apart.
        grouped = members.join(roots, "class")
        if compared is None:
            rated = grouped.withColumn("central", F.lit(0.0))
        else:
            ends = compared.select(F.explode(F.array("a", "b")).alias("class"), "share")
            rated = grouped.join(ends.groupBy("class").agg(F.avg("share").alias("central")), "class", "left")
        best = Window.partitionBy("bucket", "root").orderBy(F.desc("central"), F.xxhash64("class", "bucket"), "class")
        centres = rated.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= (CENTRES if tried else 1))
        split = stage(grouped.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket").agg(
            F.max_by("root", F.struct("n", F.xxhash64("root", "bucket"))).alias("main"), F.count("*").alias("groups")).where("groups > 1"),
            "near-split-buckets")
        around = split.join(centres.select("bucket", F.col("root").alias("main"), F.col("class").alias("centre")), ["bucket", "main"])
        fresh = grouped.join(around, "bucket").where("root <> main").select(*_ordered("class", "centre")).distinct()
        if compared is not None:
            fresh = fresh.join(compared, ["a", "b"], "left_anti")
        told = stage(_compare(fresh, sets, percent), "near-compared")
        compared = told if compared is None else compared.unionAll(told)
        links, tried = told.where("linked"), told.count()
        joined = links.count()
        if joined:
            roots = _merge(roots, links.select("a", "b"))
        if joined * WORTHWHILE <= tried:
            break

    # A bucket of two is settled by the comparison with its centre.
    grouped = members.join(roots, "class")
    split = stage(grouped.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("groups"), F.sum("n").alias("n")).where(
        "groups > 1 and n > 2").select("bucket", "main"), "near-split-buckets")
    unsettled = stage(grouped.join(split, "bucket").select("class", "root").distinct(), "near-open")
    rare = stage(_prefixes(sets.join(unsettled, "class", "left_semi"), percent).join(unsettled, "class"), "near-rare")
    common = rare.groupBy("shingle").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    hopeful = rare.join(common, "shingle", "left_semi").select("class").distinct()
    left = stage(hopeful.join(grouped.join(split, "bucket"), "class").join(sets.select("class", "bitmap"), "class").join(
        classes.select("class", F.col("n_shingles").alias("n")), "class").select(
        "bucket", "class", "root", "main", "n", *[F.col("bitmap")[i].alias(f"bits{i}") for i in range(BITMAP)]), "near-left")
    aside, rest = (left.where(kept).select("bucket", F.col("class").alias(side), *[
        F.col(c).alias(f"{side}_{c}") for c in left.columns[4:] + ["root"]]) for side, kept in (("x", "root <> main"), ("y", "true")))
    apart = (F.col("x_root") != F.col("y_root")) & _may_be_similar("x", "y", percent)
    remaining = aside.join(rest, "bucket").where(apart).select(*_ordered("x", "y")).distinct().join(compared, ["a", "b"], "left_anti")
    links = stage(_compare(remaining, sets, percent).where("linked").select("a", "b"), "near-links")
    if not links.isEmpty():
        roots = _merge(roots, links)

    named = classes.join(roots, "class", "left").select(
        "class", "first_id", F.coalesce("root", "class").alias("root"))
    smallest = stage(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "near-smallest")
    groups = stage(named.join(smallest, "root").select("class", F.col("root").alias("group"), "component_id"), "near-names")
    return signed.join(groups, "class", "left").select(
        "doc_id", "text_hash", "n_shingles", "group",
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return group_near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows that repeat an id and text count as one document; a group keeps the row with its
    smallest id and, where texts under one id differ, the one with the smallest text hash.
    Documents without words are all kept.
    """
    groups = stage(group_near_duplicates(docs), "near-report")
    first = groups.where("n_shingles > 0 and kept").groupBy("group").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*")
    identity = [F.xxhash64("text").alias("__hash"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("__id")]
    kept = first.select(F.col("text_hash").alias("__hash"), identity[1])
    worded = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    full = docs.where(worded).select("*", *identity).join(kept, ["__hash", "__id"], "left_semi")
    return full.dropDuplicates(["__hash", "__id"]).select(*docs.columns).unionAll(docs.where(~worded))
