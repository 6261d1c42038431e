"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Normalised vectors are projected onto random Gaussian directions, shifted and cut into steps
of fixed width; a table's bucket is the tuple of its steps. Vectors that share a bucket in any
of the tables are compared by cosine in double precision.

Equal vectors are one node with a weight. A large bucket is cut into blocks of bounded size
and every pair of blocks is one task's group, so no group grows with the data. A pair that
already met in an earlier table is skipped there, so that every link is counted once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import connected, stage
from ledgerline.session import read_table

SIMILAR = 0.95
STEP = 2.0
# Share of pairs right at the limit that may meet in no table.
MISSED = 0.005
BLOCK = 256


def table_shape(count: int, least: float = SIMILAR, missed: float = MISSED, step: float = STEP) -> tuple[int, int]:
    """Number of tables and of projections for ``count`` vectors.

    With these projections a vector shares a bucket with half an unrelated (orthogonal) vector on
    average, however many there are, so comparisons grow with the number of vectors and not with
    its square. The tables make up for the near pairs that so many projections separate.
    """
    def meet(cosine: float) -> float:
        """Chance that one projection puts two vectors into the same step."""
        width = step / math.sqrt(max(2 - 2 * cosine, 1e-9))
        return math.erf(width / math.sqrt(2)) - math.sqrt(2 / math.pi) / width * (1 - math.exp(-width * width / 2))

    projections = max(1, math.ceil(math.log(2 * max(count, 1)) / -math.log(meet(0))))
    return math.ceil(math.log(missed) / math.log1p(-meet(least) ** projections)), projections


class StableHash:
    """``tables`` bucket keys per vector from ``projections`` Gaussian projections each."""

    def __init__(self, size: int, tables: int, projections: int, step: float = STEP, seed: int = 5):
        random = np.random.default_rng([seed, size])
        self.directions = random.standard_normal((size, tables * projections))
        self.shifts = random.uniform(0, step, tables * projections)
        self.factors = random.integers(1, 1 << 62, projections, dtype=np.int64) * 2 + 1
        self.tables, self.step = tables, step

    def of(self, unit: np.ndarray) -> np.ndarray:
        steps = np.floor((unit @ self.directions + self.shifts) / self.step).astype(np.int64)
        return (steps.reshape(len(unit), self.tables, -1) * self.factors).sum(axis=2)


def _unit(vectors: list) -> np.ndarray:
    rows = np.array(vectors, dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_vectors(vectors: DataFrame, tables: int, projections: int, step: float = STEP) -> DataFrame:
    """Add ``buckets``, one key per table, to rows of ``node`` and a finite, non-zero ``vector``."""
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: dict[int, StableHash] = {}
        for batch in batches:
            frame = batch.to_pandas()
            for size, rows in frame.groupby(frame["vector"].map(len)):
                if size not in hashes:
                    hashes[size] = StableHash(size, tables, projections, step)
                keys = hashes[size].of(_unit(rows["vector"].tolist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["node"]), pa.array(rows["vector"].tolist(), pa.list_(pa.float64())),
                     pa.array(list(keys), pa.list_(pa.int64()))], ["node", "vector", "buckets"])

    return vectors.select("node", "vector").mapInArrow(place, "node long, vector array<double>, buckets array<long>")


def _linked_pairs(frame: pd.DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all linked pairs within runs of equal ``meeting`` that no earlier table has."""
    meeting, slot = frame["meeting"].to_numpy(), frame["slot"].to_numpy()
    first, second, block = (frame[c].to_numpy() for c in ("first", "second", "block"))
    node, buckets = frame["node"].to_numpy(), np.stack(frame["buckets"].tolist())
    unit = _unit(frame["vector"].tolist())
    lefts, rights = [], []
    for apart in range(1, len(frame)):
        a = np.flatnonzero(meeting[:-apart] == meeting[apart:])
        if not len(a):
            break
        b = a + apart
        a, b = (x[(node[a] != node[b]) & ((first[a] == second[a]) | (block[a] != block[b]))] for x in (a, b))
        earlier = np.arange(buckets.shape[1]) < slot[a][:, None]
        new = ~((buckets[a] == buckets[b]) & earlier).any(axis=1)
        a, b = a[new], b[new]
        near = np.einsum("ij,ij->i", unit[a], unit[b]) >= least
        lefts.append(a[near])
        rights.append(b[near])
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *lefts]), np.concatenate([none, *rights])


def _summarise(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """Per linked row of ``frame``: its node, the smallest row it reaches here and the linked weight."""
    out = []
    for _, rows in frame.groupby(frame["vector"].map(len)):
        a, b = _linked_pairs(rows, least)
        weight, node = rows["weight"].to_numpy(), rows["node"].to_numpy()
        linked = np.zeros(len(rows), dtype=np.int64)
        np.add.at(linked, a, weight[b])
        np.add.at(linked, b, weight[a])
        reach, before = np.arange(len(rows)), None
        while before is None or (reach != before).any():
            before = reach.copy()
            np.minimum.at(reach, a, before[b])
            np.minimum.at(reach, b, before[a])
            reach = reach[reach]
        some = linked > 0
        out.append(pd.DataFrame({"a": node[some], "b": node[reach[some]], "weight": linked[some]}))
    return pd.concat(out)


def _compare(least: float):
    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            last = frame["meeting"].to_numpy() == frame["meeting"].iloc[-1] if len(frame) else np.zeros(0, dtype=bool)
            held = frame[last]
            if not last.all():
                yield _summarise(frame[~last], least)
        if held is not None and len(held):
            yield _summarise(held, least)

    return compare


def group_near_vectors(vectors: DataFrame, least: float = SIMILAR, missed: float = MISSED, step: float = STEP,
                       block: int = BLOCK) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and name their groups.

    ``vectors`` needs ``vec_id`` and ``embedding`` (numbers); other columns are ignored. One row
    per input row: ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id reachable, its own included) and ``kept``, true where that is the own id.

    Two vectors right at the limit are missed with a probability of ``missed``, closer ones hardly
    ever. Vectors that are NULL, empty or zero or that hold NULL or non-finite numbers
    link with nothing, as do vectors of different length. Repeated rows link with each other. An
    empty table gives no rows.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.coalesce(F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                       & F.exists(value, lambda x: x != 0), F.lit(False))
    # Adding 0.0 makes -0.0 and 0.0 one value.
    rows = vectors.select("vec_id", F.when(sound, F.transform(value, lambda x: x + F.lit(0.0))).alias("vector")) \
        .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    nodes = rows.where("vector is not null").groupBy("node").agg(
        F.first("vector").alias("vector"), F.count("*").alias("weight"), F.min("vec_id").alias("first_id"))
    nodes = stage(nodes, "vector-nodes")
    tables, projections = table_shape(nodes.count(), least, missed, step)
    placed = stage(bucket_vectors(nodes, tables, projections, step), "vector-buckets")
    bucket = placed.select("node", F.size("vector").alias("length"), F.posexplode("buckets").alias("slot", "bucket"))
    key = ["slot", "bucket", "length"]
    shared = stage(bucket.groupBy(key).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n"))
                   .where("n > 1"), "vector-shared")
    own = F.pmod(F.xxhash64("node", "slot"), F.col("blocks")).cast("int")
    meetings = bucket.join(shared, key).withColumn("block", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other")) \
        .select("node", "slot", "block", "first", "second",
                F.xxhash64("slot", "bucket", "length", "first", "second").alias("meeting"))
    full = meetings.join(placed, "node").join(nodes.select("node", "weight"), "node")
    found = full.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(
        _compare(least), "a long, b long, weight long")
    found = stage(found, "vector-links")
    roots = connected(found, "vector-groups")
    linked = found.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("linked"))
    named = nodes.select("node", "weight", "first_id").join(linked, "node", "left").join(roots, "node", "left") \
        .withColumn("root", F.coalesce("root", "node"))
    named = stage(named, "vector-roots")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stage(named.join(smallest, "root").select(
        "node", "component_id", (F.col("weight") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")), "vector-names")
    return rows.select("vec_id", "node").join(groups, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vector_report(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-duplicate vectors over the whole embeddings table."""
    return group_near_vectors(read_table(spark, root, "embeddings"))
