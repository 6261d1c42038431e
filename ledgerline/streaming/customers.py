"""Incremental customer load: validate and deduplicate batch files as they arrive.

Each micro-batch is validated row by row. Within a batch the smallest ``record_no`` per
trimmed id wins among valid rows; an id already claimed by an earlier batch makes every
row of it a duplicate. Two ways to remember claimed ids are offered:

- ``claims`` (default): every batch writes the ids it claimed into a claims table under
  its own ``batch_id``; a batch consults only claims of earlier batches. All of it is joins
  and aggregates in the JVM, and a replayed batch sees exactly what it saw the first time.
  Each batch scans the claimed ids of all earlier batches once, without a shuffle when the
  batch itself is small; every ``MERGE_EVERY`` batches they are merged, so their files stay few.
- ``store``: a keyed state store remembers each claimed id (``applyInPandasWithState``);
  a batch touches only its own ids, at the price of one Python call per id.

Every batch is written into its own ``batch_id`` partition with partition overwrite, so a
batch replayed after a failure replaces its own output instead of adding a second copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.functions.columns import date_any_format, flag_from_text, number_from_text, trim_text
from ledgerline.operators.quality import DUPLICATE_REASON, validate_rows
from ledgerline.operators.statistics import spread
from ledgerline.plans.customers import (CLEAN_COLUMNS, FIELDS, RAW_COLUMNS, REJECTED_COLUMNS, clean_customers,
                                        customer_checks)
from ledgerline.session import run_dir
from ledgerline.sources.files import path_exists, read_table_stream, string_schema

RAW_SCHEMA = StructType([StructField("record_no", LongType()), *string_schema(["batch_file", *FIELDS]).fields])
TAGGED_DDL = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields]
                       + ["_id string", "rejection_reason string"])
STATE_DDL = "winner long"
# Batches whose claims are merged into one table at a time.
MERGE_EVERY = 20
# A batch with no more ids than this is broadcast to the claims of earlier batches.
BROADCAST_IDS = 200_000


def _claim(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Tag the rows of one id in one batch: the first valid row ever wins, the rest are duplicates."""
    claimed = state.exists
    candidate = None
    for chunk in chunks:
        if chunk.empty:
            continue
        if claimed:
            yield chunk.assign(rejection_reason=DUPLICATE_REASON)
            continue
        chunk = chunk.sort_values("record_no")
        best = chunk.iloc[[0]]
        rest = chunk.iloc[1:]
        if candidate is not None and int(candidate["record_no"].iloc[0]) < int(best["record_no"].iloc[0]):
            rest = chunk
        else:
            if candidate is not None:
                rest = pd.concat([rest, candidate])
            candidate = best
        if not rest.empty:
            yield rest.assign(rejection_reason=DUPLICATE_REASON)
    if candidate is not None:
        state.update((int(candidate["record_no"].iloc[0]),))
        yield candidate.assign(rejection_reason=None)


def tag_stream(raw: DataFrame) -> DataFrame:
    """Streaming rows tagged with their first failing reason, duplicates across batches included."""
    parsed = _parsed_fields(raw.select(*RAW_COLUMNS, trim_text("customer_id").alias("_id")))
    checked = validate_rows(parsed, customer_checks())
    invalid = checked.filter(F.col("rejection_reason").isNotNull()).select(*RAW_COLUMNS, "_id", "rejection_reason")
    valid = checked.filter(F.col("rejection_reason").isNull()).select(*RAW_COLUMNS, "_id", "rejection_reason")
    claimed = valid.groupBy("_id").applyInPandasWithState(
        _claim, TAGGED_DDL, STATE_DDL, "append", GroupStateTimeout.NoTimeout)
    return invalid.unionByName(claimed)


def _parsed_fields(df: DataFrame) -> DataFrame:
    return df.withColumns({"_signup_date": date_any_format("signup_date"),
                           "_annual_income": number_from_text("annual_income"),
                           "_is_active": flag_from_text("is_active")})


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _route(tagged: DataFrame, out: str, batch_id: int) -> None:
    clean = clean_customers(tagged)
    rejected = tagged.filter(F.col("rejection_reason").isNotNull()).select(*REJECTED_COLUMNS)
    _write_partition(clean, f"{out}/customers", batch_id)
    _write_partition(rejected, f"{out}/quarantine", batch_id)


def _write_batch(out: str):
    """Route one tagged micro-batch into the customers and quarantine folders, idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _route(_parsed_fields(batch), out, batch_id)
    return write


def _claims(spark: SparkSession, path: str) -> DataFrame:
    # A batch without valid rows leaves no file to read the columns from.
    return spark.read.schema("_id string, record_no bigint, batch_id bigint").parquet(path)


def _earlier_claims(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """Ids claimed before ``batch_id``: those merged last, and those of the batches since.

    Which merged table a batch reads depends only on its number, so a replay reads the same one.
    """
    claims = _claims(spark, f"{out}/claims").filter(F.col("batch_id") < batch_id)
    merged = batch_id // MERGE_EVERY * MERGE_EVERY
    path = f"{out}/claims_merged/{merged}"
    complete = path_exists(spark, f"{path}/_SUCCESS")
    if merged == 0 or (merged != batch_id and not complete):
        return claims.select("_id")
    if not complete:
        # An attempt that failed half-way can only leave ids twice, which changes nothing.
        before = _earlier_claims(spark, out, batch_id - 1)
        before.unionAll(claims.filter(F.col("batch_id") == batch_id - 1).select("_id")).write.mode("append").parquet(path)
    return spark.read.schema("_id string").parquet(path).unionAll(claims.filter(F.col("batch_id") >= merged).select("_id"))


def _claim_batch(out: str):
    """Validate one raw micro-batch, claim its first valid rows against earlier claims, route it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = _parsed_fields(spread(batch).select(*RAW_COLUMNS, trim_text("customer_id").alias("_id")))
        checked = validate_rows(parsed, customer_checks()).persist()
        try:
            first = (checked.filter(F.col("rejection_reason").isNull())
                     .groupBy("_id").agg(F.min("record_no").alias("record_no")))
            claims = first
            if path_exists(spark, f"{out}/claims"):
                ids = first.select("_id")
                ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
                claims = first.join(_earlier_claims(spark, out, batch_id).join(ids, "_id", "left_semi"), "_id", "left_anti")
            _write_partition(claims, f"{out}/claims", batch_id)
            won = _claims(spark, f"{out}/claims").filter(F.col("batch_id") == batch_id).select(
                "_id", "record_no", F.lit(True).alias("_winner"))
            tagged = checked.join(won, ["_id", "record_no"], "left").withColumn(
                "rejection_reason", F.when(F.col("rejection_reason").isNull() & F.col("_winner").isNull(),
                                           F.lit(DUPLICATE_REASON)).otherwise(F.col("rejection_reason")))
            _route(tagged, out, batch_id)
        finally:
            checked.unpersist()
    return write


def run_customer_stream(raw: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                        state: str = "claims"):
    """Start (and with ``available_now`` finish) the incremental load from a streaming source.

    ``state`` chooses how claimed ids are remembered: ``claims`` or ``store`` (see above).
    """
    if state == "store":
        writer = tag_stream(raw).writeStream.foreachBatch(_write_batch(out))
    else:
        writer = raw.writeStream.foreachBatch(_claim_batch(out))
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def output_schema(spark: SparkSession, name: str) -> StructType:
    """Columns of an output table, ``customers`` or ``quarantine``, whether or not it has rows."""
    tagged = spark.createDataFrame([], TAGGED_DDL)
    rows = clean_customers(_parsed_fields(tagged)) if name == "customers" else tagged.select(*REJECTED_COLUMNS)
    return StructType([*rows.schema.fields, StructField("batch_id", LongType())])


def read_stream_output(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.read.schema(output_schema(spark, name)).parquet(f"{out}/{name}")


def register_stream_tables(spark: SparkSession, out: str, customers: str = "customers_stream",
                           quarantine: str = "customers_quarantine") -> None:
    """Expose the stream's output folders as catalog tables (external, partitioned by batch)."""
    for name, folder in ((customers, "customers"), (quarantine, "quarantine")):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in output_schema(spark, folder))
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (batch_id) LOCATION '{out}/{folder}'")
        spark.catalog.recoverPartitions(name)


def customer_quality_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw customer table into the customers and quarantine tables; return the customers."""
    out = run_dir(spark, "customer_quality_stream")
    source = read_table_stream(spark, root, "raw_customers", RAW_SCHEMA)
    run_customer_stream(source, out, f"{out}/_checkpoint")
    register_stream_tables(spark, out)
    return spark.table("customers_stream").select(*CLEAN_COLUMNS)
