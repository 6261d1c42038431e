"""Readers and writers for files and catalog tables.

Writers replace what is at their target, as a layer refresh does. Single-file export goes
through one task by nature, so it is meant for results, not for raw layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# CSV writer options that keep values as they are: no trimming, quotes doubled, empty text
# written as an empty quoted field and NULL as nothing.
FAITHFUL_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": '""',
}


def read_catalog_table(spark: SparkSession, table: str, db: str | None = None) -> DataFrame:
    """Scan a table registered in the catalog."""
    return spark.table(f"{db}.{table}" if db else table)


def register_files(spark: SparkSession, table: str, path: str) -> None:
    """Register the Parquet files at ``path`` as catalog table ``table``; nothing is copied."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(table, path=path, source="parquet")


def read_in_order(spark: SparkSession, folder: str, position: str = "position") -> DataFrame:
    """The rows of the Parquet files in ``folder``, numbered from 1 in order of file name and place.

    Only the number of rows per file is summed up in order; the rows themselves are not sorted.
    """
    rows = spark.read.parquet(folder)
    placed = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_file").agg(F.count("*").alias("_n")).select(
        "_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return placed.join(starts, "_file").select((F.col("_start") + F.col("_row") + 1).alias(position), *rows.columns)


# How a missing value may be written, apart from an empty field.
MISSING = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
INTEGER = r"^\s*[+-]?[0-9]+\s*$"
NUMBER = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
TRUTH = r"^\s*(?i:true|false)\s*$"


def infer_column_types(text: DataFrame) -> list[tuple[str, str, int]]:
    """Name, narrowest type and number of missing values of every text column.

    The type is the first of ``bigint``, ``double``, ``boolean`` and ``string`` that fits all values, and
    ``double`` without any. Which types still fit is found per task and combined, so every
    value of every file counts and their order does not.
    """
    checks = []
    for i, name in enumerate(text.columns):
        column = F.col(f"`{name}`")
        given = F.when((column != "") & ~column.isin(*MISSING), column)
        whole = F.when(given.isNotNull(), given.rlike(INTEGER) & given.try_cast("bigint").isNotNull())
        fits = (whole, given.rlike(NUMBER), given.rlike(TRUTH))
        checks += [F.count_if(given.isNull()).alias(f"missing{i}"), *(F.bool_and(fit).alias(f"fits{i}_{k}") for k, fit in enumerate(fits))]
    found = text.agg(*checks).first()
    kind = lambda i: next((t for k, t in enumerate(("bigint", "double", "boolean")) if found[f"fits{i}_{k}"]),
                          "double" if found[f"fits{i}_0"] is None else "string")
    return [(name, kind(i), found[f"missing{i}"]) for i, name in enumerate(text.columns)]


def read_csv_text(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files with a header, all columns as the text that they hold."""
    return spark.read.options(**{**FAITHFUL_CSV, "multiLine": "true", "emptyValue": ""}).csv(folder)


def with_types(text: DataFrame, types: list[tuple[str, str, int]]) -> DataFrame:
    """Convert text columns to the types found by ``infer_column_types``; missing values become NULL."""
    return text.select(*[F.when((F.col(f"`{name}`") != "") & ~F.col(f"`{name}`").isin(*MISSING), F.col(f"`{name}`"))
                         .try_cast(kind).alias(name) for name, kind, _ in types])


def read_csv_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files with a header, each column with the narrowest type that fits all its values."""
    text = read_csv_text(spark, folder)
    return with_types(text, infer_column_types(text))


def read_csv_records(spark: SparkSession, folder: str, columns: list[str], records: str) -> DataFrame:
    """Records of all CSV files in ``folder`` as text, with ``source_file`` and ``source_row`` (from 1).

    Every file has its own header: ``columns`` are found in it by name, whatever their order, and
    are NULL where a file lacks them. A quoted line break does not end a record. The records are
    written to ``records`` once, so that their numbers stay the same when a task runs again.
    """
    commas = spark.read.text(folder).agg(F.max(F.regexp_count("value", F.lit(",")))).first()[0] or 0
    fields = [f"_f{i}" for i in range(commas + 1)]
    read = spark.read.schema(", ".join(f"{f} string" for f in fields)).options(**{
        **FAITHFUL_CSV, "header": "false", "multiLine": "true", "emptyValue": ""}).csv(folder)
    # A file with quoted line breaks is read by one task, in order, so ids within a file have no gaps.
    write_parquet(read.select(F.col("_metadata.file_name").alias("source_file"), F.array(*fields).alias("_values"),
                              F.monotonically_increasing_id().alias("_at")), records)
    placed = spark.read.parquet(records)
    headers = placed.groupBy("source_file").agg(F.min_by("_values", "_at").alias("_header"), F.min("_at").alias("_start"))
    value = lambda name: F.get("_values", (F.array_position("_header", name) - 1).cast("int")).alias(name)
    return placed.join(headers, "source_file").filter("_at > _start").select(
        "source_file", (F.col("_at") - F.col("_start")).alias("source_row"), *map(value, columns))


def text_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Select the declared columns by name as text, whatever else the input holds."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Scan a Parquet layer; a schema fixes column types, partition columns included."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, order: list[str] | None = None) -> None:
    """Replace the Parquet layer at ``path``, optionally one folder per partition value.

    Rows of one folder meet in few tasks first, which gives few files; the planner splits a value
    with many rows over several tasks. ``order`` sorts the rows within each file.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
        if order:
            df = df.sortWithinPartitions(*partition_by, *order)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a UTF-8 CSV folder with header, values written as they are."""
    df.write.mode("overwrite").options(**FAITHFUL_CSV).csv(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _hadoop_fs(spark, path)
    return fs.exists(hpath)


def write_csv_single(df: DataFrame, directory: str, name: str,
                     options: dict[str, str] | None = None) -> str:
    """Export a result as exactly one named CSV file ``<directory>/<name>``.

    The folder is replaced as a whole by the write. Rows are gathered into one writer task
    (the upstream work stays parallel) and the part file that task wrote is given its name;
    the marker files of the same write are removed, so the folder holds only that file.
    """
    spark = df.sparkSession
    opts = {**FAITHFUL_CSV, **(options or {})}
    directory = directory.rstrip("/")
    df.repartition(1).write.mode("overwrite").options(**opts).csv(directory)
    fs, dir_path, jvm = _hadoop_fs(spark, directory)
    written = [s.getPath() for s in fs.listStatus(dir_path)]
    target = jvm.org.apache.hadoop.fs.Path(f"{directory}/{name}")
    parts = [p for p in written if p.getName().startswith("part-")]
    if parts:
        fs.rename(parts[0], target)
    else:
        fs.create(target).close()
    for p in written:
        if p.getName().startswith(("_SUCCESS", "._SUCCESS")):
            fs.delete(p, False)
    return target.toString()


def write_json_report(df: DataFrame, path: str) -> None:
    """Persist a small report as JSON objects, one per line, in a single file."""
    df.coalesce(1).write.mode("overwrite").json(path)


def replace_table(df: DataFrame, name: str, path: str | None = None) -> int:
    """Replace catalog table ``name`` with ``df`` and return the number of rows loaded.

    With ``path`` the table's files live there (an external table in a shared folder).
    """
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name).count()


def string_schema(columns: list[str]) -> StructType:
    """A schema of nullable text columns."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_table_stream(spark: SparkSession, root: str, name: str, schema: StructType | str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` below ``root`` as they arrive.

    A table stored as a folder is watched as that folder; a table stored as a single file is
    watched through its parent folder with a file-name filter.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    fs, hpath, _ = _hadoop_fs(spark, path)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
    return reader.parquet(path)
