"""Session helpers: building a session, reading input tables and choosing output folders.

Outputs of the jobs go below one shared folder. On a cluster that is the folder named by
``spark.checkpoint.dir`` (or ``ledgerline.output.dir`` when set), so every executor sees it.
Only a local session without either setting, such as a test session, gets a fresh temporary
folder of its own; on a cluster, where machines do not share such a folder, that is an error.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "ledgerline.output.dir"


def build_session(app: str = "ledgerline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC session zone, AQE on, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    shared_dir(spark)
    return spark


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the input table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints, taken from the session.

    Reads ``ledgerline.output.dir``, then ``spark.checkpoint.dir``, then the context's
    checkpoint folder. When none is set, a local session gets a temporary folder, which is also
    registered as its checkpoint folder, and any other session an error.
    """
    for value in (spark.conf.get(OUTPUT_CONF, None), spark.conf.get("spark.checkpoint.dir", None),
                  spark.sparkContext.getCheckpointDir()):
        if value:
            return value.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError(f"set spark.checkpoint.dir or {OUTPUT_CONF} to a folder that all machines of {master} share")
    local = tempfile.mkdtemp(prefix="ledgerline-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(OUTPUT_CONF, local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique output folder for one run of ``job`` below the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/ledgerline-runs/{job}/{stamp}-{uuid.uuid4().hex[:10]}"
