"""Session helpers: a tuned local session for tests and tools, and the shared
folders that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "spark.nestlake.lakeRoot"


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "nestlake", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on, the UI off and UTC time.

    On a cluster, leave ``master`` unset so spark-submit decides. Leave
    ``shuffle_partitions`` unset to keep the cluster's setting, or size it so each
    shuffle partition holds about 128-256 MB at the largest stage. Adaptive execution
    then coalesces small partitions and splits skewed ones at run time.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = (builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
                   .config("spark.default.parallelism", str(shuffle_partitions)))
    builder = (
        builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is the context's checkpoint directory, or ``spark.checkpoint.dir``. Only when
    neither is set is one installed under the warehouse location, which is shared
    storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake that jobs write to.

    It is ``spark.nestlake.lakeRoot`` when set, otherwise ``lake`` under the shared
    checkpoint folder.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark)
    return base.rstrip("/") + "/lake"


def stored(df: DataFrame, label: str, codec: str = "snappy") -> DataFrame:
    """Write ``df`` once, as Parquet in the shared checkpoint folder, and read it back.

    Plans that use it several times then read only the columns they need, and a lost executor
    costs no more than a read. Long texts take about half the space with ``codec="zstd"``.
    """
    path = fresh_folder(checkpoint_dir(df.sparkSession), label)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_folder(parent: str, label: str) -> str:
    """A new, unused folder name under ``parent`` for one run's output."""
    return f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
