"""Session settings the library's semantics depend on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# SQL settings every job relies on: ANSI arithmetic (decimal overflow is an error),
# a fixed session zone (all warehouse timestamps are zoneless), JSON objects with a
# repeated key keep the last value (as a row-by-row JSON decoder would), and adaptive
# execution so joins switch to broadcast only after the small side's size is measured,
# and skewed join partitions are split at run time.
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs need to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir`` when set. Only a local session without
    one gets a fresh folder under the system temporary directory; on a cluster a
    machine-local folder would not be shared by the executors, so an unset setting is an
    error there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the checkpoint folder for a job's written tables.

    Only its name is made here: whoever writes to it creates it in the shared store.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def build_session(master: str | None = None, app_name: str = "ledgerline", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the required settings; the UI stays off."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def materialize(df, name: str = "stage", compression: str = "snappy"):
    """Write ``df`` once as Parquet under the checkpoint folder and return it read back.

    This cuts the lineage like a reliable checkpoint, but computes ``df`` a single time
    (an eager checkpoint of an uncached plan computes it twice), stores it compressed and
    columnar, and gives later plans real file sizes to choose join strategies from.
    """
    spark = df.sparkSession
    path = work_dir(spark, name) + "/data"
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
