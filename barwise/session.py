"""Session helpers: a tuned session builder and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every barwise job relies on: adaptive execution re-plans shuffles
# (partition coalescing, skewed-join splitting, runtime broadcast choice) and
# UTC keeps calendar functions independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpoint files of a DataFrame are removed once nothing refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "barwise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None,
                  driver_memory: str = "12g") -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    if master.startswith("local"):
        # In local mode the driver JVM runs every task; give it room.
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The folder comes from the SparkContext or from ``spark.checkpoint.dir``.
    Only a local-mode session without one gets a fresh folder of its own; a
    cluster must name a shared folder, since a machine-local one would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barwise-ckpt-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where later steps must all see exactly the same rows (for example a
    random split, or a table that several jobs read), and where a recompute
    after a lost executor must not change them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh output location under the session's shared checkpoint folder.

    Jobs that must write and read back (exports, quarantine tables, state)
    use it when the caller names no location; it lives on the storage the
    cluster shares, never on one machine's disk.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/barwise-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch folder and read it back.

    Like ``materialize`` this cuts the lineage, but the rows are compressed
    and later steps read only the columns that they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
