"""Session helpers: building a session and finding the shared working folder.

Jobs that write intermediate or final results need a folder every executor can
reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; it is
read from the running session. Only a local session without that setting gets
a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with adaptive execution and a UTC clock.

    Adaptive query execution re-plans joins at runtime from measured shuffle
    sizes (broadcasting a side only when it is measured to be small), splits
    skewed join partitions and coalesces small shuffle partitions. Spark
    removes checkpoint files once nothing refers to them any more.
    """
    builder = (SparkSession.builder.appName(app)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    shared_dir(spark)
    return spark


def scale_conf(input_bytes: int, cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings that keep shuffle and scan partitions near ``partition_bytes`` each.

    ``input_bytes`` is the size of the largest input scanned by a job and
    ``cores`` the total executor cores. Shuffle partitions start at about one
    per ``partition_bytes`` of input (never fewer than two waves of cores);
    adaptive execution then coalesces small ones and splits skewed ones.
    """
    shuffle = max(2 * cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session.

    Uses ``spark.checkpoint.dir`` when the session names one. A local session
    without it gets a fresh private folder; a cluster session without it is an
    error, because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="quarry-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def checkpointed(df):
    """Reliable checkpoint of ``df`` in the shared folder, which is set up first if needed.

    The data is written where every executor can read it, so the result
    survives the loss of the executors that computed it, and its lineage is cut.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/quarry-out/{label}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str):
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
