"""Spark session settings and the shared scratch area jobs write into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (coalescing, skew
# joins, runtime broadcast of small join sides), UTC timestamps and
# checkpoint files removed once their DataFrame is gone.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_conf(total_cores: int, partition_mb: int = 256) -> dict[str, str]:
    """Settings for a large cluster reading a very large feed.

    Shuffles start with about three partitions per core, and adaptive
    execution coalesces them towards ``partition_mb`` each, so a stage over
    little data does not run thousands of tiny tasks. Skewed partitions
    (a hot branch) are split once they exceed five times the median and the
    advisory size. Scan splits match the advisory size, so a task holds
    about that much input and spills little.
    """
    size = f"{partition_mb}m"
    return {
        **DEFAULT_CONF,
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": size,
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "starling") -> SparkSession:
    """A session with the settings the jobs expect (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="starling-ckpt-")
    sc.setCheckpointDir(local)
    return local


def scratch_root(spark: SparkSession, purpose: str = "run") -> str:
    """A new, unique folder under the shared checkpoint area."""
    return f"{ensure_checkpoint_dir(spark)}/starling/{purpose}-{uuid.uuid4().hex[:12]}"
