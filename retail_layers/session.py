"""Session helpers: a tuned session builder and the shared scratch location.

Jobs that store tables or keep streaming state need a folder every executor can
reach. On a cluster that is ``spark.checkpoint.dir``; we read it from the session
and only fall back to a fresh local folder when the session runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins from runtime sizes (broadcasting a
# side only once it is measured small) and splits skewed join partitions. Allowing
# co-partitioning on a subset of join keys lets chained joins share one shuffle.
# Streaming state (every receipt key seen, per-day customer sets) lives in RocksDB on
# the executors' local disks instead of the JVM heap, with changelog checkpoints.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "retail_layers", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and split settings for a run over about ``input_bytes`` of Parquet on
    ``total_cores`` executor cores.

    The initial shuffle partition count is high enough that a partition of the largest
    shuffle (assumed no larger than the input) stays near ``target_partition_bytes``,
    and at least three waves of tasks; adaptive execution then coalesces small
    partitions towards the same advisory size and splits skewed ones above four times it.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and the session is local, a fresh local folder is created and
    registered, so local runs and tests work without extra setup. On a cluster an
    unset value is an error: a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that store tables")
    root = tempfile.mkdtemp(prefix="retail-layers-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED_FLAG = "retail_layers.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Only the operators that run Python inside tasks (grouped pandas state functions)
    need it. The package is zipped on the driver and distributed with ``addPyFile``,
    as ``--py-files`` would; a deployment that installs the package on every node can
    skip this.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="retail-layers-code-")) / "retail_layers.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for path in package.rglob("*.py"):
            zf.write(path, Path("retail_layers") / path.relative_to(package))
    spark.sparkContext.addPyFile(str(archive))
    spark.conf.set(_SHIPPED_FLAG, "true")
