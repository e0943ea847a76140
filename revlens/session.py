"""Session settings and the shared work folder.

Jobs that materialise intermediate tables (iterative graph jobs, the report job, stream
state and stream outputs) write under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``. The folder is read from the session; only a single-machine
(``local``) session without one gets a temporary folder, so a job on a cluster never
falls back to a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit these jobs on a cluster: adaptive execution re-plans joins from
# runtime sizes (a small directory side becomes a broadcast only when measured small),
# splits skewed join partitions (one business holds a tenth of all reviews) and
# coalesces small shuffle partitions; RocksDB keeps large streaming state off-heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def sizing_conf(input_bytes: int, total_cores: int,
                target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan sizing for an input of ``input_bytes`` on ``total_cores`` cores.

    Scan splits and shuffle partitions are sized to about ``target_partition_bytes`` each
    (so sorts, aggregates and windows spill little), with three to twenty partitions per
    core (shuffles carry projected, partially aggregated rows, far less than the input);
    adaptive execution then coalesces partitions that turn out small and splits skewed
    ones that exceed five times the median.
    """
    by_size = -(-input_bytes // target_partition_bytes)
    partitions = min(max(3 * total_cores, by_size), 20 * total_cores)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "revlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext)."""
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and _is_local(spark):
        # A single-machine session (tests, local runs) has no shared storage to name;
        # its own temporary folder is shared by all its executor threads.
        folder = tempfile.mkdtemp(prefix="revlens-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() usable when only the conf names the folder."""
    folder = checkpoint_dir(spark)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
    except Exception:
        pass
    return folder


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return the checkpointed DataFrame.

    The rows are cached while they are written, so the plan runs once; the result reads
    the written files, which cuts the plan and the recovery lineage at this point.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint()
    finally:
        df.unpersist()
