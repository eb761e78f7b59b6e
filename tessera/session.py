"""Session helpers: recommended settings, working folders and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are tuned for. AQE coalesces small shuffles and splits skewed
# join partitions; RocksDB keeps large streaming state (vocabularies, seen ids) off-heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

# Largest number of rows a side may have before it is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000

# Largest size of such a side, measured as text.
BROADCAST_BYTE_LIMIT = 256 << 20


def cluster_conf(total_cores: int, input_bytes: int | None = None) -> dict[str, str]:
    """Partition settings for a cluster run over ``input_bytes`` of input.

    Scans split files into 128 MB pieces. Shuffles start with one partition for each 256 MB of
    input (at least three per core), so that a partition fits in executor memory at any
    size; AQE merges small ones toward 128 MB, and the skew-join rule splits a partition five
    times the median.
    """
    partitions = max(3 * total_cores, (input_bytes or 0) // (256 << 20))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    }


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    Only a local session without one gets a fresh folder of its own; a cluster session
    must name a shared folder, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tessera-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used for small tables derived from large inputs (per-vector sizes, topic key routes):
    their size check and every later use read the stored rows instead of recomputing them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``limit`` rows and BROADCAST_BYTE_LIMIT bytes.

    At most limit + 1 rows are read.
    """
    size = F.octet_length(F.to_json(F.struct(*(df[f"`{c}`"] for c in df.columns))))
    rows, size = df.select(size.alias("size")).limit(limit + 1).agg(F.count("*"), F.sum("size")).first()
    return rows <= limit and (size or 0) <= BROADCAST_BYTE_LIMIT


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Broadcast ``df`` when a size check said it is small, else leave the join to a shuffle."""
    return F.broadcast(df) if small else df


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, small: bool | None = None) -> DataFrame:
    """Broadcast ``df`` only when it has at most ``limit`` rows.

    The side is counted first unless the caller already checked it (``small``); it is
    meant for dimension-sized inputs such as bindings or subscriptions. A larger side is
    returned unchanged, so Spark plans a shuffle join and AQE can split skewed keys.
    """
    if small is None:
        small = fits_broadcast(df, limit)
    return broadcast_if(df, small)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system ``path`` names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
