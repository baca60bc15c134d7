"""Session settings, the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import math
import tempfile
from concurrent.futures import ThreadPoolExecutor
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are written for. Adaptive execution coalesces small shuffle
# partitions, turns joins against small runtime results into broadcasts and splits skewed
# shuffle partitions; ANSI mode turns overflow and bad casts into errors.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Stored sums are compressed, and removed once nothing refers to them any more.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (running sums of every key) is kept in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Bytes of stored input per scan split and per shuffle partition. Parsing a line and its
# aggregation buffers take a few times its stored size, so a split of this size is
# aggregated in an executor's memory share without spilling much.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024
# Upper bound on the initial shuffle partition count: map-output bookkeeping grows with
# map tasks times reduce partitions, and adaptive execution coalesces small partitions.
MAX_SHUFFLE_PARTITIONS = 50_000

# Largest row count that a size-checked broadcast accepts.
BROADCAST_ROW_LIMIT = 200_000


def build_session(
    master: str | None = None,
    app_name: str = "wordpairs",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; ``master`` only for local runs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def partition_settings(
    input_bytes: int,
    task_slots: int,
    target_bytes: int = TARGET_PARTITION_BYTES,
    max_partitions: int = MAX_SHUFFLE_PARTITIONS,
) -> dict[str, str]:
    """Scan and shuffle settings for ``input_bytes`` of stored input on ``task_slots`` cores.

    Every job starts from the raw lines, so the largest shuffles (the pair sums and the
    full ranking) scale with the input. The initial shuffle partition count gives each
    partition about ``target_bytes`` of input and at least two waves of tasks; adaptive
    execution then coalesces partitions that come out small. The full ranking
    range-partitions into exactly this many partitions.
    """
    wanted = math.ceil(max(input_bytes, 0) / target_bytes)
    partitions = min(max(wanted, 2 * task_slots), max(max_partitions, 2 * task_slots))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
    }


def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size in storage of the files under ``paths``, from file-system metadata."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        total += hpath.getFileSystem(conf).getContentSummary(hpath).getLength()
    return int(total)


def size_for_input(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """Measure the input under ``paths`` and apply ``partition_settings`` to the session.

    The settings are SQL settings, so they take effect for jobs planned after the call.
    Returns the applied settings.
    """
    settings = partition_settings(stored_bytes(spark, paths), spark.sparkContext.defaultParallelism)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set up for ``checkpoint()``.

    On a cluster the setting must name storage every executor reaches. Only a local
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="wordpairs-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, kind: str) -> str:
    """A new, not yet existing folder under the shared folder, unique to this call."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}/{stamp}-{uuid.uuid4().hex[:12]}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Materialise ``df`` once and mark it for broadcast when it has at most ``max_rows``.

    The reliable checkpoint both pins the rows that were counted and cuts the lineage, so
    the size check and the join read the same data. Beyond the limit the join is left to
    the planner, which shuffles both sides.
    """
    checkpoint_dir(df.sparkSession)
    pinned = df.checkpoint(eager=True)
    rows = pinned.limit(max_rows + 1).count()
    return F.broadcast(pinned) if rows <= max_rows else pinned


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared folder.

    Used after large shuffles whose result feeds several branches: the branches then
    read the stored rows instead of recomputing them, and a lost executor does not send
    the job back to the raw input.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pin_all(*dfs: DataFrame) -> list[DataFrame]:
    """Pin several independent DataFrames, running their jobs side by side.

    Spark schedules jobs submitted from different threads concurrently, so the scans of
    unrelated inputs overlap instead of queueing behind each other.
    """
    if len(dfs) == 1:
        return [pin(dfs[0])]
    with ThreadPoolExecutor(max_workers=len(dfs)) as pool:
        return list(pool.map(pin, dfs))
