"""An exactly-once sink for streaming aggregates in update mode.

Each micro-batch appends the rows it changed to ``<table>/batch=<id>/``, inside an
attempt folder that a commit marker makes visible. A batch that Spark replays after a
failure finds its marker and is skipped, and a batch stopped half-way leaves only an
uncommitted attempt that readers ignore. Reading the table resolves every key to the
row of its latest batch, which for an update-mode aggregate is its current value.

Every few batches the current rows are stored as a snapshot; readers start from the
latest committed snapshot and the batches after it, so reading does not grow with the
number of batches ever written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordpairs.sources.stage_io import commit_parquet, committed_attempt, list_dirs

BATCH_COL = "_batch"
SNAPSHOT_EVERY = 20


class ChangelogTable:
    """A table of keyed rows kept current by micro-batches of changed rows.

    With ``grouped`` a batch replaces all rows of each key it writes (a key then holds
    several rows, such as the report lines of one decade); otherwise it holds one row.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        schema: str,
        grouped: bool = False,
        snapshot_every: int = SNAPSHOT_EVERY,
    ):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.grouped = grouped
        self.snapshot_every = snapshot_every

    def _dir(self, kind: str, batch_id: int) -> str:
        return f"{self.path}/{kind}={batch_id:012d}"

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Store the changed rows of one micro-batch once, however often it is replayed."""
        spark = rows.sparkSession
        target = self._dir("batch", batch_id)
        if committed_attempt(spark, target):
            # The query still has to run: its state is committed by reading the batch.
            rows.write.format("noop").mode("overwrite").save()
        else:
            commit_parquet(rows.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")), target)
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            self._snapshot(spark, batch_id)

    def batch_rows(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The stored rows of one committed batch, read back without recomputing it."""
        attempt = committed_attempt(spark, self._dir("batch", batch_id))
        if not attempt:
            raise FileNotFoundError(f"batch {batch_id} of {self.path} is not committed")
        return spark.read.schema(f"{self.schema}, {BATCH_COL} bigint").parquet(attempt).drop(BATCH_COL)

    def _snapshot(self, spark: SparkSession, batch_id: int) -> None:
        target = self._dir("snapshot", batch_id)
        if committed_attempt(spark, target):
            return
        rows = self.current(spark).withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        commit_parquet(rows, target)

    def _committed(self, spark: SparkSession) -> tuple[int, str | None, list[tuple[int, str]]]:
        snapshot_id, snapshot, batches = -1, None, []
        for name in list_dirs(spark, self.path):
            kind, _, number = name.partition("=")
            if kind not in ("batch", "snapshot") or not number.isdigit():
                continue
            attempt = committed_attempt(spark, f"{self.path}/{name}")
            if not attempt:
                continue
            if kind == "snapshot" and int(number) > snapshot_id:
                snapshot_id, snapshot = int(number), attempt
            elif kind == "batch":
                batches.append((int(number), attempt))
        return snapshot_id, snapshot, batches

    def changes(self, spark: SparkSession) -> DataFrame:
        """The latest snapshot and every committed batch after it, with batch ids."""
        snapshot_id, snapshot, batches = self._committed(spark)
        paths = ([snapshot] if snapshot else []) + [p for b, p in batches if b > snapshot_id]
        if not paths:
            return spark.createDataFrame([], f"{self.schema}, {BATCH_COL} bigint")
        return spark.read.parquet(*paths)

    def current(self, spark: SparkSession) -> DataFrame:
        """The stored result: each key's rows from the latest batch that wrote the key."""
        changes = self.changes(spark)
        if self.grouped:
            latest = Window.partitionBy(*self.keys)
            return (
                changes.withColumn("_last", F.max(BATCH_COL).over(latest))
                .where(F.col(BATCH_COL) == F.col("_last"))
                .drop("_last", BATCH_COL)
            )
        values = [c for c in changes.columns if c not in self.keys and c != BATCH_COL]
        latest = changes.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in values])
