"""Tables written one batch at a time, each batch visible only once its
commit marker exists.

A batch is written into its own fresh folder and then a marker naming
that folder is written. Readers take only marked folders, so a crash mid
write leaves nothing visible, and writing a batch id that is already
marked is skipped. That makes a re-run micro-batch or a re-run job
harmless. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillwise.config import shared_dir

# Bump when the layout of stored tables changes, so old state is not reused.
LAYOUT = "v7"


def stable_root(spark: SparkSession, job: str, source: str) -> str:
    """A folder that stays the same across runs of ``job`` on ``source``,
    so restarts find their checkpoints and committed batches."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tillwise/{LAYOUT}/{job}-{digest}"


class BatchLog:
    """Batches of rows under ``root``, committed by id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> list:
        try:
            rows = (self.spark.read.option("recursiveFileLookup", "true")
                    .schema("batch string, folder string").json(f"{self.root}/_commits").collect())
        except AnalysisException:
            return []
        return rows

    def committed(self) -> dict[str, str]:
        return {r["batch"]: r["folder"] for r in self._commits()}

    def has(self, batch: str) -> bool:
        return batch in self.committed()

    def append(self, df: DataFrame, batch: str) -> bool:
        """Write ``df`` as batch ``batch`` unless it is already committed."""
        if self.has(batch):
            return False
        tag = uuid.uuid4().hex[:8]
        folder = f"{self.root}/data/{batch}-{tag}"
        df.write.parquet(folder)
        marker = self.spark.createDataFrame([(batch, folder)], "batch string, folder string")
        marker.coalesce(1).write.json(f"{self.root}/_commits/{batch}-{tag}")
        return True

    def append_parts(self, parts: dict[str, DataFrame], batch: str) -> bool:
        """Write several tables as one batch, visible together or not at all."""
        if self.has(batch):
            return False
        tag = uuid.uuid4().hex[:8]
        folder = f"{self.root}/data/{batch}-{tag}"
        for name, df in parts.items():
            df.write.parquet(f"{folder}/{name}")
        marker = self.spark.createDataFrame([(batch, folder)], "batch string, folder string")
        marker.coalesce(1).write.json(f"{self.root}/_commits/{batch}-{tag}")
        return True

    def read_part(self, name: str, schema: str, batches: list[str] | None = None) -> DataFrame:
        """One table of every committed multi-table batch (or of ``batches``)."""
        commits = self.committed()
        folders = [f for b, f in sorted(commits.items()) if batches is None or b in batches]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{f}/{name}" for f in folders])

    def read(self, schema: str) -> DataFrame:
        """The rows of all committed batches, read in one call."""
        folders = sorted(self.committed().values())
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)


class UpsertTable(BatchLog):
    """Rows keyed by ``keys``; the newest committed batch wins per key.

    Batch ids are zero-padded numbers (stream epochs), so text order is
    batch order.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        super().__init__(spark, root)
        self.keys = keys

    def upsert(self, df: DataFrame, epoch: int) -> bool:
        batch = f"{epoch:012d}"
        return self.append(df.withColumn("_batch", F.lit(batch)), batch)

    def current(self, schema: str) -> DataFrame:
        """The newest row of every key. Older ones drop out before the shuffle."""
        rows = self.read(f"{schema}, _batch string")
        values = [c for c in rows.columns if c not in (*self.keys, "_batch")]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
        return newest.select(*[F.col(c) if c in self.keys else F.col(f"_row.{c}").alias(c) for c in rows.columns if c != "_batch"])
