"""Exact dedup against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New data is reduced to
digests, compared with the index by a sort-merge anti-join that shuffles only
the new side, and appended. Two texts are equal when they are identical once
white space (space and the ASCII controls tab to carriage return) is deleted.
Of equal texts the longest original stays, then the one with the smallest id.

Null texts count as empty, so null, empty and blank texts form one group. Texts
are hashed whole inside the JVM whatever their length. An empty table adds
nothing. Only the id and text columns are used, so other columns may have any
name. Ids are expected to be unique; rows that repeat an id are counted each,
and share the verdict when their texts are equal too. Rows without an id are
counted, and stay only if no equal text of the same length has an id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillwise.streaming.tables import BatchLog

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A group with more than this share of all rows is joined on its own.
HOT_SHARE = 0.001


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, digest, rank) of every row; of equal digests the smallest rank stays."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rank = F.struct((-F.length(text)).alias("shorter"), F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"))
    return docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
                       rank.alias("rank"))


class DigestIndex:
    """Digests of all texts seen so far, in a folder that all machines share.

    A load becomes visible as a whole once it is committed, and a load whose
    name was committed before adds nothing, so a job that lost its machines can
    be started again. ``buckets`` is the number of buckets of a new index, about one
    for each two million texts; an existing index keeps its own. Spark shuffles an
    index with fewer buckets than ``spark.sql.shuffle.partitions``, so a new one
    gets that many at least.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = BatchLog(spark, f"{self.root}/loads")
        self.table = None
        known = self._loads()
        self.buckets = known[0]["buckets"] if known else max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def _loads(self) -> list:
        return self.log.read("load string, buckets int").collect()

    def _open(self, id_type: str) -> None:
        """Name the index folder in the session's catalog."""
        name = f"digests_{uuid.uuid4().hex}"
        rank = f"struct<shorter: int, unnamed: boolean, id: {id_type}>"
        self.spark.sql(f"create table {name} (digest binary, rank {rank}, load string) using parquet "
                       f"partitioned by (load) clustered by (digest) sorted by (digest) into {self.buckets} buckets "
                       f"location '{self.root}/digests'")
        if self._loads():
            self.spark.sql(f"msck repair table {name}")
        self.table = name

    def _rows(self) -> DataFrame:
        """Digest and rank of the committed loads."""
        return self.spark.table(self.table).where(F.col("load").isin([r["load"] for r in self._loads()])).select("digest", "rank")

    def _unknown(self, new: DataFrame) -> DataFrame:
        """One row for each digest of ``new`` that is to be appended.

        Copies within ``new`` combine before they are sent to the buckets; the
        index is read where it lies.
        """
        best = new.groupBy("digest").agg(F.min("rank").alias("rank")).alias("new")
        known = self._rows().hint("merge").alias("known")
        return best.join(known, (F.col("new.digest") == F.col("known.digest")) & (F.col("known.rank") <= F.col("new.rank")), "left_anti")

    def add(self, new: DataFrame, load: str) -> bool:
        """Append the digests that the index lacks; False if ``load`` was added before.

        ``new`` comes from ``digests``. A known text is appended again only when
        its new row is to stay in place of the indexed one.
        """
        if self.table is None:
            self._open(new.schema["id"].dataType.simpleString())
        if self.log.has(load):
            return False
        attempt = f"{load}-{uuid.uuid4().hex[:8]}"
        (self._unknown(new).select("digest", "rank", F.lit(attempt).alias("load"))
         .write.format("parquet").mode("append").partitionBy("load").bucketBy(self.buckets, "digest").sortBy("digest")
         .saveAsTable(self.table))
        return self.log.append(self.spark.createDataFrame([(attempt, self.buckets)], "load string, buckets int"), load)

    def stays(self) -> DataFrame:
        """(digest, keep_id) of every text seen so far; read bucket by bucket."""
        return self._rows().groupBy("digest").agg(F.min("rank").alias("rank")).select("digest", F.col("rank.id").alias("keep_id"))


def verdicts(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """For each of ``rows`` (from ``digests``): the id that stays and the group's size.

    Groups with over a thousandth of all rows, at most a thousand groups, are
    joined by broadcast, so that no task receives a whole large group.
    """
    groups = rows.groupBy("digest").agg(F.count("*").alias("group_size"))
    hot_size = max(rows.count() * HOT_SHARE, 1)
    sized = groups.join(index.stays().hint("merge"), "digest")
    hot = F.broadcast(groups.where(F.col("group_size") > hot_size).join(index.stays().hint("merge"), "digest"))
    common = rows.join(hot, "digest")
    rest = rows.join(hot.select("digest"), "digest", "left_anti").join(sized.where(F.col("group_size") <= hot_size), "digest")
    return common.unionByName(rest).select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                                           F.lower(F.hex("digest")).alias("text_sha256"))


def without_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id") -> DataFrame:
    """The whole rows of ``docs`` that stay, once their digests were added to the index."""
    return docs.join(index.stays().select(F.col("keep_id").alias(id_col)), id_col, "left_semi").select(docs.columns)
