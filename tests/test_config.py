from pyspark.sql import functions as F

from tillwise.config import materialize

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _Recorded:
    """A frame that notes the session setting while it is written."""

    def __init__(self, df):
        self.df, self.sparkSession, self.write, self.seen = df, df.sparkSession, self, None

    def option(self, *_):
        return self

    def parquet(self, path):
        self.seen = self.sparkSession.conf.get(CLEANUP)
        self.df.write.parquet(path)


def test_shuffle_files_of_a_stored_stage_are_removed(spark):
    before = spark.conf.get(CLEANUP, "false")
    frame = _Recorded(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count())
    assert materialize(frame).count() == 7
    assert frame.seen == "true"
    assert spark.conf.get(CLEANUP, "false") == before
