"""Session settings that every job relies on."""

from pyspark.sql import functions as F

from tidemark.config import configure_session


def test_small_cached_frames_are_not_cut_into_every_shuffle_partition(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "64")
        configure_session(spark)
        cached = spark.range(100).groupBy(F.col("id") % 50).count().persist()
        assert cached.count() == 50
        assert cached.rdd.getNumPartitions() < 64
        cached.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
