"""Daily request volume by submission time, kept up to date by a stream.

Requests arrive days or weeks after submission, and files may come in any
order. Each micro-batch is counted on its own, and its counts are stored per
day and batch; a day's volume is their sum. So no request is too late to count,
and the stream holds no state. Every batch commits a new version of the table,
so readers always see whole tables. A replayed batch replaces its own counts.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.exprs import utc_day
from loanlens.session import work_path
from loanlens.sources import store
from loanlens.sources.tables import APPLICATION_SCHEMA, read_applications, table_path
from loanlens.streaming.assess_stream import _is_dir


def daily_counts(df: DataFrame) -> DataFrame:
    """Requests per submission day and those arriving over an hour late (batch form)."""
    late = F.col("received_at") > F.col("submitted_at") + F.expr("INTERVAL 1 HOUR")
    return (df.groupBy(utc_day("submitted_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_requests")))


def start_volume_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                        files_per_trigger: int = 1):
    folder, name = posixpath.split(source.rstrip("/"))
    reader = spark.readStream.schema(APPLICATION_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    if name.endswith(".parquet") and not _is_dir(spark, source):
        reader, source = reader.option("pathGlobFilter", name), folder

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        rows = daily_counts(batch).withColumn("epoch", F.lit(epoch_id).cast("long"))
        prev = store.latest_committed(spark, root)
        if prev is not None:
            rows = spark.read.parquet(prev).where(F.col("epoch") != epoch_id).unionByName(rows)
        store.write_parquet(rows, store.new_version(root))

    return (reader.parquet(source).writeStream.foreachBatch(each_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def volume_by_day(spark: SparkSession, version: str) -> DataFrame:
    """Requests and late requests per day, summed over the batches of a stored version."""
    return spark.read.parquet(version).groupBy("day").agg(
        F.sum("requests").alias("requests"), F.sum("late_requests").alias("late_requests"))


def daily_request_volume_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the volume stream over the stored requests and return the day table."""
    fp = store.input_fingerprint(spark, table_path(base, "applications"))
    home = work_path(spark, "daily_volume", fp)
    query = start_volume_stream(spark, table_path(base, "applications"), posixpath.join(home, "table"),
                                posixpath.join(home, "checkpoint"))
    query.awaitTermination()
    version = store.latest_committed(spark, posixpath.join(home, "table"))
    if version is None:
        return daily_counts(read_applications(spark, base).limit(0))
    return volume_by_day(spark, version)


DAILY_REQUEST_VOLUME_STREAM_SQL = """
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE received_at > submitted_at + INTERVAL 1 HOUR)::BIGINT AS late_requests
FROM applications GROUP BY 1"""
