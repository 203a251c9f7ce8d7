"""Reading the text tables and storing intermediate results.

Long jobs cut their lineage with Parquet tables in the shared folder of the
session, so a lost executor costs a re-read, never a recomputation.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import work_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(base, f"{name}.parquet"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return work_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, computed once, written as Parquet and read back.

    Spark deletes the shuffle files behind it as soon as it is written, since nothing
    reads them again. They would otherwise fill the executors' disks until the job ends.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct ``row``, so that added columns never clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
