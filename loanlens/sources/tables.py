"""Readers for the four loan tables, each with its fixed schema.

Every table is one Parquet dataset ``<base>/<name>.parquet``. Columns are
selected and cast to the documented types, so a reader always gets the same
schema and Parquet column pruning still applies to what a job uses.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_APPLICANT_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("employment_status", T.StringType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("loan_amount", T.DoubleType()),
    T.StructField("loan_tenure", T.IntegerType()),
    T.StructField("credit_score", T.DoubleType()),
    T.StructField("credit_utilization", T.DoubleType()),
    T.StructField("repayment_history", T.DoubleType()),
    T.StructField("num_defaults", T.IntegerType()),
    T.StructField("debt_to_income_ratio", T.DoubleType()),
    T.StructField("risk_label", T.StringType()),
])

CLEAN_APPLICANT_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("employment_status", T.StringType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("loan_amount", T.DoubleType()),
    T.StructField("loan_tenure", T.IntegerType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("credit_utilization", T.DoubleType()),
    T.StructField("repayment_history", T.IntegerType()),
    T.StructField("num_defaults", T.IntegerType()),
    T.StructField("debt_to_income_ratio", T.DoubleType()),
    T.StructField("risk_label", T.StringType()),
    T.StructField("monthly_emi", T.DoubleType()),
    T.StructField("emi_to_income_ratio", T.DoubleType()),
    T.StructField("risk_score_numeric", T.IntegerType()),
])

APPLICATION_SCHEMA = T.StructType([
    T.StructField("application_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("loan_amount", T.DoubleType()),
    T.StructField("loan_tenure", T.IntegerType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("credit_utilization", T.DoubleType()),
    T.StructField("repayment_history", T.IntegerType()),
    T.StructField("num_defaults", T.IntegerType()),
    T.StructField("employment_status", T.StringType()),
])

SCORED_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("p_low", T.DoubleType()),
    T.StructField("p_medium", T.DoubleType()),
    T.StructField("p_high", T.DoubleType()),
])

CSV_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "applicants": RAW_APPLICANT_SCHEMA,
    "applications": APPLICATION_SCHEMA,
    "scored_loans": SCORED_SCHEMA,
    "applicant_csv_lines": CSV_LINE_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return posixpath.join(base, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one loan table with its documented schema."""
    df = spark.read.parquet(table_path(base, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_applicants(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "applicants")


def read_applications(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "applications")


def read_scored(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scored_loans")


def read_csv_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "applicant_csv_lines")
