"""Header-CSV files in and out, with an explicit schema and exact round trips.

Writing keeps white space in text, doubles quotes inside fields, writes null
as an empty field and an empty string as ``""``; doubles use their shortest
round-trip form. Reading uses the given schema (never inferred) and fails on
a malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Spark's reader maps an unquoted empty field and a quoted "" both to the null
# value; a marker for the quoted form keeps empty strings apart from nulls.
_EMPTY_MARK = "\u0000empty\u0000"


def write_header_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as header CSV files into a new folder ``path``."""
    df.write.mode("errorifexists").options(**OPTIONS).option("emptyValue", '""').csv(path)
    return path


def read_header_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV files with ``schema``; quoted fields may span lines."""
    back = (spark.read.schema(schema).options(**OPTIONS).option("emptyValue", _EMPTY_MARK)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return back.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in text})
