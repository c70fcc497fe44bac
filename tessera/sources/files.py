"""File sources and sinks: CSV read as text or with a declared schema, CSV/JSON/Parquet writes.

Writers default to ``errorifexists``: callers pass ``overwrite`` only for locations their own
run created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Headered UTF-8 CSV with every field as text (no inference pass)."""
    return (spark.read.option("header", True).option("escape", '"')
            .option("inferSchema", False).option("encoding", "UTF-8").csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV parsed against a declared schema; empty fields read as NULL."""
    return (spark.read.option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .option("mode", "PERMISSIVE").schema(schema).csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headered CSV; timestamps as ISO text, NULL as an empty field."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def write_and_reopen(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame over the stored rows.

    The reader is given the schema just written, so reopening runs no footer-reading job.
    """
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).json(path)


def write_json_if_any(df: DataFrame, path: str, mode: str = "errorifexists") -> bool:
    """Write ``df`` as JSON only when it has at least one row; returns whether it wrote."""
    if df.isEmpty():
        return False
    write_json(df, path, mode)
    return True
