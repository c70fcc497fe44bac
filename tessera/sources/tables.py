"""Loading the stored tables of a data set folder (one Parquet data set per table)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Schemas inferred per (application, table path); see read_table.
_SCHEMAS: dict[tuple[str, str], T.StructType] = {}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def session_key(spark: SparkSession, path: str) -> tuple[str, str]:
    """What identifies ``path`` among all that an application keeps in memory."""
    return spark.conf.get("spark.app.id", None) or str(id(spark)), path.rstrip("/")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``. Column pruning and filters reach the scan.

    The first read in an application infers the schema from the Parquet footers (a small Spark
    job); later reads reuse it, as a catalog table keeps its schema. Files are listed afresh on
    every read. After changing a table's columns in place, call :func:`forget_schemas`.
    """
    path = table_path(data_dir, name)
    key = session_key(spark, path)
    schema = _SCHEMAS.get(key)
    if schema is None:
        df = spark.read.parquet(path)
        _SCHEMAS[key] = df.schema
        return df
    return spark.read.schema(schema).parquet(path)


def forget_schemas() -> None:
    """Drop the remembered table schemas, so the next reads infer them again."""
    _SCHEMAS.clear()


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """A digest of the paths, sizes and times of a table's files, which changes whenever they do."""
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(context._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def read_table_with_origin(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with each row's stored position (``_origin_file``, ``_origin_row``).

    The position is stable across re-executions, so it serves as a last tie-breaker that also
    separates exact copies of a row: ordered jobs can then spread a large group of copies over
    several ranges instead of keeping it in one task.
    """
    from pyspark.sql import functions as F

    df = read_table(spark, data_dir, name)
    return df.select("*", F.col("_metadata.file_path").alias("_origin_file"),
                     F.col("_metadata.row_index").alias("_origin_row"))
