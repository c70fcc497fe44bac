"""Records from fetched JSON pages.

A page body is either an envelope ``{"status", "count", "results": [...]}`` or a bare array of
records. Bodies are parsed into ``VARIANT`` (so missing, null and mistyped values stay
distinguishable), and records are exploded with their 0-based position. Bodies that are not
valid JSON are returned apart, for quarantine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_records(pages: DataFrame, body_col: str, keep: Sequence[str]
                 ) -> tuple[DataFrame, DataFrame]:
    """Return ``(records, invalid_pages)``. ``records`` has ``keep``, ``record_index`` and
    ``record`` (variant); envelopes without a results list and error pages give no records."""
    parsed = pages.withColumn("_doc", F.try_parse_json(F.col(body_col)))
    items = F.coalesce(F.try_variant_get(F.col("_doc"), "$.results", "array<variant>"),
                       F.try_variant_get(F.col("_doc"), "$", "array<variant>"))
    records = parsed.where(F.col("_doc").isNotNull()).select(
        *keep, F.posexplode(items).alias("record_index", "record"))
    invalid = parsed.where(F.col("_doc").isNull()).drop("_doc")
    return records.withColumn("record_index", F.col("record_index").cast("int")), invalid


def top_level_types(records: DataFrame, rec_col: str = "record") -> DataFrame:
    """``(field, value_type)`` for every top-level member of every object record."""
    from tessera.operators.validate import json_type

    members = records.select(F.explode(
        F.try_variant_get(F.col(rec_col), "$", "map<string,variant>")).alias("field", "_v"))
    return members.select("field", json_type(F.col("_v")).alias("value_type"))
