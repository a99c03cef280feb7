"""Reading the stored tables and the shapes they share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of the log table, in stored order.
LOG_COLUMNS = ("id", "level", "created_at", "employee_code", "trace_ids", "location", "span_id", "details")

# The log table's schema.
LOG_SCHEMA = (
    "id bigint, level string, created_at string, employee_code string, "
    "trace_ids string, location string, span_id string, details string"
)

# Raw entry fields as shipped (the log table's fields plus shipper fields).
RAW_COLUMNS = LOG_COLUMNS + ("_bulk_data", "_bulk_data_error")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
