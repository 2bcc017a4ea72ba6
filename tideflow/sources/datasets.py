"""Dataset writes with explicit replace, append and create-only semantics."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def replace(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace whatever ``path`` holds with ``df``; nothing of the earlier content remains."""
    df.write.mode("overwrite").format(fmt).save(path)


def append(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Add ``df`` to ``path`` and keep the earlier records (creating it when absent)."""
    df.write.mode("append").format(fmt).save(path)


def create(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Create ``path`` from ``df``; raise ``AnalysisException`` (PATH_ALREADY_EXISTS) if it exists."""
    df.write.mode("errorifexists").format(fmt).save(path)


def read(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a dataset back with its schema; a missing path raises ``AnalysisException`` (PATH_NOT_FOUND)."""
    return spark.read.format(fmt).schema(schema).load(path)


def error_class(exc: Exception) -> str:
    if isinstance(exc, AnalysisException):
        return exc.getCondition() or type(exc).__name__
    return type(exc).__name__
