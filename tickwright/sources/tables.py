"""Parquet scans of the input tables with explicit schemas.

Spark orders NaN above every number, so floating NaN is turned into NULL at
read time; every later operator then has one notion of "missing".
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwright import schemas
from tickwright.session import ensure_utc


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double/float column, keeping column order."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            cols.append(F.when(F.isnan(c), F.lit(None).cast(field.dataType)).otherwise(c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def stream_path(root: str, name: str) -> str:
    """Where a stream finds the table; a pattern, since file streams take a single file only through one."""
    return table_path(root, name) + "*"


def read_table(spark: SparkSession, root: str, name: str, *, clean_nan: bool = True) -> DataFrame:
    """Read one input table below ``root`` with its declared schema."""
    ensure_utc(spark)
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    return nan_to_null(df) if clean_nan else df


class Tables:
    """Lazy accessor for the tables below one folder: ``Tables(spark, root).ticks``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = ensure_utc(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
