"""Reading the input tables.

Each input is one Parquet table in a folder (``<folder>/<name>.parquet``).  Reads
select only the needed columns so that Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one table, optionally only some of its columns."""
    df = spark.read.parquet(table_path(folder, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a database table over JDBC; selected columns and filters are pushed to the database."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    if columns is not None:
        df = df.select(*columns)
    return df


def stopword_list(spark: SparkSession, folder: str, batch: int = 1) -> list[str]:
    """Stopword terms of one batch, in table order of first appearance.

    The small curated list becomes part of a regular expression, so it is
    brought to the driver.
    """
    terms = read_table(spark, folder, "stopword_terms", ["term", "batch"]).where(F.col("batch") == batch)
    return [r["term"] for r in terms.select("term").collect()]
