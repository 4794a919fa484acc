"""Registry operators: cleaning, company-type filters and key groups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions import cleaning as C
from namelink.functions.text import normalize_name

# Company type of the registry rows the matchers link to.
PC_LABEL = "Property & Casualty"


def clean_registry(rows: DataFrame) -> DataFrame:
    """Cleaned registry rows; identifiers and ``update_dt`` pass through, no row is dropped."""
    keep = [c for c in ("file_id", "row_idx") if c in rows.columns]
    tail = [c for c in ("update_dt",) if c in rows.columns]
    df = rows.select(*keep, *C.REGISTRY_COLUMNS, *tail)
    return C.clean_registry_columns(df)


def filter_type_contains(registry: DataFrame, label: str = PC_LABEL) -> DataFrame:
    """Rows whose ``company_type`` contains ``label`` in any case; NULL never passes."""
    return registry.where(F.lower(F.col("company_type")).contains(label.lower()))


def filter_type_equals(registry: DataFrame, label: str = PC_LABEL) -> DataFrame:
    """Rows whose ``company_type`` equals ``label`` exactly."""
    return registry.where(F.col("company_type") == F.lit(label))


def registry_names(registry: DataFrame, stopwords: Iterable[str | None]) -> DataFrame:
    """Distinct non-NULL ``company`` values with their key: ``(company, name_key)``."""
    names = registry.select("company").where(F.col("company").isNotNull()).distinct()
    return names.withColumn("name_key", normalize_name(F.col("company"), stopwords))


def consolidate_companies(registry: DataFrame, stopwords: Iterable[str | None]) -> DataFrame:
    """One current record per company key, merged from all cleaned rows that carry it.

    Rows are ranked by latest ``update_dt``, then lowest ``(file_id, row_idx)``.
    The name, the address as a whole, the code and the phone each come from the
    first row that has one, so an address never mixes rows.  ``n_lists`` counts
    the lists that name the company.
    """
    per_key = registry.withColumn("name_key", normalize_name(F.col("company"), stopwords)).where("name_key is not null")
    rank = (F.col("update_dt").isNull(), -F.unix_date("update_dt"), F.col("file_id"), F.col("row_idx"))

    def first(*fields: str) -> Column:
        row = F.struct(*[c.alias(f"_{i}") for i, c in enumerate(rank)], *fields)
        return F.min(F.when(F.col(fields[0]).isNotNull(), row))

    merged = per_key.groupBy("name_key").agg(
        first("company").alias("name"), first("naic").alias("code"), first("address", "city", "state", "zip").alias("place"),
        first("phone").alias("call"), F.max("update_dt").alias("update_dt"), F.count_distinct("file_id").alias("n_lists"))
    return merged.select("name_key", "name.company", "code.naic", "place.address", "place.city", "place.state", "place.zip",
                         "call.phone", "update_dt", "n_lists")


def registry_key_groups(registry: DataFrame, stopwords: Iterable[str | None]) -> DataFrame:
    """Keys held by at least two distinct company values.

    The key is computed once per distinct company, then joined back to the
    per-company row counts, so the regexes do not run per row.
    """
    per_company = registry.where(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("n"))
    keyed = per_company.withColumn("name_key", normalize_name(F.col("company"), stopwords)).where(
        F.col("name_key").isNotNull()
    )
    return (
        keyed.groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("n_companies"),
            F.sum("n").cast("bigint").alias("n_rows"),
            F.min("company").alias("min_company"),
        )
        .where(F.col("n_companies") >= 2)
        .withColumn("n_companies", F.col("n_companies").cast("bigint"))
    )
