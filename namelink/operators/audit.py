"""What each registry workbook contributes to a published mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.operators.registry import filter_type_contains


def audit_workbooks(files: DataFrame, snapshot: DataFrame, mapping: DataFrame, name_counts: DataFrame) -> DataFrame:
    """Add to ``files (file_id, ...)`` what the snapshot and the mapping owe to each file.

    ``n_rows`` and ``n_companies`` count snapshot rows, the latter only those of
    property and casualty companies.  ``n_names`` and ``n_records`` count the
    names of ``mapping (source_name, file_id)`` and the records that use them,
    from ``name_counts (source_name, n_records)``; ``names_share`` is the share
    of all those names, NULL if there are none.  Every count is 0 for a file
    without rows.
    """
    rows = snapshot.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    companies = filter_type_contains(snapshot).groupBy("file_id").agg(F.count("*").alias("n_companies"))
    linked = mapping.select("source_name", "file_id").join(name_counts, "source_name").groupBy("file_id").agg(
        F.count("*").alias("n_names"), F.sum("n_records").alias("n_records"))
    for counts in (rows, companies, linked):
        files = files.join(counts, "file_id", "left")
    all_names = name_counts.agg(F.count("*")).scalar()
    return files.fillna(0, ["n_rows", "n_companies", "n_names", "n_records"]).withColumn(
        "names_share", F.try_divide(F.col("n_names").cast("double"), all_names.cast("double")))
