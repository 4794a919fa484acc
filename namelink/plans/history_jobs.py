"""Jobs over the dated registry snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.operators import history as H
from namelink.operators.carriers import distinct_names, utc_day
from namelink.plans.context import MatchContext
from namelink.session import write_stage


def mapping_history(spark: SparkSession, folder: str) -> DataFrame:
    """Since when, and until when, each carrier name was mapped to which company and address."""
    ctx = MatchContext(spark, folder)
    snapshots = ctx.table("registry_snapshots")
    names = distinct_names(ctx.records.select("carrier_name"))
    return H.mapping_periods(H.dated_mappings(names, snapshots, ctx.aliases, ctx.stopwords), H.snapshot_dates(snapshots))


def registry_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which companies came, went, moved or changed their phone from each snapshot to the next."""
    snapshots = MatchContext(spark, folder).table("registry_snapshots")
    return H.snapshot_changes(snapshots, H.snapshot_dates(snapshots))


def link_records_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with the company and address that its name was mapped to when it was made."""
    ctx = MatchContext(spark, folder)
    snapshots = ctx.table("registry_snapshots")
    # Written, so that Spark can split a name that many records share.
    dated = write_stage(H.dated_mappings(distinct_names(ctx.records.select("carrier_name")), snapshots, ctx.aliases, ctx.stopwords),
                        "dated-mappings").withColumnRenamed("source_name", "carrier_name")
    # Copies of a record are identical.
    records = ctx.records.select("record_id", "carrier_name", "recorded_at").distinct().withColumn(
        "snapshot_date", H.date_in_force(utc_day(F.col("recorded_at")), H.snapshot_dates(snapshots)))
    return records.join(dated, ["carrier_name", "snapshot_date"], "left").select(
        "record_id", "carrier_name", "recorded_at", "snapshot_date", *H.MAPPED)
