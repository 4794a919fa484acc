"""The registry and its mapping over time: one row per period or change instead of one table per day."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namelink.functions.cleaning import REGISTRY_COLUMNS
from namelink.functions.text import normalize_name
from namelink.operators.aliases import alias_targets, matches_any_pattern, pattern_rules
from namelink.operators.registry import filter_type_contains
from namelink.operators.two_pass import CONTACT
from namelink.session import write_stage

MAPPED = ("registry_name", *CONTACT)


def snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """``(snapshot_date, number, next_date)`` of every date present, numbered in order; one row per date."""
    in_order = Window.orderBy("snapshot_date")
    return snapshots.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(in_order).alias("number"), F.lead("snapshot_date").over(in_order).alias("next_date"))


def dated_mappings(names: DataFrame, snapshots: DataFrame, aliases: DataFrame, stopwords: Iterable[str | None]) -> DataFrame:
    """The two-pass mapping of ``names (source_name)`` against every dated snapshot at once.

    One row ``(source_name, snapshot_date, registry_name, <contact fields>)`` per
    date on which a name finds a company: by its exact text, else by the key of
    its alias target.  The registry is first reduced to the earliest row per
    company, or key, and date, so repeated rows change nothing.
    """
    terms = list(stopwords)
    by_company = write_stage(
        filter_type_contains(snapshots).where("company is not null").groupBy("company", "snapshot_date").agg(
            F.min(F.struct("file_id", "row_idx", "company", *CONTACT)).alias("row")), "dated-companies")
    by_key = by_company.withColumn("key", normalize_name(F.col("company"), terms)).where("key is not null").groupBy(
        "key", "snapshot_date").agg(F.min("row").alias("row"))
    exact = names.select("source_name").join(by_company.withColumnRenamed("company", "source_name"), "source_name")
    targets = alias_targets(names.select("source_name"), aliases).select(
        "source_name", normalize_name(F.col("match_target"), terms).alias("key"))
    found = exact.select("source_name", "snapshot_date", F.lit(1).alias("pass"), "row").unionByName(
        targets.join(by_key, "key").select("source_name", "snapshot_date", F.lit(2).alias("pass"), "row"))
    first = found.groupBy("source_name", "snapshot_date").agg(F.min(F.struct("pass", "row"))["row"].alias("row"))
    shown = F.when(matches_any_pattern(F.col("source_name"), pattern_rules(aliases)), F.col("source_name")).otherwise(F.col("row.company"))
    return first.select("source_name", "snapshot_date", shown.alias("registry_name"), *[F.col(f"row.{c}").alias(c) for c in CONTACT])


def mapping_periods(dated: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per unbroken run of dates on which a name keeps its mapping, NULLs being equal.

    ``valid_to`` is the first of ``dates`` after the run, or NULL if the run
    includes the last one.
    """
    numbered = dated.join(F.broadcast(dates), "snapshot_date")  # one row per snapshot date
    # Within one mapping, the date's number grows with the row's as long as no date is missing.
    same = Window.partitionBy("source_name", *MAPPED).orderBy("number")
    runs = numbered.withColumn("run", F.col("number") - F.row_number().over(same))
    return runs.groupBy("source_name", *MAPPED, "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max_by("next_date", "number").alias("valid_to")).drop("run")


def snapshot_changes(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Companies added, removed or changed in address or phone between each snapshot and the next.

    A company is its exact text; its addresses and phones are sets over all its
    rows of a date.  Footer lines and rows without a company don't count.
    """
    known = [c for c in REGISTRY_COLUMNS if c != "company"]
    listed = snapshots.where(F.col("company").isNotNull() & F.coalesce(*[F.col(c) for c in known]).isNotNull())
    fields = ("addresses", "phones")
    states = listed.groupBy("company", "snapshot_date").agg(
        F.sort_array(F.collect_set("address")).alias("addresses"), F.sort_array(F.collect_set("phone")).alias("phones"))
    # Every state is the new one for its own date and the old one for the next.
    states = states.join(F.broadcast(dates), "snapshot_date").withColumn("at", F.explode(F.array("number", F.col("number") + 1)))
    sides = {f"{side}_{f}": F.max(F.when((F.col("at") == F.col("number")) == (side == "new"), F.col(f)))
             for side in ("old", "new") for f in fields}
    pairs = states.groupBy("company", "at").agg(*[c.alias(n) for n, c in sides.items()])
    previous = dates.where("next_date is not null").select(
        F.col("snapshot_date").alias("previous_date"), F.col("next_date").alias("snapshot_date"), (F.col("number") + 1).alias("at"))
    change = (F.when(F.col("old_addresses").isNull(), "added").when(F.col("new_addresses").isNull(), "removed")
              .when((F.col("old_addresses") != F.col("new_addresses")) | (F.col("old_phones") != F.col("new_phones")), "changed"))
    nothing = F.array().cast("array<string>")
    return pairs.join(F.broadcast(previous), "at").withColumn("change", change).where("change is not null").select(
        "previous_date", "snapshot_date", "company", "change", *[F.coalesce(n, nothing).alias(n) for f in fields for n in (f"old_{f}", f"new_{f}")])


def date_in_force(day: Column, dates: DataFrame) -> Column:
    """The latest of ``dates`` that is not after ``day``, or NULL."""
    known = F.array(*[F.lit(r["snapshot_date"]) for r in dates.orderBy("snapshot_date").collect()]).cast("array<date>")
    return F.array_max(F.filter(known, lambda d: d <= day))
