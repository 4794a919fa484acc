"""Manual mapping maintenance: insert, update and delete requests as table versions.

Edits only ever touch rows with their own ``source_name``, so a whole queue
of edits is applied per name with aggregations and equi-joins, never with a
row-by-row replay:

* the last delete of a name (in ``(edited_at, edit_id)`` order) removes every
  row that existed before it, so only inserts after it survive, and the
  original rows survive only when the name has no delete;
* a surviving row created at order ``c`` (original rows: before everything)
  takes, for each field, the value of the latest update with that field
  non-NULL, when that update comes after ``c``; otherwise it keeps its value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAPPING_COLUMNS = ("source_name", "registry_name", "address", "city", "state", "zip", "phone", "add_dt")
EDIT_FIELDS = ("registry_name", "address", "city", "state", "zip", "phone")
OPS = ("insert", "update", "delete")


@dataclass
class EditQueue:
    """Edits split into the ones to apply (one per ``edit_id``) and the quarantined ones."""

    valid: DataFrame
    quarantine: DataFrame


def normalized_op(op: Column) -> Column:
    return F.lower(F.trim(op))


def prepare_edits(edits: DataFrame) -> EditQueue:
    """Deduplicate re-delivered edits and quarantine unknown or NULL ops."""
    dedup = edits.dropDuplicates(["edit_id"]).withColumn("op_norm", normalized_op(F.col("op")))
    ok = F.coalesce(F.col("op_norm").isin(*OPS), F.lit(False))
    valid = dedup.where(ok)
    quarantine = dedup.where(~ok).withColumn(
        "reason", F.when(F.col("op").isNull(), F.lit("null_op")).otherwise(F.lit("unknown_op"))
    ).drop("op_norm")
    return EditQueue(valid, quarantine)


def _order(edits: DataFrame) -> DataFrame:
    return edits.withColumn("_ord", F.struct(F.col("edited_at").alias("t"), F.col("edit_id").alias("i")))


def _latest_updates(updates: DataFrame) -> DataFrame:
    """Per name and field, the order and value of the latest update setting that field."""
    aggs = [
        F.max(F.when(F.col(f).isNotNull(), F.struct(F.col("_ord").alias("o"), F.col(f).alias("v")))).alias(f"_u_{f}")
        for f in EDIT_FIELDS
    ]
    return updates.groupBy("source_name").agg(*aggs)


def _apply_updates(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Give each row the latest non-NULL update value of each field made after its creation order ``_created``."""
    joined = rows.join(latest, "source_name", "left")
    sets = {}
    for f in EDIT_FIELDS:
        u = F.col(f"_u_{f}")
        after = u.isNotNull() & (F.col("_created").isNull() | (u["o"] > F.col("_created")))
        sets[f] = F.when(after, u["v"]).otherwise(F.col(f))
    return joined.withColumns(sets).select(*MAPPING_COLUMNS)


def apply_edits(current: DataFrame, edits: DataFrame) -> DataFrame:
    """The next version of the mapping table after applying ``edits`` in order.

    ``edits`` must be valid and distinct per ``edit_id`` (see :func:`prepare_edits`).
    """
    e = _order(edits.withColumn("op_norm", normalized_op(F.col("op"))))
    deletes = e.where(F.col("op_norm") == "delete").groupBy("source_name").agg(F.max("_ord").alias("_last_delete"))
    inserts = e.where(F.col("op_norm") == "insert").select(
        "source_name", *EDIT_FIELDS, F.col("edited_at").alias("add_dt"), F.col("_ord").alias("_created")
    )
    updates = e.where(F.col("op_norm") == "update").select("source_name", "_ord", *EDIT_FIELDS)

    base = current.select(*MAPPING_COLUMNS).join(deletes.select("source_name"), "source_name", "left_anti")
    base = base.withColumn("_created", F.lit(None).cast(inserts.schema["_created"].dataType))
    kept_inserts = inserts.join(deletes, "source_name", "left").where(
        F.col("_last_delete").isNull() | (F.col("_created") > F.col("_last_delete"))
    ).select(*MAPPING_COLUMNS, "_created")
    rows = base.unionByName(kept_inserts)
    return _apply_updates(rows, _latest_updates(updates))


def with_manual(manual: DataFrame, automatic: DataFrame, run_date: str) -> DataFrame:
    """The mapping to publish: hand-kept rows, and automatic ones for all other names.

    A name's latest manual row replaces the automatic one as a whole, with its
    NULL fields, even if no record uses the name.  ``origin`` tells them apart.
    """
    # NULLs sort first; equal times fall to the smallest values.
    latest = F.min(F.struct((-F.unix_micros("add_dt")).alias("age"), *EDIT_FIELDS)).alias("row")
    kept = manual.groupBy("source_name").agg(latest).select("source_name", "row.*").drop("age")
    rest = automatic.join(kept.select("source_name"), "source_name", "left_anti")
    both = kept.withColumn("origin", F.lit("manual")).unionByName(
        rest.select("source_name", *EDIT_FIELDS).withColumn("origin", F.lit("auto")))
    return both.select("source_name", *EDIT_FIELDS, F.to_date(F.lit(run_date)).alias("update_dt"), "origin")


def insert_mappings(current: DataFrame, edits: DataFrame) -> DataFrame:
    """Current rows plus one row per distinct insert edit, stamped with its edit time."""
    ins = edits.dropDuplicates(["edit_id"]).where(normalized_op(F.col("op")) == "insert")
    new = ins.select("source_name", *EDIT_FIELDS, F.col("edited_at").alias("add_dt"))
    return current.select(*MAPPING_COLUMNS).unionByName(new.select(*MAPPING_COLUMNS))


def update_mappings(current: DataFrame, edits: DataFrame) -> DataFrame:
    """Current rows with only the update edits applied, latest non-NULL value per field."""
    upd = _order(edits.dropDuplicates(["edit_id"]).where(normalized_op(F.col("op")) == "update"))
    rows = current.select(*MAPPING_COLUMNS).withColumn("_created", F.lit(None).cast(upd.schema["_ord"].dataType))
    return _apply_updates(rows, _latest_updates(upd.select("source_name", "_ord", *EDIT_FIELDS)))


def delete_mappings(current: DataFrame, edits: DataFrame) -> DataFrame:
    """Current rows without the names of any delete edit."""
    names = edits.where(normalized_op(F.col("op")) == "delete").select("source_name").distinct()
    return current.select(*MAPPING_COLUMNS).join(names, "source_name", "left_anti")
