"""Jobs that maintain curated tables: manual mappings and the stopword list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.operators import mappings as MP
from namelink.operators.curation import merge_stopwords as merge_terms
from namelink.session import output_root
from namelink.sources.sinks import list_versions, publish, read_version, write_table, write_version
from namelink.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "manual_mappings"), read_table(spark, folder, "mapping_edits")


def _versioned(spark: SparkSession, name: str, base: DataFrame, nxt: DataFrame) -> DataFrame:
    """Write the result as the next version, after the input if there is none yet, and return it read back."""
    root = f"{output_root(spark)}/{name}"
    if not list_versions(spark, root):
        write_version(spark, base.select(*MP.MAPPING_COLUMNS), root)
    v = write_version(spark, nxt, root)
    return read_version(spark, root, v)


def insert_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Manual mappings plus the requested inserts, as a new table version."""
    cur, edits = _inputs(spark, folder)
    return _versioned(spark, "manual_mappings_insert", cur, MP.insert_mappings(cur, edits))


def update_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Manual mappings with the requested field updates, as a new table version."""
    cur, edits = _inputs(spark, folder)
    return _versioned(spark, "manual_mappings_update", cur, MP.update_mappings(cur, edits))


def delete_mappings(spark: SparkSession, folder: str) -> DataFrame:
    """Manual mappings without the names of delete requests, as a new table version."""
    cur, edits = _inputs(spark, folder)
    return _versioned(spark, "manual_mappings_delete", cur, MP.delete_mappings(cur, edits))


def apply_mapping_edits(spark: SparkSession, folder: str) -> DataFrame:
    """All queued edits applied in order; unknown ops quarantined; result as a new version."""
    cur, edits = _inputs(spark, folder)
    queue = MP.prepare_edits(edits)
    write_table(queue.quarantine, f"{output_root(spark)}/mapping_edit_quarantine")
    return _versioned(spark, "manual_mappings", cur, MP.apply_edits(cur, queue.valid))


def merge_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """The current stopwords plus new proposed terms, written as the new stopword table."""
    terms = read_table(spark, folder, "stopword_terms", ["term", "batch"])
    merged = merge_terms(terms.where(F.col("batch") == 1), terms.where(F.col("batch") == 2))
    path = f"{output_root(spark)}/stopword_terms"
    return publish(merged, path)


# Reference SQL (DuckDB, input tables registered as views) stating what each job returns.
_COLS = "source_name, registry_name, address, city, state, zip, phone"
_FIELDS = ("registry_name", "address", "city", "state", "zip", "phone")
INSERT_MAPPINGS_SQL = f"""
SELECT {_COLS}, add_dt FROM manual_mappings
UNION ALL
SELECT {_COLS}, edited_at AS add_dt FROM (SELECT DISTINCT ON (edit_id) * FROM mapping_edits)
WHERE lower(trim(op)) = 'insert'
"""
DELETE_MAPPINGS_SQL = f"""
SELECT {_COLS}, add_dt FROM manual_mappings
WHERE source_name NOT IN (SELECT source_name FROM mapping_edits WHERE lower(trim(op)) = 'delete')
"""


def _latest_update(field: str, created_at: str | None, created_id: str | None) -> str:
    after = "" if created_at is None else (
        f" AND (u.edited_at > {created_at} OR (u.edited_at = {created_at} AND u.edit_id > {created_id}))"
    )
    return (
        f"coalesce((SELECT u.{field} FROM e u WHERE u.o = 'update' AND u.source_name = m.source_name "
        f"AND u.{field} IS NOT NULL{after} ORDER BY u.edited_at DESC, u.edit_id DESC LIMIT 1), m.{field})"
    )


UPDATE_MAPPINGS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (edit_id) *, lower(trim(op)) AS o FROM mapping_edits)
SELECT m.source_name, {", ".join(f"{_latest_update(f, None, None)} AS {f}" for f in _FIELDS)}, m.add_dt
FROM manual_mappings m
"""
APPLY_MAPPING_EDITS_SQL = f"""
WITH e AS (
  SELECT DISTINCT ON (edit_id) *, lower(trim(op)) AS o FROM mapping_edits
  WHERE lower(trim(op)) IN ('insert', 'update', 'delete')),
rows_left AS (
  SELECT {_COLS}, add_dt, NULL::TIMESTAMPTZ AS c_at, NULL::BIGINT AS c_id FROM manual_mappings mm
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.o = 'delete' AND e.source_name = mm.source_name)
  UNION ALL
  SELECT {_COLS}, edited_at AS add_dt, edited_at AS c_at, edit_id AS c_id FROM e i
  WHERE i.o = 'insert' AND NOT EXISTS (
    SELECT 1 FROM e d WHERE d.o = 'delete' AND d.source_name = i.source_name
      AND (d.edited_at > i.edited_at OR (d.edited_at = i.edited_at AND d.edit_id > i.edit_id))))
SELECT m.source_name,
  {", ".join(f"CASE WHEN m.c_at IS NULL THEN {_latest_update(f, None, None)} ELSE {_latest_update(f, 'm.c_at', 'm.c_id')} END AS {f}" for f in _FIELDS)},
  m.add_dt
FROM rows_left m
"""
MERGE_STOPWORDS_SQL = """
SELECT DISTINCT term, batch::INTEGER AS batch FROM stopword_terms WHERE batch = 1 AND term IS NOT NULL
UNION ALL
SELECT DISTINCT term, 2::INTEGER AS batch FROM stopword_terms
WHERE batch = 2 AND term IS NOT NULL AND term <> ''
  AND term NOT IN (SELECT term FROM stopword_terms WHERE batch = 1 AND term IS NOT NULL)
"""
