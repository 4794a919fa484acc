"""Stream jobs over the tables' own files: every file is taken once, and a restart goes on from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from namelink.plans import carrier_jobs, duck_sql, edit_jobs
from namelink.plans.context import MatchContext
from namelink.plans.mapping_jobs import publishable
from namelink.session import work_dir, write_stage
from namelink.sources.tables import read_table, table_path
from namelink.streaming import feeds


def stream_dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    """The record feed as a table without re-delivered copies."""
    schema, sink = read_table(spark, folder, "carrier_records").schema, work_dir(spark, "stream-dedup")
    feeds.dedupe_feed(spark, table_path(folder, "carrier_records"), schema, sink,
                      work_dir(spark, "ckpt-dedup")).awaitTermination()
    return spark.read.parquet(sink)


def stream_unlinked_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Records per recorded day, and those whose name the published mapping doesn't hold."""
    schema, sink = read_table(spark, folder, "carrier_records").schema, work_dir(spark, "stream-unlinked")
    mapping = write_stage(publishable(MatchContext(spark, folder).two_pass), "stream-mapping")
    feeds.unlinked_by_day(spark, table_path(folder, "carrier_records"), schema, mapping, sink,
                          work_dir(spark, "ckpt-unlinked")).awaitTermination()
    return spark.read.parquet(sink)


def stream_carrier_links(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier names with their final match and record count, kept current as records arrive."""
    schema, root = read_table(spark, folder, "carrier_records").schema, work_dir(spark, "stream-links")
    registry = MatchContext(spark, folder).tiered_registry

    def context(names: DataFrame) -> MatchContext:
        batch = MatchContext(spark, folder, names=names)
        batch.tiered_registry = registry  # its keys are made once, not in every batch
        return batch

    feeds.carrier_links(spark, table_path(folder, "carrier_records"), schema, root, work_dir(spark, "ckpt-links"),
                        feeds.final_match_fn(context)).awaitTermination()
    return feeds.current_links(spark, root)


def stream_mapping_edits(spark: SparkSession, folder: str) -> DataFrame:
    """The manual mappings with all edits applied as they arrive."""
    schema, base = read_table(spark, folder, "mapping_edits").schema, read_table(spark, folder, "manual_mappings")
    root = work_dir(spark, "stream-edits")
    feeds.mapping_edits(spark, table_path(folder, "mapping_edits"), schema, base, root,
                        work_dir(spark, "ckpt-edits")).awaitTermination()
    return feeds.current_mappings(spark, root, base)


# Reference SQL: a streamed run ends in the same table as the batch jobs.
STREAM_DEDUPE_RECORDS_SQL = carrier_jobs.DEDUPE_CARRIER_RECORDS_SQL
STREAM_MAPPING_EDITS_SQL = edit_jobs.APPLY_MAPPING_EDITS_SQL
STREAM_UNLINKED_BY_DAY_SQL = f"""WITH {duck_sql.TWO_PASS_CTE},
recs AS (SELECT DISTINCT ON (record_id) * FROM carrier_records)
SELECT (recorded_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS n_records,
       count(*) FILTER (WHERE carrier_name IS NULL
                        OR carrier_name NOT IN (SELECT source_name FROM mapping))::BIGINT AS n_unlinked
FROM recs GROUP BY 1
"""
STREAM_CARRIER_LINKS_SQL = f"""WITH RECURSIVE {duck_sql.TIERS_CTE}
SELECT f.source_name, f.registry_name, f.score, f.method, count(DISTINCT c.record_id)::BIGINT AS n_records
FROM final f JOIN carrier_records c ON c.carrier_name = f.source_name
GROUP BY f.source_name, f.registry_name, f.score, f.method
"""
