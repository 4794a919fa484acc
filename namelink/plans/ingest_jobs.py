"""Ingestion jobs: listing pages, landed workbooks, the dated registry snapshot, the daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from namelink.functions import cleaning as C
from namelink.operators.audit import audit_workbooks
from namelink.operators.carriers import utc_day
from namelink.operators.registry import filter_type_contains
from namelink.operators.two_pass import publishable, two_pass_mapping
from namelink.plans.context import DEFAULT_RUN_DATE, MatchContext
from namelink.session import output_root, work_dir, write_stage
from namelink.sources import pages as PG
from namelink.sources import workbooks as WB
from namelink.sources.sinks import publish_date, write_table
from namelink.sources.tables import read_table

SNAPSHOT_SCHEMA = StructType([StructField("file_id", LongType()), StructField("row_idx", LongType()),
                              *[StructField(c, StringType()) for c in C.REGISTRY_COLUMNS], StructField("update_dt", DateType())])


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listing_pages", ["page_id", "url", "html"])


def _workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbooks", ["file_id", "url", "content"])


def find_links(spark: SparkSession, folder: str) -> DataFrame:
    """The first registry-workbook link on each listing page (NULL when there is none)."""
    return PG.find_links(_pages(spark, folder))


def resolve_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each found link made absolute where the page allows it."""
    pages = _pages(spark, folder)
    return PG.resolve_links(PG.find_links(pages), pages)


def sniff_format(spark: SparkSession, folder: str) -> DataFrame:
    """xlsx or xls of each payload, by its first four bytes."""
    wb = _workbooks(spark, folder)
    return wb.select("file_id", WB.sniff_format(F.col("content")).alias("format"))


def archive_names(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Dated, sanitised archive file name of each payload."""
    wb = _workbooks(spark, folder)
    return wb.select("file_id", WB.archive_name(F.col("url"), F.col("content"), run_date).alias("archive_name"))


def archive_payloads(workbooks: DataFrame, path: str, run_date: str) -> DataFrame:
    """Write every payload under the run date; a rerun replaces only that date's partition."""
    out = workbooks.select(
        "file_id",
        F.to_date(F.lit(run_date)).alias("run_date"),
        WB.archive_name(F.col("url"), F.col("content"), run_date).alias("archive_name"),
        F.length("content").cast("bigint").alias("n_bytes"),
        "content",
    )
    return publish_date(out, path, "run_date", run_date)


def archive_workbooks(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Every payload archived under the run date, read back from the archive."""
    path = f"{output_root(spark)}/workbook_archive"
    return archive_payloads(_workbooks(spark, folder), path, run_date).select(
        "file_id", "run_date", "archive_name", "n_bytes", "content")


class Decoded:
    """Workbooks decoded once; the decoded grid is written to the run folder and read back."""

    def __init__(self, spark: SparkSession, workbooks: DataFrame, path: str | None = None):
        self.spark = spark
        self.workbooks = workbooks
        if path is None:
            self.decoded = write_stage(WB.decode_workbooks(workbooks), "decoded-workbooks")
        else:
            write_table(WB.decode_workbooks(workbooks), path)
            self.decoded = spark.read.parquet(path)

    @property
    def grid(self) -> DataFrame:
        return WB.grid(self.decoded)

    @property
    def readable(self) -> DataFrame:
        return WB.readable_ids(self.decoded, self.workbooks)

    @property
    def unreadable(self) -> DataFrame:
        return WB.unreadable(self.decoded, self.workbooks)

    @property
    def headers(self) -> DataFrame:
        return WB.detect_header(self.grid, self.readable)

    @property
    def as_of(self) -> DataFrame:
        return WB.sheet_as_of_date(self.grid, self.readable)

    @property
    def records(self) -> DataFrame:
        return WB.promote_header(self.grid, self.headers)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """First-sheet rows of every readable workbook as positional cell text."""
    return Decoded(spark, _workbooks(spark, folder)).grid


def unreadable_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads that cannot be decoded, with the reason."""
    return Decoded(spark, _workbooks(spark, folder)).unreadable


def sheet_as_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each readable workbook's as-of date from cell B4."""
    return Decoded(spark, _workbooks(spark, folder)).as_of


def detect_header(spark: SparkSession, folder: str) -> DataFrame:
    """The header row of each readable workbook."""
    return Decoded(spark, _workbooks(spark, folder)).headers


def promote_header(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows below the header as records with the eight registry columns."""
    return Decoded(spark, _workbooks(spark, folder)).records


def snapshot_rows(decoded: Decoded) -> DataFrame:
    """Cleaned registry rows of all readable workbooks, dated by B4."""
    recs = decoded.records
    sheet_nulls = {c: C.nullify_tokens(F.col(c), C.SHEET_MISSING_TOKENS) for c in C.REGISTRY_COLUMNS}
    recs = C.clean_registry_columns(recs.withColumns(sheet_nulls))
    dated = recs.join(decoded.as_of, "file_id", "left")
    return C.conform_schema(dated, SNAPSHOT_SCHEMA, {"as_of_date": "update_dt"})


def build_snapshot(decoded: Decoded, run_date: str) -> DataFrame:
    """The rows of all readable workbooks as the snapshot of one date."""
    return snapshot_rows(decoded).withColumn("snapshot_date", F.to_date(F.lit(run_date)))


def rebuild_dates(path: str, workbooks: DataFrame) -> DataFrame:
    """Build anew the dates of the snapshot table at ``path`` that have a readable workbook, and return the whole table.

    A workbook belongs to the UTC date on which it was fetched.  All dates are
    replaced by one write; other dates stay as they are.
    """
    spark = workbooks.sparkSession
    decoded = Decoded(spark, workbooks)
    write_table(decoded.unreadable, f"{path}-unreadable")
    days = workbooks.select("file_id", utc_day(F.col("fetched_at")).alias("snapshot_date"))
    rows = write_stage(snapshot_rows(decoded).join(days, "file_id"), "rebuilt-snapshots")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(path)
    # A write leaves alone the dates that it has no rows for, so those whose workbooks hold none are emptied one by one.
    empty = decoded.readable.join(days, "file_id").select("snapshot_date").distinct().join(rows, "snapshot_date", "left_anti")
    for day in empty.collect():
        publish_date(rows.limit(0), path, "snapshot_date", str(day["snapshot_date"]))
    return spark.read.schema(rows.schema).parquet(path).select("file_id", "row_idx", *C.REGISTRY_COLUMNS, "update_dt", "snapshot_date")


def rebuild_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The dated snapshot table with all dates of the archived workbooks built anew in one run."""
    path = work_dir(spark, "registry-snapshots")
    read_table(spark, folder, "registry_snapshots").write.partitionBy("snapshot_date").parquet(path)
    return rebuild_dates(path, read_table(spark, folder, "workbooks", ["file_id", "url", "content", "fetched_at"]))


def refresh(spark: SparkSession, workbooks: DataFrame, root: str, run_date: str) -> DataFrame:
    """Archive, decode, report unreadable payloads, clean and write the run date's snapshot.

    Returns the snapshot partition read back.
    """
    return refresh_decoded(spark, workbooks, root, run_date)[1]


def refresh_decoded(spark: SparkSession, workbooks: DataFrame, root: str, run_date: str) -> tuple[Decoded, DataFrame]:
    """As :func:`refresh`, with the decoded workbooks that the snapshot was made from."""
    archive_payloads(workbooks, f"{root}/workbook_archive", run_date)
    decoded = Decoded(spark, workbooks, f"{root}/decoded_workbooks/run_date={run_date}")
    write_table(decoded.unreadable.withColumn("run_date", F.to_date(F.lit(run_date))),
                f"{root}/unreadable_workbooks/run_date={run_date}")
    snap = publish_date(build_snapshot(decoded, run_date), f"{root}/registry_snapshot", "snapshot_date", run_date)
    return decoded, snap.select("file_id", "row_idx", *C.REGISTRY_COLUMNS, "update_dt", "snapshot_date")


def refresh_registry(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Landed workbooks turned into one cleaned, dated registry snapshot for the run date."""
    return refresh(spark, _workbooks(spark, folder), output_root(spark), run_date)


def publish_daily_mapping(ctx: MatchContext, snapshot: DataFrame, root: str) -> DataFrame:
    """Publish the two-pass mapping against a snapshot; returns it with the registry row behind every name."""
    mapping = write_stage(two_pass_mapping(ctx.names, filter_type_contains(snapshot), ctx.aliases, ctx.stopwords, ctx.run_date),
                          "daily-mapping")
    write_table(publishable(mapping), f"{root}/mapping")
    return mapping


def daily_mapping_run(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Refresh the registry from the workbooks, then publish the two-pass mapping against it."""
    root = output_root(spark)
    snapshot = refresh(spark, _workbooks(spark, folder), root, run_date)
    return publishable(publish_daily_mapping(MatchContext(spark, folder, run_date=run_date), snapshot, root))


def audit_daily_run(spark: SparkSession, folder: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Do the daily run and keep, for each workbook, what was read from it and how many names it links.

    A workbook that suddenly gives few rows or links few names stands out
    against its earlier run dates, whose audit rows stay.
    """
    root = output_root(spark)
    workbooks = _workbooks(spark, folder)
    decoded, snapshot = refresh_decoded(spark, workbooks, root, run_date)
    ctx = MatchContext(spark, folder, run_date=run_date)
    mapping = publish_daily_mapping(ctx, snapshot, root)
    files = workbooks.select("file_id", WB.archive_name(F.col("url"), F.col("content"), run_date).alias("archive_name")).join(
        decoded.as_of, "file_id", "left").join(decoded.unreadable, "file_id", "left").select(
        "file_id", "archive_name", "as_of_date", F.coalesce("reason", F.lit("ok")).alias("status"))
    report = audit_workbooks(files, snapshot, mapping, write_stage(ctx.name_counts, "name-counts"))
    return publish_date(report.select(F.to_date(F.lit(run_date)).alias("run_date"), "*"), f"{root}/daily_audit", "run_date", run_date)


# Reference SQL (DuckDB, input tables registered as views) stating what each job returns.
SNIFF_FORMAT_SQL = (
    "SELECT file_id, CASE WHEN starts_with(hex(content), '504B0304') THEN 'xlsx' ELSE 'xls' END AS format "
    "FROM workbooks"
)
