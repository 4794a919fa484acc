"""Table sinks: plain overwrite, dated partitions and numbered versions.

Parquet has no MERGE, UPDATE or DELETE, so a changed table is written as a
new version folder; the older versions stay readable.  Dated snapshots are
partitions that a rerun for the same date replaces while other dates stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.session import write_stage


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).isFile()


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    df.write.mode(mode).parquet(path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return this run's rows.

    The rows are first written once to a new folder below the shared
    checkpoint folder; the published table is written from that copy, and the
    returned DataFrame reads the copy, so it stays valid even when a later run
    replaces the published table.
    """
    stage = write_stage(df, "publish")
    write_table(stage, path)
    return stage


def publish_date(df: DataFrame, path: str, date_column: str, date: str) -> DataFrame:
    """Replace one date's partition of the table at ``path`` with ``df``, and return it read back.

    Every row of ``df`` belongs to ``date``.  The rows are written once, into
    the date's own folder, so a rerun without rows leaves none of the old ones.
    """
    folder = f"{path}/{date_column}={date}"
    write_table(df.drop(date_column), folder)
    return df.sparkSession.read.parquet(folder).withColumn(date_column, F.to_date(F.lit(date))).select(*df.columns)


def list_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers below ``root`` (folders ``v=<n>`` holding ``_SUCCESS``)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            try:
                n = int(name[2:])
            except ValueError:
                continue
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(n)
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def write_version(spark: SparkSession, df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as a new version of the table at ``root`` and return its number.

    Without ``version`` the next number after the latest committed one is used.
    Writing an explicit version again replaces that version only.
    """
    if version is None:
        versions = list_versions(spark, root)
        version = (versions[-1] + 1) if versions else 1
    df.write.mode("overwrite").parquet(version_path(root, version))
    return version


def read_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """A committed version of the table at ``root`` (the latest by default)."""
    if version is None:
        versions = list_versions(spark, root)
        if not versions:
            raise FileNotFoundError(f"no committed version below {root}")
        version = versions[-1]
    return spark.read.parquet(version_path(root, version))


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               column_types: str | None = None, batch_size: int = 10_000) -> None:
    """Replace a database table with ``df`` over JDBC, inserting in batches."""
    w = df.write.mode("overwrite").option("batchsize", str(batch_size))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=properties or {})
