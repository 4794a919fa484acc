"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC clock, adaptive execution with skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "namelink") -> SparkSession:
    """A local session for development and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a folder every executor can reach; it
    is read from the session.  Only a local session without the setting gets
    a fresh folder of its own, and it is registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc._jsc.sc().getCheckpointDir().get()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="namelink-ckpt-"))
    return sc._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def write_stage(df, name: str, compression: str = "snappy"):
    """Write ``df`` as Parquet in a new folder below the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing its plan) and tells the planner the table's size.  That is the
    size of its files, so with ``compression="none"`` Spark broadcasts no table
    that only looks small because its texts compress well.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").option("compression", compression).parquet(path)
    return spark.read.parquet(path)


def output_root(spark: SparkSession) -> str:
    """Where jobs publish tables: ``spark.namelink.warehouse`` or a run folder under the checkpoint folder."""
    conf = spark.conf.get("spark.namelink.warehouse", None)
    if conf:
        return conf.rstrip("/")
    root = spark.conf.get("spark.namelink.runWarehouse", None)
    if not root:
        root = work_dir(spark, "warehouse")
        spark.conf.set("spark.namelink.runWarehouse", root)
    return root


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Steps that run Python on executors call this; it zips the installed
    package and adds it with ``addPyFile``, as ``--py-files`` would.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="namelink-pkg-")
    archive = os.path.join(out_dir, "namelink.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join("namelink", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
