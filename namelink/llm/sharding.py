"""Split a document table into shuffled shards in two passes, with DataFrame functions alone.

The first pass scatters rows by a seeded hash into buckets that fit in a task's
memory.  The second shuffles each bucket (Spark's ``shuffle`` is a Fisher-Yates
shuffle) and writes it.  The buckets in a row are one random order of all rows;
it is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink.session import write_stage

SHARDS = 16
BUCKET_BYTES = 32 << 20


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = 20240101,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` to ``path/shard=0`` and so on, with each row's place in its shard as ``slot``.

    ``doc_id`` spreads the rows, or the text where there is none, so they should
    tell most rows apart; repeated rows are kept like any other.  The order
    depends on ``seed`` and on how Spark deals out the buckets.  All columns are kept but those named ``shard`` or ``slot``,
    which are replaced.  Columns must be of types that can be ordered.  Returns
    the written table; an empty table gives empty shards.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    size = docs.agg(F.sum(F.octet_length("text") + F.lit(64))).first()[0] or 0
    buckets = size // bucket_bytes + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.col("text"))), F.lit(buckets))

    # One row per bucket of tens of megabytes; the running sum gives each bucket's place in the order of all rows.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = docs.select(bucket.alias("_bucket")).groupBy("_bucket").agg(F.count("*").alias("_n"))
    starts = write_stage(
        counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")), "bucket-starts"
    )
    total = docs.count()

    row = F.struct("doc_id", *[c for c in columns if c != "doc_id"])
    scattered = docs.select(bucket.alias("_bucket"), row.alias("_row")).repartition(buckets, "_bucket")
    shuffled = (
        scattered.groupBy("_bucket").agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
        .join(starts, "_bucket")
        .select("_start", F.posexplode(F.shuffle("_rows", seed)).alias("_place", "_row"))
    )
    # Shard s takes the places from ceil(s * total / shards) on.
    place = F.col("_start") + F.col("_place")
    shard = F.expr(f"(_at * {shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    placed = (
        shuffled.select(place.alias("_at"), *[F.col("_row")[c].alias(c) for c in columns])
        .withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_at") - first).drop("_at")
    )
    placed.write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)
