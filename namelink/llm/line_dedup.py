"""Delete later copies of line runs that repeat within or across documents.

Lines get ids, and a suffix array over their sequences is built by prefix
doubling: each round ranks every suffix by twice as many lines, from its own
rank and that of the suffix halfway on.  All suffixes that begin with the same
run form one interval of the array; its first member in document order stays and
the others' lines go.  Runs count from ``min_words`` words, so ranks are needed
for that many lines at most and the number of rounds is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink.session import write_stage

MIN_WORDS = 50


def ordered_ranks(rows: DataFrame, *columns: str) -> DataFrame:
    """Add ``rank``, the place of each row in the order of ``columns``, without gathering the rows in one task."""
    ranged = write_stage(rows.repartitionByRange(*columns).withColumn("_part", F.spark_partition_id()), "ranked")
    # One row per partition.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_part").agg(F.count("*").alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part").orderBy(*columns)
    return ranged.withColumn("rank", F.row_number().over(within)).join(F.broadcast(starts), "_part").withColumn(
        "rank", F.col("rank") + F.col("_start")).drop("_part", "_start")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(row_key, start, n_lines)`` of every run of lines that occurs earlier, for rows with ``doc_id, text, row_key``.

    Runs are the shortest of ``min_words`` words or more from or up to any line;
    longer repeated runs are covered by them.  A blank line counts as one word.
    """
    line = F.split("text", "\n", -1)
    lines = docs.select("row_key", "doc_id", F.posexplode(line).alias("place", "line")).select(
        "row_key", "doc_id", "place", F.xxhash64("line").alias("id"),
        F.greatest(F.lit(1), F.size(F.split(F.trim("line"), r"\s+"))).cast("long").alias("words"))
    # Written before it is joined, so that Spark can split a line that many texts hold.
    often = write_stage(lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id"), "repeated-lines")

    # Stretches of lines that all occur elsewhere, if long enough to hold a run.
    in_text = Window.partitionBy("row_key").orderBy("place")
    stretch = Window.partitionBy("row_key", "stretch")
    so_far = stretch.orderBy("place")
    kept = (
        lines.join(often, "id").dropDuplicates(["row_key", "place"])
        .withColumn("stretch", F.col("place") - F.row_number().over(in_text))
        .withColumn("total", F.sum("words").over(stretch)).where(F.col("total") >= min_words)
        .withColumn("end", F.sum("words").over(so_far))
    )
    suffixes = write_stage(kept.withColumn("begin", F.col("end") - F.col("words")), "suffixes")

    ranks = ordered_ranks(suffixes.select("id").distinct(), "id")
    table = write_stage(suffixes.join(ranks, "id").withColumn("ranks", F.array("rank")).drop("id"), "suffix-ranks")
    reach = 1
    while 2 * reach <= min_words:
        after = F.coalesce(F.lead("rank", reach).over(so_far), F.lit(0))  # 0: the stretch ends there
        paired = write_stage(table.withColumn("after", after), "suffix-pairs")
        ranks = ordered_ranks(paired.select("rank", "after").distinct().toDF("first", "second"), "first", "second")
        table = write_stage(
            paired.withColumnsRenamed({"rank": "first", "after": "second"}).join(ranks, ["first", "second"])
            .withColumn("ranks", F.concat("ranks", F.array("rank"))).drop("first", "second"), "suffix-ranks")
        reach *= 2

    forward = F.count("*").over(stretch.orderBy("begin").rangeBetween(0, min_words - 1))
    backward = F.count("*").over(stretch.orderBy("end").rangeBetween(-(min_words - 1), 0))
    sized = table.withColumn("forward", forward).withColumn("backward", backward)
    runs = sized.where(F.col("total") - F.col("begin") >= min_words).select(
        "row_key", "doc_id", F.col("place").alias("start"), F.col("forward").cast("int").alias("n_lines")
    ).unionByName(sized.where(F.col("end") >= min_words).select(
        "row_key", "doc_id", (F.col("place") - F.col("backward") + 1).cast("int").alias("start"),
        F.col("backward").cast("int").alias("n_lines"))).distinct()

    # Two overlapping stretches of 2**level lines cover a run, so their ranks name its interval.
    level = F.floor(F.log2("n_lines") + F.lit(1e-9)).cast("int")
    at = table.select("row_key", F.col("place").alias("start"), F.col("ranks").alias("head"))
    last = table.select("row_key", F.col("place").alias("tail_start"), F.col("ranks").alias("tail"))
    named = runs.withColumn("level", level).withColumn(
        "tail_start", (F.col("start") + F.col("n_lines") - F.pow(F.lit(2), F.col("level"))).cast("int")
    ).join(at, ["row_key", "start"]).join(last, ["row_key", "tail_start"]).select(
        "row_key", "start", "n_lines", F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "row_key", "start").alias("position"),
        F.expr("head[level]").alias("head"), F.expr("tail[level]").alias("tail"))
    named = write_stage(named, "runs")
    interval = ["n_lines", "head", "tail"]
    first = named.groupBy(*interval).agg(F.min("position").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    return named.join(write_stage(first, "first-runs"), interval).where("position <> first").select("row_key", "start", "n_lines")


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``, and their number in ``removed_lines``.

    Documents are in ascending ``doc_id`` order, those without an id first.
    Whole texts are compared line by line, exactly.  A text that loses all its
    lines becomes empty.  Null and empty texts stay as they are; rows that are
    equal in id and text count as one document and get the same result.  All
    other columns are kept; one named ``removed_lines`` is replaced.
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    keyed = docs.select(*columns, F.xxhash64(F.col("doc_id").cast("long"), "text").alias("_key"))
    source = keyed.select(F.col("_key").alias("row_key"), F.col("doc_id").cast("long"), "text")
    gone = repeated_runs(source, min_words).groupBy("row_key").agg(
        F.collect_set(F.struct("start", "n_lines")).alias("_runs")
    ).select(F.col("row_key").alias("_key"), F.array_distinct(F.flatten(F.transform(
        "_runs", lambda r: F.sequence(r["start"], r["start"] + r["n_lines"] - 1)))).alias("_gone"))
    kept = F.array_join(F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("_gone", i)), "\n")
    return keyed.join(gone, "_key", "left").withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)).select(
        *columns, F.coalesce(F.size("_gone"), F.lit(0)).alias("removed_lines"))
