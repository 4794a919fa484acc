"""What curators could add or check: typing errors, alias rules and stopwords that the data suggest."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.text import normalize_name, usable_stopwords
from namelink.operators.joins import join_expanded
from namelink.session import write_stage


def typing_errors(source: DataFrame, registry: DataFrame) -> DataFrame:
    """``(source_name, registry_name, source_key, registry_key)`` of keys that are one typing error apart.

    An error is a character inserted, deleted or replaced, or two neighbours
    swapped.  Two such keys are alike once the right character is left out of
    one or both, so they meet on all such shortened forms, and no other pairs
    are compared.  Names without a key are left out.
    """
    def shortened(keys: DataFrame, key: str) -> DataFrame:
        forms = F.transform(F.sequence(F.lit(0), F.length(key)), lambda i: F.xxhash64(  # 0 leaves nothing out
            F.concat(F.left(key, i - 1), F.substring(F.col(key), i + 1, F.length(key)))))
        return keys.select(key).where(F.col(key).isNotNull()).distinct().select(key, F.explode(F.array_distinct(forms)).alias("form"))

    met = join_expanded(shortened(source, "source_key"), shortened(registry, "registry_key"), "form").select("source_key", "registry_key").distinct()
    met = met.withColumn("distance", F.levenshtein("source_key", "registry_key"))
    swapped = F.exists(F.sequence(F.lit(1), F.length("source_key")), lambda i: F.concat(
        F.left("source_key", i - 1), F.substring(F.col("source_key"), i + 1, F.lit(1)), F.substring(F.col("source_key"), i, F.lit(1)),
        F.substring(F.col("source_key"), i + 2, F.length("source_key"))) == F.col("registry_key"))
    near = met.where((F.col("distance") == 1) | ((F.col("distance") == 2) & swapped))
    return near.join(source, "source_key").join(registry, "registry_key").select("source_name", "registry_name", "source_key", "registry_key")


def _equal_start(a: Column, b: Column) -> Column:
    """How many leading elements two arrays share."""
    both = F.least(F.size(a), F.size(b))
    first_other = F.array_position(F.zip_with(F.slice(a, 1, both), F.slice(b, 1, both), lambda x, y: x == y), False)
    return F.when(first_other == 0, both).otherwise(first_other - 1).cast("int")


def _without(words: Column, start: Column) -> Column:
    return F.slice(words, start + 1, F.size(words) - start)


def word_changes(decisions: DataFrame, stopwords: Iterable[str | None], least: int = 2) -> DataFrame:
    """``(from_words, to_words, support, counterexamples)``: changes that turn carrier keys into registry keys.

    A change is what is left of both keys without the words that they begin and
    then end with alike.  ``support`` counts the accepted pairs that show it,
    ``least`` at least, and ``counterexamples`` the rejected ones.  Only the
    latest decision on a pair of keys counts.
    """
    terms = list(stopwords)
    keyed = decisions.select("accepted", "decided_at", "decision_id", normalize_name(F.col("source_name"), terms).alias("a"),
                             normalize_name(F.col("registry_name"), terms).alias("b")).where("a <> b")
    pairs = keyed.groupBy("a", "b").agg(F.max(F.struct("decided_at", "decision_id", "accepted"))["accepted"].alias("accepted"))
    pairs = pairs.withColumns({"a": F.split("a", " "), "b": F.split("b", " ")})
    for _ in range(2):  # the common start goes, and in reverse order the common end
        pairs = pairs.withColumn("same", _equal_start(F.col("a"), F.col("b"))).withColumns(
            {c: F.reverse(_without(F.col(c), F.col("same"))) for c in "ab"})
    return pairs.groupBy(F.array_join("a", " ").alias("from_words"), F.array_join("b", " ").alias("to_words")).agg(
        F.count_if("accepted").alias("support"), F.count_if(~F.col("accepted")).alias("counterexamples")).where(F.col("support") >= least)


def stopword_effects(source: DataFrame, registry: DataFrame, stopwords: Iterable[str | None]) -> DataFrame:
    """``(term, n_gained, n_merged)``: what each last word of a key would do as one more stopword.

    ``n_gained`` counts the names of ``source (source_name, source_key)`` that
    equal no company yet but then would, and ``n_merged`` the keys of ``registry
    (registry_key)`` that would fall together with others.  A new stopword only
    shortens keys that end with it, so each key is shortened once, and all terms
    are judged together by equi-joins.  Terms that gain nothing are left out.
    """
    usable = F.array(*[F.lit(t) for t in usable_stopwords(stopwords)]).cast("array<string>")

    def shortened(keys: DataFrame, key: str) -> DataFrame:
        words = F.split(key, " ")
        last = F.element_at(words, -1)
        keep = F.array_position(F.transform(F.reverse(words), lambda w: (w == last) | F.array_contains(usable, w)), False)
        rest = F.when(keep > 0, F.array_join(F.slice(words, 1, (F.size(words) - keep + 1).cast("int")), " "))
        return keys.where(F.col(key).isNotNull()).withColumns({"term": last, "rest": rest})

    # Written before they are joined, so that Spark can split keys that many names share.
    companies = write_stage(shortened(registry.select(F.col("registry_key").alias("key")).distinct(), "key"), "shortened-companies")
    names = source.select("source_name", F.col("source_key").alias("key")).join(companies.select("key"), "key", "left_anti")
    names = write_stage(shortened(names, "key"), "shortened-names")

    other = companies.toDF("company_key", "company_term", "company_rest")
    both = names.join(other, (F.col("term") == F.col("company_term")) & (F.col("rest") == F.col("company_rest")))
    own = names.join(other, F.col("rest") == F.col("company_key")).where("term <> company_term")
    theirs = names.join(other, F.col("key") == F.col("company_rest")).where("term <> company_term")
    gained = both.select("term", "source_name").unionByName(own.select("term", "source_name")).unionByName(
        theirs.select(F.col("company_term").alias("term"), "source_name")).distinct().groupBy("term").agg(F.count("*").alias("n_gained"))

    groups = companies.where("rest is not null").groupBy("term", "rest").agg(F.count("*").alias("n"))
    whole = companies.select(F.col("key").alias("rest"), F.lit(1).alias("whole"))
    merged = groups.join(whole, "rest", "left").withColumn("n", F.col("n") + F.coalesce("whole", F.lit(0))).where("n > 1").groupBy(
        "term").agg(F.sum("n").alias("n_merged"))
    return gained.join(merged, "term", "left").select("term", "n_gained", F.coalesce("n_merged", F.lit(0)).alias("n_merged"))
