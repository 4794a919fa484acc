"""Quality scores from a sparse ensemble of rules over text statistics.

A small forest splits labelled documents on simple statistics.  Every path from
a root to a node is a rule, a conjunction of comparisons.  A logistic fit with a
lasso penalty keeps few of them, and those become one Spark column expression:
scoring needs no Python and no model file.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.session import write_stage

THRESHOLD = 0.3

Rule = tuple[tuple[str, str, float], ...]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text by name; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))

    def share(characters: str) -> Column:
        return 1 - F.length(F.translate(text, characters, "")) / size

    words = F.split(text, r"\s+")
    return {
        "characters": F.log1p(F.length(text)),
        "spaces": share(" \n\t"),
        "lines": share("\n"),
        "stops": share(".,;:"),
        "symbols": share("#$%&*+<=>@\\^_`{|}~"),
        "marks": share("!?"),
        "capitals": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "digits": share("0123456789"),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
    }


def tree_rules(node, names: list[str], path: Rule = ()) -> list[Rule]:
    """The path to every node below a tree's root."""
    rules = [path] if path else []
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        name, threshold = names[split.featureIndex()], split.threshold()
        rules += tree_rules(node.leftChild(), names, (*path, (name, "<=", threshold)))
        rules += tree_rules(node.rightChild(), names, (*path, (name, ">", threshold)))
    return rules


def rule_column(rule: Rule) -> Column:
    """1 where all comparisons of a rule hold, else 0."""
    holds = F.lit(True)
    for name, sign, threshold in rule:
        holds = holds & (F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold)
    return holds.cast("double")


def sample_statistics(sample: DataFrame) -> DataFrame:
    """Label, weight and text statistics of a bounded sample, in one partition and in a fixed order.

    Only these numbers are brought together; the texts are read in parallel.
    """
    rows = sample.select(F.col("label").cast("double"), "weight", *[c.alias(n) for n, c in text_statistics(F.col("text")).items()])
    return rows.repartition(1).sortWithinPartitions(*rows.columns)


def fit_rules(sample: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002,
              seed: int = 7) -> tuple[float, list[tuple[float, Rule]]]:
    """The constant and the weighted rules learned from ``(text, label, weight)`` rows, which should be a bounded sample.

    Rows count by their weights in the logistic fit, so scores follow the classes' true shares.
    Where there is nothing to tell the classes apart, because one has no rows or
    because all texts are alike, there are no rules, and the constant gives every
    text the share of label 1.
    """
    names = list(text_statistics(F.col("text")))
    rows = write_stage(sample_statistics(sample), "quality-sample")
    n, positive = rows.agg(F.coalesce(F.sum("weight"), F.lit(0.0)), F.coalesce(F.sum(F.col("label") * F.col("weight")), F.lit(0.0))).first()
    share = math.log((positive + 1e-4) / (n - positive + 1e-4))
    if positive in (0, n):
        return share, []
    inputs = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=3, seed=seed,
                                    featureSubsetStrategy="onethird").fit(inputs)
    rules = sorted({r for tree in forest.trees for r in tree_rules(tree._call_java("rootNode"), names)})
    if not rules:
        return share, []
    columns = [f"rule_{i}" for i in range(len(rules))]
    hits = rows.select("label", "weight", *[rule_column(r).alias(c) for r, c in zip(rules, columns)])
    hits = VectorAssembler(inputCols=columns, outputCol="features").transform(hits).select("label", "weight", "features").cache()
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100, weightCol="weight").fit(hits)
    hits.unpersist()
    return fitted.intercept, [(w, r) for w, r in zip(fitted.coefficients.toArray().tolist(), rules) if w]


def score_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``docs`` with a ``quality`` column, the probability of label 1 (any column of that name is replaced)."""
    constant, rules = fit_rules(sample)
    total = F.lit(constant)
    for weight, rule in rules:
        total = total + weight * rule_column(tuple((f"_{name}", sign, t) for name, sign, t in rule))
    statistics = {f"_{name}": c for name, c in text_statistics(F.col("text")).items()}
    return docs.withColumns(statistics).withColumn("quality", 1 / (1 + F.exp(-total))).drop(*statistics)
