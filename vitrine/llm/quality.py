"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents, every path from a root to a node
becomes a conjunctive rule, and an L1-penalised logistic regression keeps the
few rules that matter. The result is a plain Spark column expression, so scoring
a corpus is one scan without Python.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.binding import let
from vitrine.llm.tables import stored, table


def _share_of_characters(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text, all 0 for a NULL or empty one."""
    text = F.coalesce(text, F.lit(""))
    length = F.greatest(F.length(text), F.lit(1))
    repeats = let(F.split(F.trim(text), r"\s+"), lambda words: F.aggregate(
        words, F.struct(F.lit("").alias("last"), F.lit(0).alias("n")),
        lambda acc, w: F.struct(w.alias("last"), (acc["n"] + (acc["last"] == w).cast("int")).alias("n")),
        lambda acc: acc["n"] / F.size(words)))
    return {
        "characters": F.log1p(F.length(text).cast("double")),
        "capitals": _share_of_characters(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ") / length,
        "spaces": _share_of_characters(text, " \n\t") / length,
        "digits": _share_of_characters(text, "0123456789") / length,
        "stops": _share_of_characters(text, ".,;:") / length,
        "shouts": _share_of_characters(text, "!?") / length,
        "symbols": _share_of_characters(text, "#$%&*@^~=+<>\\/_") / length,
        "bars": _share_of_characters(text, "|[]{}()") / length,
        "repeated_words": F.coalesce(repeats, F.lit(0.0)),
    }


#: A condition: statistic, whether it must lie above the threshold, threshold.
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def score(self) -> Column:
        """Probability of label 1 over columns named like the statistics."""
        total = reduce(lambda a, b: a + b, (
            F.when(holds(rule), weight).otherwise(0.0) for rule, weight in self.rules),
            F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...]) -> Column:
    return reduce(lambda a, b: a & b, (
        F.col(name) > at if above else F.col(name) <= at for name, above, at in rule))


def tree_rules(root, names: list[str]) -> set[tuple[Condition, ...]]:
    """The conditions on the way to every node of a tree but its root."""
    rules, open_nodes = set(), [(root, ())]
    while open_nodes:
        node, path = open_nodes.pop()
        if path:
            rules.add(path)
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            name, at = names[split.featureIndex()], split.threshold()
            open_nodes += [(node.leftChild(), (*path, (name, False, at))),
                           (node.rightChild(), (*path, (name, True, at)))]
    return rules


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002,
              seed: int = 7) -> RuleEnsemble:
    """Fit on ``text, label`` (0 or 1). With one label only, the score is constant."""
    stats = statistics(F.col("text"))
    names = list(stats)
    rows = stored(labelled.select(F.col("label").cast("double").alias("label"),
                                  *[c.cast("double").alias(n) for n, c in stats.items()]), "quality-sample")
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleEnsemble(20.0 if seen.get(0.0, 0) == 0 else -20.0, [])
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.6").fit(
        rows.select("label", array_to_vector(F.array(*names)).alias("features")))
    rules = sorted(set().union(*(tree_rules(t._java_obj.rootNode(), names) for t in forest.trees)))
    if not rules:
        share = seen[1.0] / sum(seen.values())
        return RuleEnsemble(math.log(share / (1 - share)), [])
    flags = F.array(*[holds(r).cast("double") for r in rules])
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=40, standardization=False).fit(
        rows.select("label", array_to_vector(flags).alias("features")))
    weights = lasso.coefficients.toArray().tolist()
    return RuleEnsemble(float(lasso.intercept), [(r, w) for r, w in zip(rules, weights) if w])


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> DataFrame:
    """``text, label`` of about ``most`` labelled documents at most, chosen by a
    hash of their id; fold 0 of 5 by CRC-32 of the id stays unseen."""
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
                          & (held_out() == F.lit(False))).select("doc_id", F.col("quality").alias("label"))
    share = min(1.0, most / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, model: RuleEnsemble, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Every row gets both, also those with a NULL or empty text, whose statistics
    are 0. Columns of ``docs`` with these two names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    wide = docs.select(F.struct(*kept).alias("row"), *[
        c.alias(n) for n, c in statistics(F.col("text")).items()])
    return (wide.select("row", model.score().alias("score"))
            .select("row.*", "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_rules(labelled_sample(docs, table(spark, data_dir, "labels")))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
