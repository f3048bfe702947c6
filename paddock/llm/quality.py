"""Quality classifier: a sparse rule ensemble over text statistics.

Shallow trees are grown on statistics of labelled texts.  Every path from a
root to a node is a rule, a conjunction of thresholds; a lasso logistic
regression gives weights to the rules and drops most of them.  What is left is
compiled into one Spark column expression, so scoring runs without Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import columns_of, free_names
from paddock.session import stored

STATISTICS = ["chars", "word_length", "symbols", "capitals", "digits", "marks", "bars", "exclamations", "line_length",
              "repeated_lines", "repeated_words"]


def _per(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(0.0)


def text_statistics(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: the STATISTICS of a text as an array of doubles; null counts as empty."""
    body, symbols, capitals, lines = free_names(rows, "body", "symbols", "capitals", "lines")
    read = rows.withColumn(body, F.coalesce(text, F.lit("")))
    parts = (read.withColumn(symbols, F.regexp_replace(body, r"[\p{L}\s]+", ""))
             .withColumn(capitals, F.length(F.regexp_replace(body, r"[^\p{Lu}]+", "")))
             .withColumn(lines, F.split(body, "\n")))
    chars, line_count = F.length(body), F.size(lines)
    words = F.length(body) - F.length(F.replace(F.col(body), F.lit(" "), F.lit(""))) + line_count

    def share(characters: str) -> Column:
        return _per(F.length(symbols) - F.length(F.translate(symbols, characters, "")), chars)

    values = [F.log1p(chars), _per(chars, words), _per(F.length(symbols), chars), _per(F.col(capitals), chars),
              share("0123456789"), share("#$%&*~^<>{}[]\\@"), share("|"), share("!"),
              F.log1p(_per(chars, line_count)), 1 - _per(F.size(F.array_distinct(lines)), line_count),
              1 - _per(F.length(F.regexp_replace(body, r"(?<=\s)(\S+\s)(?=\1)", "")), chars)]
    statistics = F.array(*[v.cast("double") for v in values])
    # A generator keeps the optimizer from copying the text functions into every rule that reads their results.
    return parts.withColumn(name, F.explode(F.array(statistics))).drop(body, symbols, capitals, lines)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; a rule is a tuple of (statistic number, whether above, threshold)."""

    rules: list[tuple[tuple[int, bool, float], ...]]
    weights: list[float]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Probability of good quality, from 0 to 1."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            total = total + F.when(_holds(rule, statistics), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def __str__(self) -> str:
        return "\n".join(f"{w:+.3f}  " + " and ".join(
            f"{STATISTICS[i]} {'>' if above else '<='} {t:.4g}" for i, above, t in rule)
            for rule, w in zip(self.rules, self.weights))


def _holds(rule, statistics: Column) -> Column:
    condition = F.lit(True)
    for number, above, threshold in rule:
        value = F.get(statistics, F.lit(number))
        condition = condition & ((value > threshold) if above else (value <= threshold))
    return condition


def _tightest(path: list[tuple[int, bool, float]]) -> tuple[tuple[int, bool, float], ...]:
    """A path's conditions in fixed order, one for each statistic and direction."""
    limits: dict[tuple[int, bool], float] = {}
    for number, above, threshold in path:
        known = limits.get((number, above), threshold)
        limits[number, above] = max(known, threshold) if above else min(known, threshold)
    return tuple((number, above, limits[number, above]) for number, above in sorted(limits))


def tree_rules(description: str) -> list[tuple[tuple[int, bool, float], ...]]:
    """The paths to all nodes below the roots in Spark's printed form of trees."""
    path: list[tuple[int, bool, float]] = []
    depths: list[int] = []
    rules = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (-?[\d.]+(?:E-?\d+)?)\)", line)
        if not found:
            continue
        depth = len(found[1])
        while depths and depths[-1] >= depth:
            depths.pop()
            path.pop()
        depths.append(depth)
        path.append((int(found[2]), found[3] == ">", float(found[4])))
        rules.append(_tightest(path))
    return list(dict.fromkeys(rules))


def fit_rules(examples: DataFrame, trees: int = 24, depth: int = 3, penalty: float = 0.001,
              seed: int = 6) -> RuleEnsemble:
    """Fit the ensemble to rows of (statistics, label), label 0 or 1."""
    balance = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    if len(balance) < 2:  # one label or none: a constant score
        return RuleEnsemble([], [], 8.0 if balance.get(1, 0) or not balance else -8.0)
    data = examples.select(array_to_vector("statistics").alias("features"), F.col("label").cast("double"), "statistics")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird",
                                    minInstancesPerNode=5).fit(data)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleEnsemble([], [], 8.0 if balance[1] >= balance[0] else -8.0)
    held = F.array(*[_holds(rule, F.col("statistics")).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40, tol=1e-4).fit(
        data.select(array_to_vector(held).alias("features"), "label"))
    chosen = [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w]
    return RuleEnsemble([r for r, _ in chosen], [w for _, w in chosen], float(lasso.intercept))


def fit_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, key: str = "doc_id",
                text: str = "text", label: str = "quality") -> RuleEnsemble:
    """Learn from at most ``max_examples`` labelled documents, chosen by a hash of the id.

    ``labels`` has the id column and ``label``; rows with a null in either are
    left out, and of repeated ids the larger label counts.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("labelled_id")).agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_examples))
    body = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    # At most max_examples ids and labels, so this side always fits a broadcast.
    examples = body.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id"))
    measured = text_statistics(examples, F.col("text"), "statistics").select("statistics", "label")
    return fit_rules(stored(measured, "quality-examples").coalesce(2))


def score_quality(docs: DataFrame, model: RuleEnsemble, text: str = "text", name: str = "quality_score") -> DataFrame:
    """``docs`` with the probability of good quality in a new column ``name``, which must be free."""
    statistics, = free_names(docs, "statistics")
    return (text_statistics(docs, docs[text], statistics)
            .withColumn(name, model.score(F.col(statistics))).drop(statistics))


def keep_good(docs: DataFrame, model: RuleEnsemble, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents whose quality score is at least ``least``, columns unchanged."""
    score, = free_names(docs, "score")
    return score_quality(docs, model, text, score).where(F.col(score) >= least).select(*columns_of(docs))
