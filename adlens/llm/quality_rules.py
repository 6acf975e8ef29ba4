"""Text quality scores from a sparse ensemble of rules.

A small random forest is grown over text statistics of labelled documents.
Every path from a root to a node becomes one rule, a conjunction of bounds on
statistics. A logistic regression with a lasso penalty then weighs the rules
and drops most of them. What is left compiles into one Spark column
expression, so scoring is a projection over the text: no join, no shuffle and
no Python.

Defined cases: a null text is scored as an empty one. Without labels of both
kinds the score is the (smoothed) share of label 1. Repeated rows get equal
scores. All other columns of the input pass through untouched.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.texts import labelled_sample
from adlens.session import ensure_checkpoint_dir

# A rule bounds statistics: {statistic: (above, up to)}.
Rule = dict[str, tuple[float, float]]


STATISTICS = ["length", "capitals", "symbols", "digits", "word_length", "distinct_words", "distinct_lines",
              "words_per_line", "full_stops", "short_words"]


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def statistics(text: Column | str = "text") -> Column:
    """The statistics that rules may use, as one struct over a text."""
    t = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def count(parts: Column) -> Column:
        t, words, lines = parts["text"], parts["words"], parts["lines"]
        chars = F.greatest(F.length(t), F.lit(1))
        values = [
            F.log1p(F.length(t).cast("double")),
            1 - F.length(F.regexp_replace(t, r"\p{Lu}+", "")) / chars,
            F.length(F.regexp_replace(t, r"[\p{L}\p{N}\s]+", "")) / chars,
            1 - F.length(F.regexp_replace(t, r"\p{N}+", "")) / chars,
            chars / F.size(words),
            F.size(F.array_distinct(words)) / F.size(words),
            F.size(F.array_distinct(lines)) / F.size(lines),
            F.log1p(F.size(words) / F.size(lines)),
            (F.length(t) - F.length(F.translate(t, ".", ""))) / F.size(words),
            F.size(F.filter(words, lambda w: F.length(w) <= 3)) / F.size(words),
        ]
        return F.struct(*[v.cast("double").alias(n) for n, v in zip(STATISTICS, values)])

    return bind(F.struct(t.alias("text"), F.split(F.trim(t), r"\s+").alias("words"),
                         F.split(t, "\n").alias("lines")), count)


@dataclass
class RuleEnsemble:
    """Weighted rules; ``score`` turns them into a column over a text column."""

    intercept: float
    rules: list[tuple[Rule, float]] = field(default_factory=list)

    def add_score(self, docs: DataFrame, name: str, text: str = "text") -> DataFrame:
        """``docs`` with the probability of label 1 in column ``name``."""
        def odds(stats: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in self.rules:
                total = total + F.when(matches(rule, lambda s: stats[s]), F.lit(weight)).otherwise(0.0)
            return total

        return docs.withColumn(name, 1.0 / (1.0 + F.exp(-bind(statistics(text), odds))))


def matches(rule: Rule, column) -> Column:
    """The rule's conjunction, with ``column`` giving the column of a statistic."""
    test = F.lit(True)
    for name, (above, up_to) in rule.items():
        if above > -math.inf:
            test = test & (column(name) > above)
        if up_to < math.inf:
            test = test & (column(name) <= up_to)
    return test


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """One rule for each node below the root of every tree in a forest's description."""
    rules: list[Rule] = []
    path: list[tuple[int, Rule]] = []
    for line in description.splitlines():
        found = re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth, feature, side, bound = len(found[1]), names[int(found[2])], found[3], float(found[4])
        path = [p for p in path if p[0] < depth]
        rule = dict(path[-1][1]) if path else {}
        above, up_to = rule.get(feature, (-math.inf, math.inf))
        rule[feature] = (above, min(up_to, bound)) if side == "<=" else (max(above, bound), up_to)
        path.append((depth, rule))
        if rule not in rules:
            rules.append(rule)
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = 20_000,
              trees: int = 20, depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Learn rules for a 0/1 ``label`` of ``labels`` (doc_id, label) from ``docs``.

    At most about ``max_rows`` labelled documents are used, half of each label
    where there are enough; weights restore the true shares.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    drawn = labelled_sample(labels, label, max_rows)
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select(F.col("label").cast("double").alias("label"), "weight", statistics().alias("stats"))
            .select("label", "weight", "stats.*").checkpoint())
    shares = {r["label"]: r["w"] for r in rows.groupBy("label").agg(F.sum("weight").alias("w")).collect()}
    if len(shares) < 2:
        ones, every = shares.get(1.0, 0.0) + 0.5, sum(shares.values()) + 1.0
        return RuleEnsemble(math.log(ones / (every - ones)))
    forest = RandomForestClassifier(
        labelCol="label", weightCol="weight", numTrees=trees, maxDepth=depth, seed=7,
        featureSubsetStrategy="onethird", subsamplingRate=0.7, minInstancesPerNode=5,
    ).fit(rows.withColumn("features", array_to_vector(F.array(*STATISTICS))))
    rules = tree_rules(forest.toDebugString, STATISTICS)
    if not rules:
        return RuleEnsemble(math.log(shares[1.0] / shares[0.0]))
    held = F.array(*[matches(r, F.col).cast("double") for r in rules])
    lasso = LogisticRegression(
        labelCol="label", weightCol="weight", elasticNetParam=1.0, regParam=penalty, maxIter=60,
        standardization=False,
    ).fit(rows.select("label", "weight", array_to_vector(held).alias("features")).checkpoint())
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(float(lasso.intercept),
                        [(r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6])
