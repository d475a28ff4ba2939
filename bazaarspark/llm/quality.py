"""Text quality from a sparse ensemble of rules over text statistics.

Every path through a small random forest is a conjunction of thresholds on
statistics of the text. Logistic regression with a lasso penalty weighs those
rules and drops most of them; the rest become one Spark column expression.
"""

from __future__ import annotations

import functools
import operator
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 200_000

Rule = tuple[tuple[int, str, float], ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """An intercept and the weight of each rule."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self, statistics: str) -> Column:
        """Probability of the good class, from the array column named ``statistics``."""
        total = functools.reduce(operator.add, [F.when(_holds(rule, statistics), w).otherwise(0.0)
                                                for rule, w in self.weights], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _holds(rule: Rule, statistics: str) -> Column:
    value = lambda i: F.col(statistics)[i]
    return functools.reduce(operator.and_, [value(i) <= x if sign == "<=" else value(i) > x for i, sign, x in rule])


def _paths(tree: str) -> list[Rule]:
    """The conjunction that leads to each inner and outer node of a printed tree."""
    rules, path = [], []
    for line in tree.splitlines():
        if found := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1]) - 2
            path = [*path[:depth], (int(found[2]), found[3], float(found[4]))]
            rules.append(tuple(path))
    return rules


def fit_quality(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002,
                max_rows: int = MAX_TRAINING_ROWS) -> RuleEnsemble:
    """Learn from rows of ``statistics`` (array<double>), ``label`` (0 or 1) and ``doc_id``.

    About ``max_rows`` rows are used at most, chosen by a hash of doc_id. With
    one class only, or no rows, the ensemble is a constant.
    """
    rows = labelled.where("statistics is not null and label in (0, 1)")
    by_label = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    total = sum(by_label.values())
    if len(by_label) < 2:
        return RuleEnsemble({0: -5.0, 1: 5.0}.get(next(iter(by_label), None), 0.0), ())
    if total > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * max_rows / total))
    rows = rows.select("statistics", F.col("label").cast("double").alias("label"),
                       array_to_vector("statistics").alias("features")).coalesce(8).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=10, seed=7).fit(rows)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in _paths(tree.toDebugString)))
    weights, intercept = [0.0] * len(rules), 0.0
    if rules:
        facts = rows.select("label", array_to_vector(F.array(*[_holds(rule, "statistics").cast("double") for rule in rules]))
                            .alias("features"))
        lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(facts)
        weights, intercept = lasso.coefficients.toArray().tolist(), lasso.intercept
    rows.unpersist()
    return RuleEnsemble(intercept, tuple((rule, w) for rule, w in zip(rules, weights) if w))
