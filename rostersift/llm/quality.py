"""Interpretable quality classifier based on a sparse rule ensemble (Friedman and Popescu, 2008).

Shallow trees are trained on text statistics, and each root-to-node path is a candidate rule. Lasso
logistic regression selects a sparse subset. The model is evaluated as a plain Spark SQL expression.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersift.llm.text_statistics import STATISTICS, text_statistics
from rostersift.operators.keyed import broadcast_if_small, skew_join
from rostersift.sources.scratch import materialize, scratch_scope

DEFAULT_THRESHOLD = 0.3

_BRANCH = re.compile(
    r"^  ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A comparison of a statistic against a threshold, using ``<=`` or ``>``."""

    statistic: str
    comparison: str
    bound: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score_sql(self) -> str:
        """Return a SQL expression over ``statistics`` for the probability of good quality."""
        terms = [
            f"IF({_rule_to_sql(rule)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        log_odds = "\n  + ".join([f"{self.intercept!r}D", *terms])
        return f"1 / (1 + exp(-({log_odds})))"


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    trees: int = 24,
    depth: int = 3,
    lasso: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble on the ``docs`` whose doc_id has a quality of 0 or 1 in ``labels``.

    Uses at most ``max_examples`` rows, sampled by a hash of doc_id. Duplicate labels count once,
    conflicting labels are both kept, and other label values and null ids are ignored. Unless both
    classes are present, the model has no rules and predicts the smoothed positive rate (0.5 if
    there are no examples).
    """
    with scratch_scope(docs.sparkSession):
        examples = _sample_examples(docs, labels, max_examples)
        n_total, n_positive = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        rules = (
            _fit_candidate_rules(examples, trees, depth)
            if 0 < n_positive < n_total
            else []
        )
        if not rules:
            return RuleEnsemble(
                math.log((n_positive + 1) / (n_total - n_positive + 1)), {}
            )
        return _fit_weights(examples, rules, lasso)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add statistics, score (0 to 1) and predicted (1 if score >= ``threshold``), based on text.

    Null or empty text is scored with all statistics set to 0. Text is never truncated, and each row
    is scored independently, including duplicates. Existing columns with these three names are
    overwritten; all others are preserved. Empty input returns no rows.
    """
    return (
        docs.withColumn("statistics", text_statistics())
        .withColumn("score", F.expr(model.score_sql()))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )


def tree_paths(debug_string: str) -> Iterator[Rule]:
    """Parse a decision tree's debug string and yield the rule for each non-root node."""
    path: list[Condition] = []
    for indent, feature, comparison, bound in _BRANCH.findall(debug_string):
        path[len(indent) :] = [
            Condition(STATISTICS[int(feature)], comparison, float(bound))
        ]
        # Keep only the deepest condition per statistic and operator, since it is the tightest.
        yield tuple(sorted({condition[:2]: condition for condition in path}.values()))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return label and statistics for a training sample, ordered independently of partitioning."""
    labels = labels.filter(F.col("quality").isin(0, 1) & F.isnotnull("doc_id"))
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), F.lit(max(labels.count(), 1))) < max_examples
    )
    sample = labels.filter(is_sampled).select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    sample = broadcast_if_small(materialize(sample.distinct(), "drawn-labels"))
    examples = skew_join(docs.select("doc_id", "text"), sample, ["doc_id"]).select(
        F.hash("doc_id").alias("place"), "label", text_statistics().alias("statistics")
    )
    return materialize(
        examples.orderBy(*examples.columns).limit(max_examples), "examples"
    )


def _fit_candidate_rules(examples: DataFrame, trees: int, depth: int) -> list[Rule]:
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=0)
    model = forest.fit(
        examples.withColumn("features", array_to_vector(F.array("statistics.*")))
    )
    return sorted(
        {rule for tree in model.trees for rule in tree_paths(tree.toDebugString)}
    )


def _fit_weights(examples: DataFrame, rules: list[Rule], lasso: float) -> RuleEnsemble:
    indicators = F.expr(f"array({', '.join(map(_rule_to_sql, rules))})").cast(
        "array<double>"
    )
    # Most examples match the same rules, so grouping them into weighted rows speeds up iterations.
    patterns = (
        examples.groupBy("label", indicators.alias("holds"))
        .count()
        .coalesce(1)
        .sortWithinPartitions("label", "holds")
        .withColumn("features", array_to_vector(F.col("holds")))
    )
    # Disable standardization so that rules with low support are penalized more heavily.
    regression = LogisticRegression(
        weightCol="count",
        regParam=lasso,
        elasticNetParam=1.0,
        standardization=False,
        tol=1e-5,
    )
    model = regression.fit(materialize(patterns.drop("holds"), "rule-patterns"))
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(
        f"statistics.{name} {op} {bound!r}D" for name, op, bound in rule
    )
