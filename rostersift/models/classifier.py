"""Logistic regression over hashed terms, shared by the binary classifiers.

An example is a row with ``terms`` (an array of strings) and a boolean label.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersift.sources.versions import get_current_version, new_version

# Floating-point sums across partitions vary slightly between runs; rounding keeps scores stable.
SCORE_DECIMALS = 6
# L2 regularization strength. It is divided by the example count, so it weakens as the data grows.
PENALTY = 10.0


@dataclass(frozen=True)
class EvaluationMetrics:
    """Metrics comparing scores with known labels. A metric is None when it is undefined."""

    labelled_rows: int
    roc_auc: float | None
    mean_score: float | None
    positive_share: float | None


def categorical_term(name: str, value: Column) -> Column:
    """Encode a categorical feature as a term, treating null as its own category."""
    return F.concat_ws("=", F.lit(name), value.cast("string"))


def collect_terms(value: Column) -> Column:
    """Collect a group's distinct terms, hashing them into buckets to bound the array size."""
    return F.sort_array(F.collect_set(F.pmod(F.hash(value), F.lit(2**18)))).cast(
        "array<string>"
    )


def train(examples: DataFrame, label_col: str, folder: str, hash_buckets: int) -> None:
    """Fit a model and save it as the current version in ``folder``.

    Duplicate examples are merged into weighted rows so that each iteration reads less data. One
    dummy example with no terms is added per class so that any input, even empty, can be fitted.
    """
    dummy_df = examples.sparkSession.range(2, numPartitions=1).select(
        F.array(), F.col("id") == 1
    )
    weighted_df = (
        examples.select("terms", label_col)
        .union(dummy_df)
        .groupBy("terms", F.col(label_col).cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=PENALTY / (examples.count() + 2),
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    model = estimator.fit(_hash_features(weighted_df, hash_buckets))
    with new_version(examples.sparkSession, folder) as path:
        model.save(path)


def score(df: DataFrame, folder: str) -> DataFrame:
    """Replace ``terms`` with ``score``, the saved model's positive-class probability."""
    model = LogisticRegressionModel.load(get_current_version(df.sparkSession, folder))
    probability = F.round(vector_to_array("probability")[1], SCORE_DECIMALS)
    scored_df = model.transform(_hash_features(df, model.numFeatures))
    return scored_df.select(*df.drop("terms").columns, probability.alias("score"))


def quality(scored_df: DataFrame, label_col: str) -> EvaluationMetrics:
    """Compute evaluation metrics on labelled rows using a score histogram of at most 1,001 bins."""
    bins = (
        scored_df.filter(F.col(label_col).isNotNull())
        .groupBy(F.round("score", 3).alias("bin"))
        .agg(F.count_if(label_col), F.count_if(~F.col(label_col)), F.sum("score"))
        .collect()
    )
    positives = negatives = concordant_pairs = score_sum = 0
    for _, bin_positives, bin_negatives, bin_score_sum in sorted(bins):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        score_sum += bin_score_sum
    row_count = positives + negatives
    return EvaluationMetrics(
        labelled_rows=row_count,
        roc_auc=(
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        mean_score=score_sum / row_count if row_count else None,
        positive_share=positives / row_count if row_count else None,
    )


def _hash_features(df: DataFrame, buckets: int) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=buckets, binary=True, inputCol="terms", outputCol="features"
    )
    return hashing_tf.transform(df)
