"""Models that impute missing amenity attributes.

All features are categorical, so the training data is aggregated to one weighted row per
combination. Models are trained on these aggregates instead of on individual buildings.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    lower,
    when,
    year,
)

from parcelspark.operators.columns import union_sources
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.ranking import get_first_per_key
from parcelspark.operators.sizing import checkpoint, materialize
from parcelspark.schemas import AMENITY

FEATURES = ["building_type", "ownership", "has_units", "protection"]

_NUM_HASHED_FEATURES = 1024
_ITERATIONS = 25
# Smoothing strength: the parent group's distribution of uses counts as this many rows.
_PRIOR_ROWS = 5


def build_labelled_amenities(buildings: DataFrame, label: Column) -> DataFrame:
    """Return amenities with features, ``label`` and ``split``. IDs divisible by 5 are held out."""
    is_held_out = col("id") % 5 == 0
    split = (
        when(label.isNull(), "unlabelled").when(is_held_out, "test").otherwise("train")
    )
    features = [coalesce(name, lit("")).alias(name) for name in FEATURES]
    amenities = buildings.filter(col("dataset") == AMENITY)
    return amenities.select("id", split.alias("split"), label.alias("label"), *features)


def predict_use(buildings: DataFrame) -> DataFrame:
    """Return each amenity's ``predicted`` use, with its type's most common use as ``baseline``.

    A use's probability is its smoothed frequency among amenities with the same features. Sparse
    groups back off to coarser ones, dropping the last feature each time, down to the global prior.
    The counts stay in DataFrames, so the number of distinct uses is not limited.
    """
    amenities = build_labelled_amenities(buildings, lower("building_use")).withColumn(
        "root", lit(0)
    )
    levels = [["root", *FEATURES[:n]] for n in range(len(FEATURES) + 1)]
    train_label = when(col("split") == "train", col("label"))
    grouped = amenities.groupBy(*levels[-1], train_label.alias("use"))
    counts = checkpoint(grouped.agg(count(train_label).alias("weight")))

    def get_weights(level: Sequence[str]) -> DataFrame:
        return (
            counts.dropna().groupBy(*level, "use").agg(F.sum("weight").alias("weight"))
        )

    def get_totals(level: Sequence[str]) -> DataFrame:
        return counts.groupBy(*level).agg(F.sum("weight").alias("total"))

    def get_top_use(
        scores: DataFrame, level: Sequence[str], score_column: str
    ) -> DataFrame:
        return get_first_per_key(scores, level, [desc(score_column), "use"]).select(
            *level, "use", score_column
        )

    probs = lookup_join(get_weights(levels[0]), get_totals(levels[0]), levels[0])
    probs = materialize(probs.selectExpr(*levels[0], "use", "weight / total AS p"))
    for parent, level in pairwise(levels):
        # Among uses unseen in a group, only the parent group's most probable one can rank first.
        unseen = lookup_join(
            get_totals(level), get_top_use(probs.frame, parent, "p"), parent, "inner"
        )
        seen = lookup_join(get_weights(level), probs, [*parent, "use"])
        candidates = union_sources(
            lookup_join(seen, get_totals(level), level), unseen
        ).fillna(0, "weight")
        smoothed_prob = (col("weight") + _PRIOR_ROWS * col("p")) / (
            col("total") + _PRIOR_ROWS
        )
        probs = materialize(
            candidates.groupBy(*level, "use").agg(F.max(smoothed_prob).alias("p"))
        )

    prediction_specs = {
        "predicted": (probs.frame, levels[-1], "p"),
        "of_type": (get_weights(levels[1]), levels[1], "weight"),
        "of_all": (get_weights(levels[0]), levels[0], "weight"),
    }
    for name, (scores, level, score_column) in prediction_specs.items():
        top_uses = get_top_use(scores, level, score_column).select(
            *level, col("use").alias(name)
        )
        amenities = lookup_join(amenities, top_uses, level)
    baseline = coalesce("of_type", "of_all").alias("baseline")
    return amenities.select("id", "split", "label", "predicted", baseline)


def predict_year(buildings: DataFrame) -> DataFrame:
    """Return each amenity's ``predicted`` completion year, with its type's mean as ``baseline``."""
    amenities = build_labelled_amenities(buildings, year("completed_on"))
    year_bounds = F.min("label").alias("first"), F.max("label").alias("last")
    training_rows = _aggregate_training_rows(
        amenities, FEATURES, avg("label").alias("label"), *year_bounds
    )
    weighted_mean = expr("sum(label * weight) / sum(weight) AS label")
    global_mean, min_year, max_year = training_rows.agg(
        weighted_mean, F.min("first"), F.max("last")
    ).first()
    if min_year == max_year:
        return _predict_constant(amenities, lit(min_year).cast("double"))

    estimator = LinearRegression(
        weightCol="weight", solver="l-bfgs", maxIter=_ITERATIONS, regParam=0.1
    )
    scored = estimator.fit(_with_features(training_rows)).transform(
        _with_features(amenities)
    )
    predicted = greatest(least("prediction", lit(max_year)), lit(min_year))
    return _with_baseline(
        scored,
        predicted,
        training_rows.groupBy("building_type").agg(weighted_mean),
        global_mean,
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and the baseline on the test split."""
    return predictions.filter("split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "avg(int(predicted = label)) AS accuracy",
        "avg(int(baseline = label)) AS baseline_accuracy",
    )


def compute_mean_absolute_error(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the baseline on the test split."""
    return predictions.filter("split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "avg(abs(predicted - label)) AS mean_error",
        "avg(abs(baseline - label)) AS baseline_mean_error",
    )


def _aggregate_training_rows(
    amenities: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    grouped = amenities.filter("split = 'train'").groupBy(*keys)
    return checkpoint(
        grouped.agg(count("*").alias("weight"), *aggregations).sortWithinPartitions(
            *keys
        )
    )


def _with_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(df)


def _with_baseline(
    scored: DataFrame, predicted: Column, label_by_type: DataFrame, fallback: object
) -> DataFrame:
    predictions = scored.select(
        "id", "split", "label", "building_type", predicted.alias("predicted")
    )
    baseline = label_by_type.selectExpr("building_type", "label AS baseline")
    joined = lookup_join(predictions, baseline, ["building_type"]).drop("building_type")
    return joined.fillna({"baseline": fallback})


def _predict_constant(amenities: DataFrame, value: Column) -> DataFrame:
    return amenities.drop(*FEATURES).withColumns(
        {"predicted": value, "baseline": value}
    )
