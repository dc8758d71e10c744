"""Adapter for comparing any MLlib classifier with the built-in ones."""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foldwise.functions.batches import create_literal_df
from foldwise.models.blocks import FIT_KEY_SCHEMA
from foldwise.models.registry import Classifier
from foldwise.models.training import FIT_KEYS, SPLIT_KEYS, TrainingData
from foldwise.operators.features import standardize_features

MAX_FITS = 10_000


def from_mllib(
    estimator_factory: Callable[[dict[str, str]], Estimator], params: Collection[str]
) -> Classifier:
    """Create a classifier for the registry from a factory that builds an estimator for a setting of ``params``.

    The estimator receives standardised ``features``, a zero-based ``label`` and a ``weight`` column. It
    must use the weights, because each point represents many rows; they also balance the classes. Each fit
    runs its own series of Spark jobs, so this is best suited to small parameter grids.
    """

    def fit(data: TrainingData, tasks: DataFrame) -> DataFrame:
        task_rows = tasks.limit(MAX_FITS + 1).collect()
        if len(task_rows) > MAX_FITS:
            raise ValueError(
                f"An MLlib estimator is fitted once per task, which is limited to {MAX_FITS} tasks."
            )
        results = [
            _fit_partial_results(estimator_factory(dict(task.params)), data, task)
            for task in task_rows
        ]
        return (
            reduce(DataFrame.unionByName, results)
            if results
            else create_literal_df(tasks.sparkSession, [], FIT_KEY_SCHEMA)
        )

    return Classifier(fit, params)


def _fit_partial_results(
    estimator: Estimator, data: TrainingData, task: Row
) -> DataFrame:
    classes = F.lit(task.classes)
    points_df = (
        reduce(
            DataFrame.where,
            [F.col(key) == task[key] for key in SPLIT_KEYS],
            data.points,
        )
        .withColumns({"means": F.lit(task.means), "scales": F.lit(task.scales)})
        .withColumn(
            "features", array_to_vector(standardize_features(data.features.size))
        )
    )
    class_index = F.array_position(classes, F.col("label")).cast("int") - 1
    weight = F.col("n_train") * F.get(F.lit(task.class_weights), class_index)
    train_df = points_df.filter(F.col("n_train") > 0).select(
        "features", class_index.alias("label"), weight.alias("weight")
    )
    predictions_df = estimator.fit(train_df).transform(
        points_df.filter(F.col("n_test") > 0)
    )

    confusion_cell = F.when(
        F.col("label").isNotNull(),
        F.struct("label", "prediction", F.col("n_test").alias("n_rows")),
    )
    pattern_predictions = F.collect_set(
        F.when(F.lit(task.keep), F.struct("pattern", "prediction"))
    )
    return (
        predictions_df.withColumn(
            "prediction", F.get(classes, F.col("prediction").cast("int"))
        )
        .groupBy(F.pmod(F.xxhash64("pattern"), task.n_blocks))
        .agg(
            F.collect_list(confusion_cell).alias("confusion"),
            pattern_predictions.alias("answers"),
        )
        .select(
            *[F.lit(task[key]).alias(key) for key in FIT_KEYS],
            "confusion",
            F.col("answers.pattern").alias("patterns"),
            F.col("answers.prediction").alias("predictions"),
        )
    )
