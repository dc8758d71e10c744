"""Random baseline classifier: each row's class is sampled from the class distribution of its training split."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.models.training import FIT_KEYS, SPLIT_KEYS, TrainingData
from foldwise.operators.skew import size_aware_lookup_join


def predict_random(data: TrainingData) -> DataFrame:
    """Sample a ``prediction`` for each split's test rows, using a seeded hash of ``row_id`` as the only randomness."""
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*SPLIT_KEYS).orderBy("prediction")
    )
    classes = F.inline(F.arrays_zip("classes", "class_sizes")).alias(
        "prediction", "size"
    )
    class_ranges = data.stats.select(
        *SPLIT_KEYS, "n_examples", "seed", classes
    ).withColumn("end", cumulative_size)
    sample_index = F.pmod(
        F.xxhash64(F.lit("baseline"), F.coalesce("baseline_seed", "seed"), "row_id"),
        "n_examples",
    )
    in_range = (F.col("end") - F.col("size") <= sample_index) & (
        sample_index < F.col("end")
    )
    predictions = size_aware_lookup_join(
        data.test_rows(), class_ranges, SPLIT_KEYS, data.n_split_classes
    ).filter(in_range)
    return predictions.select(*SPLIT_KEYS, "row_id", "label", "prediction")


def fit(data: TrainingData, tasks: DataFrame) -> DataFrame:
    """Return the confusion counts of the random predictions for every task."""
    counts = (
        predict_random(data)
        .filter(F.col("label").isNotNull())
        .groupBy(*SPLIT_KEYS, "label", "prediction")
        .agg(F.count("*").alias("n_rows"))
    )
    confusion = counts.groupBy(*SPLIT_KEYS).agg(
        F.collect_list(F.struct("label", "prediction", "n_rows")).alias("confusion")
    )
    return tasks.select(*FIT_KEYS).join(confusion, SPLIT_KEYS, "left")
