"""Load model comparisons from the predictions logged by studies."""

from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from foldwise.operators.comparison import Comparison
from foldwise.operators.metrics import deduplicate_predictions
from foldwise.operators.skew import repartition_with_salt, estimate_partition_count
from foldwise.schema import STUDY_TARGET
from foldwise.sources.tables import read_table


def load_logged_comparison(
    spark: SparkSession,
    data_dir: str,
    shared: Collection[str] = (),
    models: Collection[str] = (),
    tuning: bool = False,
) -> Comparison:
    """Load a comparison per study and target, filtered to ``models`` if given, with search scores if ``tuning``."""
    predictions = read_table(spark, data_dir, "heldout_predictions")
    filtered = (
        predictions.filter(F.col("model").isin(*models)) if models else predictions
    )
    n_rows = filtered.count()
    # A single shuffle is reused to deduplicate predictions, count them and collect them per row.
    salted = repartition_with_salt(filtered, STUDY_TARGET, "row_id", "slice", n_rows)
    return Comparison(
        deduplicate_predictions(salted, [*STUDY_TARGET, "slice"]),
        STUDY_TARGET,
        read_table(spark, data_dir, "model_specs"),
        read_table(spark, data_dir, "search_scores") if tuning else None,
        shared,
        sliced_by=["slice"],
        n_tasks=estimate_partition_count(spark, n_rows),
    )
