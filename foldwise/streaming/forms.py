"""Tables updated incrementally from a stream of forms.

Each function processes all available input and returns the persisted result. Call it again with the
same output directory to resume. No watermarks are used, because late forms must still be counted;
state is limited to one row per class or per day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.answers import (
    is_complete,
    is_unlabelled,
    missing_cells,
    pattern,
)
from foldwise.operators import saved_models
from foldwise.operators.features import unpivot_targets
from foldwise.operators.folds import outer_fold_count
from foldwise.operators.profile import with_percentages
from foldwise.schema import STUDY_TARGET
from foldwise.session import pin
from foldwise.sources.outputs import Output
from foldwise.streaming.arrivals import keep_current, on_each_batch


def track_class_supports(forms: DataFrame, output: Output) -> DataFrame:
    """Track example counts per target and class, with their percentages and the feasible outer fold count."""
    keys = ["target", "label"]
    supports_df = (
        unpivot_targets(forms.filter(is_complete()), [])
        .groupBy(*keys)
        .agg(F.count("*").alias("support"))
    )
    distribution_df = with_percentages(
        keep_current(supports_df, keys, "class_supports", output), ["target"]
    )
    return distribution_df.withColumn(
        "k_outer", outer_fold_count(F.min("support").over(Window.partitionBy("target")))
    )


def track_daily_quality(forms: DataFrame, output: Output) -> DataFrame:
    """Track missing answers and labels per test day, falling back to ``received_at`` if ``tested_at`` is null."""
    daily_metrics_df = forms.groupBy(
        F.coalesce("tested_at", "received_at").cast("date").alias("test_day")
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum(missing_cells()).alias("missing_cells"),
        F.count_if(~is_complete()).alias("incomplete_rows"),
        F.count_if(is_unlabelled()).alias("unlabelled_rows"),
    )
    return keep_current(daily_metrics_df, ["test_day"], "daily_quality", output)


def predict_stages(
    forms: DataFrame, saved_models_df: DataFrame, output: Output
) -> DataFrame:
    """Append a prediction per form and saved logistic model of its study; null if the form is incomplete.

    The join runs inside each micro-batch, where adaptive query execution can handle a skewed study.
    """
    entries_df = saved_models.usable_entries(
        saved_models_df.filter(F.col("model") == "logistic"), STUDY_TARGET
    )
    scorers_df = pin(saved_models.scorers(saved_models.first_fold(entries_df)))
    table = output.table("predictions")

    def append_predictions(batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = saved_models.predict(batch_df, scorers_df, ["study_id"])
        table.append_once(
            predictions_df.select("row_id", "target", "study_id", "prediction"),
            f"batch{batch_id}",
        )

    on_each_batch(
        forms.select(
            "row_id", "study_id", F.when(is_complete(), pattern()).alias("pattern")
        ),
        "append",
        append_predictions,
        output,
    )
    return table.read("row_id bigint, target string, study_id bigint, prediction int")
