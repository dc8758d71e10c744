"""Fit any combination of classifiers and extract scores, predictions and parameters from the result."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.batches import create_literal_df
from foldwise.models import dummy, knn
from foldwise.models.blocks import PARTIAL_RESULT_SCHEMA
from foldwise.models.candidates import Candidate, get_distinct_models
from foldwise.models.registry import CLASSIFIERS
from foldwise.models.training import (
    FIT_KEYS,
    SPLIT_KEYS,
    Split,
    TrainingData,
    TrainingOptions,
    build_training_data,
)
from foldwise.operators import metrics, skew
from foldwise.operators.features import FeatureSet
from foldwise.schema import BASELINE
from foldwise.session import run_concurrently, pin, materialize_to_storage

log = logging.getLogger(__name__)

# For join size estimates, an array of this many predictions counts as one narrow row.
_PREDICTIONS_PER_ROW = 10


class FitError(RuntimeError):
    """A model could not be fitted on one of its training splits."""


def build_candidate_training_data(
    candidates: Sequence[Candidate],
    rows: DataFrame,
    splits: Sequence[Split],
    features: FeatureSet,
    options: TrainingOptions,
) -> TrainingData:
    """Call ``build_training_data`` with enough ids per point for the candidates' nearest-neighbour searches."""
    neighbor_counts = [
        knn.n_neighbors(dict(candidate.params))
        for candidate in candidates
        if candidate.model == "knn"
    ]
    return build_training_data(
        rows, splits, features, options, max(neighbor_counts, default=0)
    )


def build_tasks(data: TrainingData, candidates: Sequence[Candidate]) -> DataFrame:
    """Build one task per candidate and split, including the split's stats."""
    candidate_dicts = [
        {
            **vars(candidate),
            "params": [
                {"param": param, "choice": choice} for param, choice in candidate.params
            ],
        }
        for candidate in candidates
    ]
    schema = "array<struct<model: string, candidate_no: int, params: array<struct<param: string, choice: string>>>>"
    return data.stats.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(candidate_dicts)), schema))
    )


def is_fittable() -> Column:
    """Return a predicate for whether a task's training split has enough classes for its model."""
    models_needing_two_classes = [
        name for name, classifier in CLASSIFIERS.items() if classifier.seeks_boundary
    ]
    return (F.size("classes") > 1) | ~F.col("model").isin(models_needing_two_classes)


def require_fittable(tasks: DataFrame) -> None:
    """Raise ``FitError`` before training starts if any task cannot be fitted."""
    invalid_task = tasks.filter(~is_fittable()).first()
    if invalid_task:
        raise FitError(
            f"{invalid_task.model} cannot be fitted on {invalid_task.dataset}: a training split of fold {invalid_task.fold} has one class"
        )


@dataclass(frozen=True)
class Fitted:
    """The results of a set of fit tasks. Predictions and estimators are available only if fitted with ``keep``."""

    data: TrainingData
    tasks: DataFrame
    models: Sequence[str]
    pieces: DataFrame

    def confusion(self) -> DataFrame:
        """Return labelled test row counts (``n_rows``) per fit, label and prediction; a cell may appear once per block."""
        return self.pieces.select(*FIT_KEYS, F.inline("confusion"))

    def scores(self) -> DataFrame:
        """Compute the metrics of each fit on its test rows."""
        return metrics.scores(self.confusion().repartition(*FIT_KEYS), FIT_KEYS)

    def unconverged(self) -> DataFrame:
        """Return the fits that stopped at the iteration or landmark limit."""
        return self.pieces.filter(~F.col("converged")).select(*FIT_KEYS).distinct()

    def log_unconverged(self) -> "Fitted":
        """Log a warning if any fit stopped at a limit."""
        if any(CLASSIFIERS[model].seeks_boundary for model in self.models) and (
            count := self.unconverged().count()
        ):
            log.warning(
                "%d fits have not converged within %s", count, self.data.options.limits
            )
        return self

    def predictions(self) -> DataFrame:
        """Return ``row_id``, ``label`` and ``prediction`` for each fit and test row.

        Models predict once per pattern; this joins those predictions back to the rows.
        """
        model_predictions = join_predictions(self.data.test_rows(), self.pieces)
        if BASELINE not in self.models:
            return model_predictions
        baseline_predictions = dummy.predict_random(self.data).withColumns(
            {"model": F.lit(BASELINE), "candidate_no": F.lit(1)}
        )
        return model_predictions.unionByName(baseline_predictions)

    def linear_models(self) -> DataFrame:
        """Return the parameters, ``objectives`` and split stats of each logistic regression or SVM fit."""
        fields = ("coefs", "intercepts", "objectives", "gamma", "landmarks")
        return (
            self.pieces.filter(F.col("coefs").isNotNull())
            .select(*FIT_KEYS, *fields)
            .join(self.data.stats, SPLIT_KEYS)
        )

    def tree_nodes(self) -> DataFrame:
        """Return ``path``, ``answer_no``, ``threshold``, ``n_rows`` and class ``weights`` per tree fit and node."""
        return self.pieces.select(*FIT_KEYS, F.inline("nodes"))


def join_predictions(rows: DataFrame, partial_results: DataFrame) -> DataFrame:
    """Join each row to the ``prediction`` for its pattern from every fit of its split.

    If ``rows`` has a ``model`` column, only that model's fits are joined.

    When there are too many predictions to broadcast individually, they are collected into one array per split
    and pattern. The number of arrays does not grow with the number of models, so the join can usually still
    avoid shuffling ``rows``.
    """
    join_keys = [*SPLIT_KEYS, "pattern"]
    output_columns = [*FIT_KEYS, "row_id", "label", "prediction"]
    predictions = partial_results.select(
        *FIT_KEYS,
        F.inline(F.arrays_zip("patterns", "predictions")).alias(
            "pattern", "prediction"
        ),
    )
    n_predictions = partial_results.agg(F.sum(F.array_size("patterns"))).first()[0] or 0
    model_key = ["model"] if "model" in rows.columns else []
    if n_predictions <= skew.BROADCAST_ROWS:
        return skew.size_aware_lookup_join(
            rows, predictions, [*join_keys, *model_key], n_predictions
        ).select(*output_columns)

    prediction_struct = F.struct(
        F.struct("model", "candidate_no").alias("fit"), "prediction"
    )
    prediction_arrays = predictions.groupBy(*join_keys).agg(
        F.sort_array(F.collect_list(prediction_struct)).alias("said")
    )
    prediction_arrays = materialize_to_storage(
        prediction_arrays.select(
            *join_keys,
            "said.fit",
            "said.prediction",
            F.xxhash64("said.fit").alias("lineup"),
        )
    )
    fit_positions = (
        prediction_arrays.select("lineup", "fit")
        .distinct()
        .select("lineup", F.posexplode("fit").alias("place", "fit"))
    )
    size_estimate = max(
        prediction_arrays.count(), n_predictions // _PREDICTIONS_PER_ROW
    )
    return (
        skew.size_aware_lookup_join(
            rows, prediction_arrays.drop("fit"), join_keys, size_estimate
        )
        .join(
            F.broadcast(fit_positions.select("lineup", "place", "fit.*")),
            ["lineup", *model_key],
        )
        .withColumn("prediction", F.get("prediction", "place"))
        .select(*output_columns)
    )


def union_partial_results(
    partial_results: Sequence[DataFrame], spark: SparkSession
) -> DataFrame:
    """Union the partial results of several models, filling missing columns with nulls."""
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        partial_results,
        create_literal_df(spark, [], PARTIAL_RESULT_SCHEMA),
    )


def fit(
    data: TrainingData, tasks: DataFrame, models: Sequence[str], keep: bool
) -> Fitted:
    """Train and evaluate the tasks of ``models`` concurrently. Only scores are returned unless ``keep`` is set."""
    spark = tasks.sparkSession

    def fit_model(model: str) -> DataFrame:
        return pin(
            CLASSIFIERS[model].fit(
                data,
                tasks.filter(F.col("model") == model).withColumn("keep", F.lit(keep)),
            )
        )

    partial_results = run_concurrently(
        spark, [partial(fit_model, model) for model in models]
    )
    return Fitted(data, tasks, models, union_partial_results(partial_results, spark))


def fit_on_full_data(
    rows: DataFrame,
    candidates: Sequence[Candidate],
    features: FeatureSet,
    options: TrainingOptions = TrainingOptions(),
    wanted: DataFrame | None = None,
) -> Fitted:
    """Fit candidates on all labelled rows of each dataset and predict its unlabelled rows.

    A model is skipped for any dataset that has too few classes for it. If ``wanted`` is given, only
    tasks that match one of its rows are fitted.
    """
    is_labelled = F.col("label").isNotNull()
    data = build_candidate_training_data(
        candidates, rows, [Split(0, 0, is_labelled, ~is_labelled)], features, options
    )
    tasks = build_tasks(data, candidates).filter(is_fittable())
    if wanted is not None:
        tasks = pin(tasks.join(wanted, wanted.columns, "left_semi"))
    return fit(
        data, tasks, get_distinct_models(candidates), keep=True
    ).log_unconverged()
