"""Model catalog: report order, display names and hyperparameter grids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.batches import create_literal_df
from foldwise.schema import MODELS

_SETTINGS_TYPE = "array<array<struct<param: string, choice: string>>>"

_SPEC_SCHEMA = """
    model string, model_order int, display_name string, implemented boolean, note string,
    grid array<struct<param: string, choices: array<string>>>
"""

# Maps each model, in report order, to its display name and hyperparameter grid.
STANDARD_MODELS = {
    "dummy": ("Chance baseline", {}),
    "logistic": ("Logistic regression", {"C": ["0.01", "0.1", "1", "10"]}),
    "svm_linear": ("Linear SVM", {"C": ["0.01", "0.1", "1", "10"]}),
    "svm_rbf": (
        "Radial SVM",
        {"C": ["0.1", "1", "10"], "gamma": ["scale", "0.01", "0.1", "1"]},
    ),
    "tree": (
        "Decision tree",
        {
            "max_depth": ["2", "3", "4", "5", "None"],
            "min_samples_leaf": ["1", "3", "5", "10"],
        },
    ),
    "knn": (
        "Nearest neighbours",
        {
            "n_neighbors": ["3", "5", "7", "9", "11"],
            "weights": ["uniform", "distance"],
            "metric": ["euclidean", "manhattan"],
        },
    ),
}


def build_standard_specs(
    spark: SparkSession, models: Sequence[str] = MODELS
) -> DataFrame:
    """Build a DataFrame of specifications for ``models`` with their standard hyperparameter grids."""

    def build_spec(model: str) -> dict:
        display_name, grid = STANDARD_MODELS[model]
        axes = [{"param": param, "choices": choices} for param, choices in grid.items()]
        return {
            "model": model,
            "model_order": MODELS.index(model) + 1,
            "display_name": display_name,
            "implemented": True,
            "grid": axes,
        }

    return create_literal_df(spark, map(build_spec, models), _SPEC_SCHEMA)


def with_model_rank(df: DataFrame, specs: DataFrame) -> DataFrame:
    """Add ``model_rank``, a sort key that orders by ``model_order`` and puts unlisted models last, by name."""
    rank = F.struct(
        F.col("model_order").isNull().alias("unlisted"), "model_order", "model"
    )
    return df.join(specs.select("model", "model_order"), "model", "left").select(
        *df.columns, rank.alias("model_rank")
    )


def with_model_name(df: DataFrame, specs: DataFrame) -> DataFrame:
    """Add ``model_name``: the display name, falling back to ``model`` for unlisted models."""
    joined = df.join(specs.select("model", "display_name"), "model", "left")
    return joined.select(
        *df.columns, F.coalesce("display_name", "model").alias("model_name")
    )


def list_report_models(
    scores: DataFrame, keys: Sequence[str], specs: DataFrame
) -> DataFrame:
    """Return the models to report per comparison: those that ``ran``, plus those not marked ``implemented``."""
    disabled_models = (
        specs.filter(~F.col("implemented")).agg(F.collect_list("model")).scalar()
    )
    return (
        scores.groupBy(*keys)
        .agg(F.collect_set("model").alias("models"))
        .withColumn("listed", F.array_union("models", disabled_models))
        .withColumn("model", F.explode("listed"))
        .select(*keys, "model", F.array_contains("models", F.col("model")).alias("ran"))
    )


def expand_grids(specs: DataFrame) -> DataFrame:
    """Expand each implemented model's grid into candidates with ``candidate_no``, ``params`` and ``params_text``.

    Parameters are sorted by name and the last varies fastest. A model without a grid gets a single
    'default' candidate.
    """

    def compare_by_name(left: Column, right: Column) -> Column:
        return (left["param"] > right["param"]).cast("int") - (
            left["param"] < right["param"]
        ).cast("int")

    def cross_with_axis(candidates: Column, axis: Column) -> Column:
        def expand_candidate(candidate: Column) -> Column:
            return F.transform(
                F.filter(axis["choices"], F.isnotnull),
                lambda choice: F.concat(
                    candidate,
                    F.array(
                        F.struct(axis["param"].alias("param"), choice.alias("choice"))
                    ),
                ),
            )

        return F.flatten(F.transform(candidates, expand_candidate))

    axes = F.array_sort(
        F.filter(F.coalesce("grid", F.array()), lambda axis: axis["param"].isNotNull()),
        compare_by_name,
    )
    candidates = F.aggregate(
        axes, F.array(F.array()).cast(_SETTINGS_TYPE), cross_with_axis
    )
    params_text = F.array_join(
        F.transform(
            "params", lambda pair: F.concat_ws("=", pair["param"], pair["choice"])
        ),
        ", ",
    )
    return (
        specs.filter("implemented")
        .select("model", F.posexplode(candidates).alias("position", "params"))
        .select(
            "model",
            (F.col("position") + 1).alias("candidate_no"),
            "params",
            F.when(F.size("params") > 0, params_text)
            .otherwise("default")
            .alias("params_text"),
        )
    )
