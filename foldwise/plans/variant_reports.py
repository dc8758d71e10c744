"""Jobs that analyse the ablation comparison files submitted by teams."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.operators import variants
from foldwise.session import pin
from foldwise.sources.outputs import Output
from foldwise.sources.tables import read_table

_REPORT_KEYS = ["report_id"]


def _load_variant_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return variants.recognised(read_table(spark, data_dir, "variant_scores"))


def ablation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each file's best model per target and variant, and write the pivot tables.

    The input rows are first written as CSV, the exchange format for comparisons, and the report
    is built from that copy.
    """
    out = Output(spark, out_dir, "ablation-report")
    stored_scores = out.store(
        "comparison_lines", read_table(spark, data_dir, "variant_scores"), "csv"
    )
    valid_scores = variants.recognised(stored_scores)
    best_scores = pin(variants.best_per_variant(valid_scores, _REPORT_KEYS))
    out.report(
        {
            "best_f1": lambda: variants.best_scores_side_by_side(
                best_scores, _REPORT_KEYS
            ),
            "variant_grid": lambda: variants.scores_side_by_side(
                valid_scores, _REPORT_KEYS
            ),
        }
    )
    return best_scores


def best_f1_by_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best F1 across models for each target, with one column per variant."""
    return variants.best_scores_side_by_side(
        variants.best_per_variant(_load_variant_scores(spark, data_dir), _REPORT_KEYS),
        _REPORT_KEYS,
    )


def variant_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each model's F1 into one column for each of the four variants."""
    return variants.scores_side_by_side(
        _load_variant_scores(spark, data_dir), _REPORT_KEYS
    )


def variant_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's F1 gain from interaction features or merged classes across all files."""
    return variants.gains_over_base(_load_variant_scores(spark, data_dir), _REPORT_KEYS)
