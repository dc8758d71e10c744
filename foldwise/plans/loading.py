"""Jobs that ingest forms into the labelled table."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.schema import ANSWERS, TARGETS
from foldwise.session import run_concurrently, new_scratch_path, pin
from foldwise.sources.exports import LINE_KEY, check_headers, line_id, parse_lines
from foldwise.sources.outputs import Output
from foldwise.sources.tables import (
    DATASET_FORMATS,
    load_dataset,
    read_screenings,
    read_table,
    save_dataset,
)


def validate_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all required columns missing from each export file, so the sender can fix them in one pass."""
    return check_headers(read_table(spark, data_dir, "export_lines"))


def ingest_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load export files into a typed table, and return every data line with its status.

    Valid lines go to ``accepted_forms`` with a ``row_id`` that is stable across loads, invalid lines to
    ``refused_lines`` with their text and rejection reason, and files with an incomplete header to
    ``refused_files``. The load is idempotent: reloading a file adds no rows.
    """
    lines = read_table(spark, data_dir, "export_lines")
    parsed = pin(parse_lines(lines))
    is_valid = F.col("status") == "ok"
    answer_cols = [F.col("answers")[i].alias(name) for i, name in enumerate(ANSWERS)]
    accepted = parsed.filter(is_valid).select(
        line_id().alias("row_id"), *LINE_KEY, "respondent_id", *answer_cols, *TARGETS
    )
    rejected_lines = parsed.filter(~is_valid).select(
        *LINE_KEY, "line_text", F.col("status").alias("reason")
    )
    rejected_files = (
        check_headers(lines)
        .filter(~F.col("is_valid"))
        .select("file_id", "missing_columns")
    )
    output = Output(spark, out_dir, "exports")
    writers = [
        lambda: output.table("accepted_forms").append_new(accepted, LINE_KEY),
        lambda: output.table("refused_lines").append_new(rejected_lines, LINE_KEY),
        lambda: output.table("refused_files").append_new(rejected_files, ["file_id"]),
    ]
    run_concurrently(spark, writers)
    return parsed.drop("line_text")


def scan_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the forms through Parquet, CSV and JSON to show that every format preserves the values."""
    forms = read_screenings(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "formats")

    def round_trip(file_format: str) -> DataFrame:
        # JSON repeats every column name on every line, so an uncompressed copy is many times the size of the table.
        save_dataset(forms, f"{scratch_dir}/{file_format}", file_format, "snappy")
        return load_dataset(
            spark, f"{scratch_dir}/{file_format}", file_format, multi_line=True
        ).select(
            F.lit(file_format).alias("file_format"),
            "row_id",
            "respondent_id",
            F.array(*ANSWERS).alias("answers"),
            *TARGETS,
            "remark",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, [partial(round_trip, name) for name in DATASET_FORMATS]
        ),
    )
