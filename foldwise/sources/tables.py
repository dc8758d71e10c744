"""Read input tables, and save or load the labelled dataset as Parquet, CSV or JSON."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numbers import nan_to_null
from foldwise.schema import REQUIRED_COLUMNS, SCREENING_TYPES, to_ddl
from foldwise.session import apply_defaults

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Standard CSV: quotes are escaped by doubling, and whitespace and line breaks within a field are preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    # Fold and prediction tables are mostly shuffled IDs, which the default codec compresses poorly.
    "parquet": {"compression": "zstd"},
    "text": {},
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
}
READ_OPTIONS = {
    "parquet": {},
    "text": {},
    # An unquoted empty field is null regardless of nullValue; setting it keeps a quoted one as an empty string.
    "csv": {
        **_CSV_OPTIONS,
        "nullValue": "\0",
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}
DATASET_FORMATS = ("parquet", "csv", "json")


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns; ``missing`` lists all of them."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"Missing required columns: {', '.join(missing)}")
        self.missing = list(missing)


def require_columns(columns: Iterable[str], required: Sequence[str]) -> None:
    """Raise a single error listing every missing required column. Extra columns are allowed."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(missing)


def require_row_ids(forms: DataFrame) -> None:
    """Validate that ``row_id`` is unique and non-null, since folds and predictions are keyed by it."""
    violation = (
        forms.groupBy("row_id")
        .count()
        .filter(F.col("row_id").isNull() | (F.col("count") > 1))
        .first()
    )
    if violation:
        raise ValueError(
            f"row_id must be unique and never null, but {violation['count']} rows have {violation.row_id}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    apply_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the screening forms from ``data_dir`` and validate that the required columns are present."""
    forms = read_table(spark, data_dir, "screenings")
    require_columns(forms.columns, ("row_id", *REQUIRED_COLUMNS))
    return forms


def save_dataset(
    forms: DataFrame, path: str, file_format: str, compression: str | None = None
) -> None:
    """Write forms to a new directory so that they round-trip through ``load_dataset``.

    ``compression`` is a Spark codec name; it is detected from the file extension on load.
    """
    options = WRITE_OPTIONS[file_format] | (
        {"compression": compression} if compression else {}
    )
    forms.write.format(file_format).options(**options).save(path)


def load_dataset(
    spark: SparkSession,
    path: str,
    file_format: str,
    column_types: dict[str, str] = SCREENING_TYPES,
    required: Sequence[str] = ("row_id", *REQUIRED_COLUMNS),
    multi_line: bool = False,
) -> DataFrame:
    """Load a labelled dataset with the declared column types, consistently across file formats.

    Not every writer distinguishes empty strings and NaN from null, so both are normalized to null
    for all formats. Missing optional columns are filled with null. A missing path or missing
    required columns raise an error. Line breaks in CSV fields require ``multi_line``, which makes
    files unsplittable (one task per file); without it they also raise an error.
    """
    if file_format not in DATASET_FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; expected one of {', '.join(DATASET_FORMATS)}"
        )
    apply_defaults(spark)
    source_columns = _read_column_names(spark, path, file_format, required)
    require_columns(source_columns, required)
    read_schema = (
        {name: column_types.get(name, "string") for name in source_columns}
        if file_format == "csv"
        else column_types
    )
    options = READ_OPTIONS[file_format] | (
        {"multiLine": multi_line, "columnPruning": False}
        if file_format == "csv"
        else {}
    )
    raw_df = (
        spark.read.format(file_format)
        .options(**options)
        .schema(to_ddl(read_schema))
        .load(path)
    )

    def normalize_column(name: str, data_type: str) -> Column:
        if name not in read_schema:
            return F.lit(None).cast(data_type)
        if data_type == "string":
            return F.nullif(F.col(name), F.lit(""))
        return nan_to_null(name) if data_type == "double" else F.col(name)

    return raw_df.select(
        *[
            normalize_column(name, data_type).alias(name)
            for name, data_type in column_types.items()
        ]
    )


def _read_column_names(
    spark: SparkSession, path: str, file_format: str, required: Sequence[str]
) -> list[str]:
    if file_format != "json":
        return (
            spark.read.format(file_format)
            .options(**READ_OPTIONS[file_format])
            .load(path)
            .columns
        )
    # JSON has no header. The first record usually contains every column, but some writers omit
    # null fields, so fall back to scanning all records.
    keys_df = spark.read.text(path).select(F.json_object_keys("value").alias("names"))
    first_row = keys_df.first()
    if first_row is None or set(required) <= set(first_row.names or ()):
        return list(required)
    found_columns_df = (
        keys_df.select(F.explode("names").alias("name"))
        .filter(F.col("name").isin(*required))
        .distinct()
    )
    return [row.name for row in found_columns_df.collect()]
