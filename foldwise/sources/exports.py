"""Validate and parse raw export files, delivered as numbered lines of unquoted CSV text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.skew import lookup_join
from foldwise.schema import ANSWERS, REQUIRED_COLUMNS, TARGETS

LINE_KEY = ("file_id", "line_no")

# Spaces, carriage returns and byte-order marks are trimmed from both ends of a field.
_PADDING_CHARS = " \r\ufeff"
# Matches the required fields in canonical order, each empty or a plain number that fits its column's type.
_NUMERIC_FIELDS_REGEX = (
    r"\A(?:-?[0-9]{1,18}(?:\.[0-9]+)?)?(?:,(?:-?[0-9]{1,9}(?:\.[0-9]+)?)?)*\z"
)


def _strip_padding(text: Column) -> Column:
    return F.btrim(text, F.lit(_PADDING_CHARS))


def _fields(line: Column | str) -> Column:
    return F.transform(F.split(line, ","), _strip_padding)


def _required_columns_array() -> Column:
    return F.lit(list(REQUIRED_COLUMNS))


def line_id() -> Column:
    """Return a deterministic line ID derived from ``file_id`` and ``line_no``.

    The two are bit-packed when they fit in 31 and 32 bits respectively. Otherwise the ID is a negative hash of them.
    """
    file_id, line_no = map(F.col, LINE_KEY)
    is_packable = file_id.between(0, 2**31 - 1) & line_no.between(0, 2**32 - 1)
    return F.when(
        is_packable, F.shiftleft(file_id.cast("bigint"), 32) + line_no
    ).otherwise(F.xxhash64(*LINE_KEY).bitwiseOR(-(2**63)))


def check_headers(lines: DataFrame) -> DataFrame:
    """Validate each file's header, reporting missing columns, extra columns and the data line count."""
    header = F.when(F.col("line_no") == 1, F.col("line_text"))
    files_df = (
        lines.select(*LINE_KEY, header.alias("header"))
        .distinct()
        .groupBy("file_id")
        .agg(
            F.max("header").alias("header"),
            F.count_if(F.col("line_no") > 1).alias("n_lines"),
        )
    )
    column_names = F.array_remove(_fields(F.coalesce("header", F.lit(""))), "")
    missing_columns = F.array_except(_required_columns_array(), column_names)
    return files_df.select(
        "file_id",
        (F.size(missing_columns) == 0).alias("is_valid"),
        missing_columns.alias("missing_columns"),
        F.array_except(column_names, _required_columns_array()).alias("extra_columns"),
        "n_lines",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse data lines, returning the raw text, a ``status``, and typed values if it is 'ok'.

    The other statuses are 'missing_columns', 'wrong_width' and 'bad_number', in order of
    precedence. Blank lines are dropped.
    """
    headers_df = (
        lines.filter((F.col("line_no") == 1) & F.col("line_text").isNotNull())
        .select("file_id", "line_text")
        .distinct()
        .select("file_id", _fields("line_text").alias("names"))
        .select(
            "file_id",
            F.size("names").alias("width"),
            F.transform(
                _required_columns_array(),
                lambda name: F.array_position("names", name).cast("int"),
            ).alias("positions"),
        )
        .filter(~F.array_contains("positions", 0))
    )
    has_content = _strip_padding(F.col("line_text")) != ""
    data_lines_df = (
        lines.filter((F.col("line_no") > 1) & has_content)
        .select(*LINE_KEY, "line_text")
        .distinct()
    )

    status = (
        F.when(F.col("width").isNull(), "missing_columns")
        .when(F.size("fields") != F.col("width"), "wrong_width")
        .when(~F.array_join("cells", ",").rlike(_NUMERIC_FIELDS_REGEX), "bad_number")
        .otherwise("ok")
    )
    cells = F.transform(
        "positions", lambda position: _strip_padding(F.get("fields", position - 1))
    )
    numbers = F.when(
        F.col("status") == "ok",
        F.transform("cells", lambda cell: F.when(cell != "", cell)),
    )

    def parse_integer(name: str, data_type: str) -> Column:
        return (
            F.substring_index(F.get("numbers", REQUIRED_COLUMNS.index(name)), ".", 1)
            .cast(data_type)
            .alias(name)
        )

    return (
        lookup_join(data_lines_df, headers_df, ["file_id"], "left")
        .withColumn("fields", F.split("line_text", ","))
        .withColumn("cells", cells)
        .withColumn("status", status)
        .withColumn("numbers", numbers)
        .select(
            *LINE_KEY,
            "line_text",
            "status",
            parse_integer("respondent_id", "bigint"),
            F.slice("numbers", 2, len(ANSWERS)).cast("array<double>").alias("answers"),
            *[parse_integer(name, "int") for name in TARGETS],
        )
    )
