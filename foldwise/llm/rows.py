"""Helpers for keying and looking up documents, regardless of their id values or other columns."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.skew import BROADCAST_ROWS


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name with a random suffix to avoid collisions with input columns."""
    return f"_{prefix}_{uuid.uuid4().int % 10**12}"


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a non-null composite key from a document's ``id`` and text hash. Only duplicate rows share a key."""
    return F.struct(
        docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_hash")
    )


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the ``key`` and ``text`` of each row."""
    return docs.select(
        row_key(docs, id_col, text_col).alias("key"),
        docs[text_col].cast("string").alias("text"),
    )


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type formatted for use in a schema string."""
    return df.schema[column].dataType.simpleString()


def exclude_keys(
    docs: DataFrame, keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Anti-join ``docs`` with ``keys`` on the row key, broadcasting small key sets to avoid shuffling the texts."""
    excluded_keys = keys.select(F.col("key").alias(temp_column_name("key")))
    right_df = (
        F.broadcast(excluded_keys)
        if excluded_keys.count() <= BROADCAST_ROWS
        else excluded_keys
    )
    return docs.join(
        right_df,
        row_key(docs, id_col, text_col) == F.col(excluded_keys.columns[0]),
        "left_anti",
    )


def uniform(*columns: Column) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)
