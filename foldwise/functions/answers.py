"""Column expressions for a form's binary answers and targets.

A complete form's answers are packed into one integer bitmask, its *pattern*, so that only eight
bytes per form are shuffled and identical forms can be aggregated into counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.schema import ANSWERS, TARGETS

MAX_PACKED_ANSWERS = 63


def is_complete(answer_cols: Sequence[str] = ANSWERS) -> Column:
    """Return whether every answer is 0 or 1. The result is never null."""
    return F.expr(
        " AND ".join(
            f"(`{name}` IS NOT NULL AND `{name}` IN (0D, 1D))" for name in answer_cols
        )
    )


def missing_cells(answer_cols: Sequence[str] = ANSWERS) -> Column:
    """Count the answers in a row that are null or NaN."""
    return F.expr(
        " + ".join(f"int(`{name}` IS NULL OR isnan(`{name}`))" for name in answer_cols)
    )


def is_unlabelled(target_cols: Sequence[str] = TARGETS) -> Column:
    """Return whether at least one target is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in target_cols))


def pattern(answer_cols: Sequence[str] = ANSWERS, value: int = 1) -> Column:
    """Build a bitmask of the answers that equal ``value``, with the first answer as the least significant bit."""
    if len(answer_cols) > MAX_PACKED_ANSWERS:
        raise ValueError(
            f"At most {MAX_PACKED_ANSWERS} answers fit a pattern; pass wider rows as vectors."
        )
    return F.expr(
        " + ".join(
            f"if(`{name}` = {value}, {1 << bit}L, 0L)"
            for bit, name in enumerate(answer_cols)
        )
    )


def unpack_features(terms: Sequence[Sequence[int]]) -> Column:
    """Unpack the ``pattern`` column into one feature per term, equal to 1 if all the term's bits are set."""
    masks = [sum(1 << bit for bit in term) for term in terms]
    return F.expr(
        f"array({', '.join(f'tinyint((pattern & {mask}L) = {mask}L)' for mask in masks)})"
    )


def get_target_label(
    target_name_col: str = "target", target_cols: Sequence[str] = TARGETS
) -> Column:
    """Return the value of the target column named in ``target_name_col``, or null for an unknown name."""
    return F.coalesce(
        *[F.when(F.col(target_name_col) == name, F.col(name)) for name in target_cols]
    )
