"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random

from foldwise.functions.batches import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key",
    "node",
    "size",
    "group",
    "bucket",
    "score",
    "first",
    "label",
    "weight",
    "draw",
    "n",
    "id",
    "range",
    "host",
    "rule",
    "digest",
    "prefix",
    "shard",
    "slot",
    "copies",
    "target",
    "n_lines",
    "low",
    "a.b",
)


def table(spark, rows, schema):
    """Create a DataFrame from tuples, coalesced to three partitions. Missing trailing values are null."""
    columns = [field.split()[0] for field in schema.split(", ")]
    return create_literal_df(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).coalesce(3)


def documents(spark, rows):
    return table(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *[
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def generate_text(
    seed,
    n_words,
    syllables=("ka", "lo", "mi", "ru", "te", "so", "na", "vi", "pu", "de", "zo", "ga"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with up to ``n_edits`` randomly chosen words replaced by new tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def collect_sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def uses_python_workers(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        marker in plan for marker in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
