"""URL allowlists and blocklists of hosts and paths, matched by hash prefix using only Spark built-in functions.

Each URL is expanded into the lookup expressions (a host suffix followed by a path prefix) that a rule
could match. Expressions are equi-joined with the rules on the first four bytes of their SHA-256, matches
are verified against the full digest, and the verified rule with the highest precedence is applied.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.rows import temp_column_name
from foldwise.operators.skew import lookup_join, size_aware_lookup_join

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_REGEX = "://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of literal ``(verdict, host, path)`` rules."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(0, 1, 1, 1).select(
        F.inline(rows.cast("array<struct<verdict:string, host:string, path:string>>"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matched ``rule`` and ``verdict``, replacing columns of those names.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased, and
    the path from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and may be of any size. A rule matches its host
    and all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence; ties
    go to block rules, then to the longer host. If no rule matches, ``rule`` is null and the verdict
    is ``default``. A null rule path matches every path. Rules are ignored if they have no host, a verdict
    other than allow or block, or a non-empty path that does not start with a slash.

    All rows are preserved, including duplicates, and empty input gives empty output. URLs are expanded only
    to the host depths and path lengths found in the rules, so the rules bound the cost of very long URLs.
    """
    valid_rules = _filter_valid_rules(rules)
    path_length = F.length("path")
    rule_stats = valid_rules.agg(
        F.count("*").alias("n_rules"),
        F.collect_set(F.size(F.split("host", r"\."))).alias("depths"),
        F.collect_set(F.when(F.col("path").endswith("/"), path_length)).alias(
            "folder_lengths"
        ),
        F.collect_set(F.when(~F.col("path").endswith("/"), path_length)).alias(
            "other_lengths"
        ),
    ).first()

    url = F.coalesce(pages[url_col].cast("string"), F.lit(""))
    key_col = temp_column_name("scope")
    best_rule_col = temp_column_name("winner")
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_REGEX, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH_REGEX, 2),
        }
    )
    # Truncate URLs to the parts that rules can match and deduplicate on that key, so a hot host is expanded once.
    truncated_url = F.struct(
        F.substring_index("host", ".", -max(rule_stats.depths, default=1)).alias(
            "host"
        ),
        F.substring(
            "path",
            1,
            max(rule_stats.folder_lengths + rule_stats.other_lengths, default=0),
        ).alias("path"),
    )
    keyed_pages = parsed.withColumn(key_col, truncated_url)
    expressions = _build_lookup_expressions(
        F.col(key_col),
        rule_stats.depths,
        rule_stats.folder_lengths,
        rule_stats.other_lengths,
    )
    probes = _with_hash_prefix(
        keyed_pages.select(key_col)
        .distinct()
        .withColumn("expression", F.explode(expressions))
    )

    ranked_rule = F.struct(
        F.length("expression").alias("length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.length("host").alias("host_length"),
        "expression",
        "verdict",
        "digest",
    )
    rules_by_prefix = (
        _with_hash_prefix(valid_rules)
        .groupBy("prefix")
        .agg(F.collect_set(ranked_rule).alias("rules"))
    )
    verified_rules = F.filter("rules", lambda rule: rule["digest"] == F.col("digest"))
    prefix_matches = size_aware_lookup_join(
        probes, rules_by_prefix, ["prefix"], 2 * rule_stats.n_rules
    )
    best_rules = prefix_matches.groupBy(key_col).agg(
        F.max(F.array_max(verified_rules)).alias(best_rule_col)
    )
    output_columns = {
        "rule": F.col(best_rule_col)["expression"],
        "verdict": F.coalesce(F.col(best_rule_col)["verdict"], F.lit(default)),
    }
    return (
        lookup_join(keyed_pages, best_rules, [key_col], "left")
        .withColumns(output_columns)
        .drop(key_col, best_rule_col)
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    normalized = rules.select(
        "verdict",
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    is_well_formed = F.col("host").rlike(r"\A[^/]+\z") & F.col("path").rlike(
        r"\A(/|\z)"
    )
    return normalized.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & is_well_formed
    ).withColumn("expression", F.concat("host", "path"))


def _build_lookup_expressions(
    url: Column, depths: list[int], folder_lengths: list[int], other_lengths: list[int]
) -> Column:
    """Combine every host suffix of the given depths with every path prefix of the given lengths."""
    host, path = url["host"], url["path"]
    suffixes = F.array_distinct(
        F.array(*[F.substring_index(host, ".", -depth) for depth in depths])
    )
    valid_folder_lengths = F.filter(
        F.lit(folder_lengths).cast("array<int>"),
        lambda n: F.substring(path, n, 1) == "/",
    )
    valid_other_lengths = F.filter(
        F.lit(other_lengths).cast("array<int>"), lambda n: n <= F.length(path)
    )

    def append_path_prefix(length: Column) -> Column:
        return F.transform(
            suffixes.cast("array<string>"),
            lambda suffix: F.concat(suffix, F.substring(path, 1, length)),
        )

    return F.flatten(
        F.transform(
            F.concat(valid_folder_lengths, valid_other_lengths), append_path_prefix
        )
    )


def _with_hash_prefix(df: DataFrame) -> DataFrame:
    hashed = df.withColumn("digest", F.unhex(F.sha2("expression", 256)))
    return hashed.withColumn(
        "prefix", F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    )
