"""URL allow and block rules, matched by hash prefix.

A rule is a host and a path. It matches URLs on that host or its subdomains whose path starts with
the rule's path. Each URL is expanded into candidate host suffixes and path prefixes, so a single
equi-join finds all matches regardless of the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefeed.llm.texts import lower_ascii, text_or_empty
from tablefeed.plans import lookup, materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# A domain name has at most 127 labels, and servers commonly reject paths over 8 KB.
MAX_RULE_LABELS = 127
MAX_RULE_PATH = 8192


def with_url_verdict(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row based on its ``url``.

    ``rules`` has the columns host, path and verdict; rules with a null in any of them are ignored. The
    longest matching rule takes precedence, with ties going to the longer host and then to a block rule.
    If no rule matches, ``rule`` is null and the verdict is ``default``. The host extends from the first
    ``://`` to the next ``/``, ``?`` or ``#``, and the path from there to the next ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. Duplicate rows are kept, and empty input produces empty output.
    """
    rule_table = _build_rule_table(rules, prefix_bytes)
    label_counts, path_lengths = _collect_rule_lengths(rule_table)
    url = text_or_empty("url")
    parsed = pages.withColumns(
        {
            "host": lower_ascii(F.regexp_extract(url, HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, HOST_AND_PATH, 2),
        }
    )
    # Anything beyond the longest rule cannot affect a match, so truncate URLs and evaluate each distinct key once.
    join_keys = ["suffix", "prefix"]
    keyed_pages = parsed.select(
        F.struct("*").alias("row"),
        F.substring_index("host", ".", -max(label_counts, default=0)).alias("suffix"),
        F.substring("path", 1, max(path_lengths, default=0)).alias("prefix"),
    )
    digest = _digest(
        F.expr("substring_index(suffix, '.', -labels)"),
        F.substring("prefix", 1, F.col("length")),
    )
    candidates = (
        keyed_pages.select(*join_keys)
        .distinct()
        .withColumn("labels", F.explode(F.lit(label_counts).cast("array<int>")))
        .withColumn("length", F.explode(F.lit(path_lengths).cast("array<int>")))
        .filter(
            (F.col("labels") <= _label_count("suffix"))
            & (F.col("length") <= F.length("prefix"))
        )
        .select(
            *join_keys,
            digest.alias("found"),
            F.substring(digest, 1, prefix_bytes).alias("short"),
        )
    )
    # Compare full digests inside the aggregate so that Spark does not turn them into a join key.
    best_matches = (
        lookup(
            candidates, rule_table.select("short", "digest", "precedence"), ["short"]
        )
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(F.col("found") == F.col("digest"), F.col("precedence"))).alias(
                "winner"
            )
        )
    )
    joined = lookup(keyed_pages, best_matches, join_keys, "left")
    verdict_columns = {
        "rule": F.col("winner.rule"),
        "verdict": F.coalesce("winner.verdict", F.lit(default)),
    }
    page_columns = [
        F.col("row")[name].alias(name)
        for name in parsed.columns
        if name.lower() not in verdict_columns
    ]
    return joined.select(
        *page_columns, *[value.alias(name) for name, value in verdict_columns.items()]
    )


def _build_rule_table(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Materialize the rule lookup table so that Spark uses its actual size to decide whether to broadcast it."""
    host = lower_ascii(F.col("host"))
    path = F.col("path")
    verdict = F.col("verdict")
    precedence = F.struct(
        F.length(F.concat(host, path)).alias("length"),
        F.length(host).alias("host_length"),
        (verdict == BLOCK).alias("blocks"),
        verdict.alias("verdict"),
        F.concat(host, path).alias("rule"),
    )
    return materialize(
        rules.dropna(subset=["host", "path", "verdict"]).select(
            F.substring(_digest(host, path), 1, prefix_bytes).alias("short"),
            _digest(host, path).alias("digest"),
            precedence.alias("precedence"),
            _label_count("host").alias("labels"),
            F.length(path).alias("length"),
        )
    )


def _collect_rule_lengths(rule_table: DataFrame) -> tuple[list[int], list[int]]:
    """Collect the rules' distinct label counts and path lengths; URLs only need expanding to these."""
    label_counts, path_lengths = rule_table.agg(
        F.collect_set(F.least("labels", F.lit(MAX_RULE_LABELS + 1))),
        F.collect_set(F.least("length", F.lit(MAX_RULE_PATH + 1))),
    ).first()
    if MAX_RULE_LABELS + 1 in label_counts or MAX_RULE_PATH + 1 in path_lengths:
        raise ValueError(
            f"A rule may have {MAX_RULE_LABELS} labels and a path of {MAX_RULE_PATH} characters at most"
        )
    return label_counts, path_lengths


def _label_count(host_column: str) -> Column:
    return (
        F.length(host_column) - F.length(F.replace(F.col(host_column), F.lit("."))) + 1
    )


def _digest(host: Column, path: Column) -> Column:
    return F.unhex(F.sha2(F.concat(host, path), 256))
