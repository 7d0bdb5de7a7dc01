"""URL allowlist and blocklist filtering using only built-in DataFrame functions.

Each URL is expanded into the expressions a rule could match: a host suffix combined with a path
prefix. These are equi-joined to the rules on the first four bytes of their SHA-256, and each match
is verified against the full digest. This avoids comparing URLs with rules that cannot match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkfield.frames import collect_small
from linkfield.llm.columns import repeat_row, url_host, url_path
from linkfield.operators.skew import skew_aware_join
from linkfield.storage.scratch import save

VERDICTS = ("allow", "block")
# For broadcast size estimates: overhead per rule beyond its text (including the digest), and bytes counted as one row.
RULE_BYTES, BYTES_PER_ROW = 128, 16


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``page_id, url`` row.

    A ``host, path, verdict`` rule matches its host and all subdomains when its path is a prefix of
    the URL's path. The longest rule takes precedence, with ties broken by longer host and then by
    block over allow. URLs that match no rule get the ``default`` verdict.

    A null URL, or one without ``://``, has an empty host and path. Duplicate pages and null IDs are
    evaluated like any other row. A rule with a null path covers its whole host, one with a null host
    or verdict is ignored, and a verdict other than allow or block raises an error. The number of
    expressions per URL is bounded by the rule lengths, however long the URL is.
    """
    rules = rules.dropna(subset=["host", "verdict"]).select(
        url_host(F.concat(F.lit("://"), "host")).alias("host"),
        F.nvl("path", F.lit("")).alias("path"),
        "verdict",
    )
    rule_stats = collect_small(
        rules.groupBy(F.length("path"), "verdict").agg(
            F.max(_count_host_labels(F.col("host")))
        )
    )
    if invalid_verdicts := {default, *(verdict for _, verdict, _ in rule_stats)} - set(
        VERDICTS
    ):
        raise ValueError(
            f"a verdict is one of {VERDICTS}, not {sorted(invalid_verdicts)}"
        )
    path_lengths = sorted({0, *(length for length, _, _ in rule_stats)})
    max_labels = max((num_labels for _, _, num_labels in rule_stats), default=1)

    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule), F.length("host"), "verdict", rule.alias("rule")
    )
    entries = rules.select(
        _url_digest(F.col("host"), F.col("path")).alias("digest"),
        precedence.alias("match"),
    )
    buckets = entries.groupBy(_hash_prefix(F.col("digest"), prefix_bytes)).agg(
        F.collect_set(F.struct("digest", "match")).alias("entries"),
        F.sum(F.octet_length("match.rule") + RULE_BYTES).alias("bytes"),
    )
    buckets = save(buckets, bytes=F.expr("nvl(sum(bytes), 0)"))

    page_cols = ["page_id", "host", "path"]
    parsed = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    expanded = parsed.select(
        *page_cols,
        F.posexplode(_url_expression_digests(max_labels, path_lengths)).alias(
            "number", "digest"
        ),
    )
    expanded = expanded.select("*", _hash_prefix(F.col("digest"), prefix_bytes))
    estimated_rows = buckets.totals["bytes"] // BYTES_PER_ROW
    candidates = skew_aware_join(
        expanded, buckets.table, ["short_hash"], estimated_rows, how="left"
    )
    exact_matches = F.filter("entries", lambda entry: entry.digest == F.col("digest"))
    best_matches = candidates.groupBy(page_cols).agg(
        F.max(F.array_max(exact_matches["match"])).alias("match"),
        F.expr("count_if(number = 0) AS repeats"),
    )
    verdict = F.coalesce("match.verdict", F.lit(default))
    return best_matches.withColumn("repeats", repeat_row("repeats")).select(
        *page_cols, "match.rule", verdict.alias("verdict")
    )


def _url_expression_digests(max_labels: int, path_lengths: list[int]) -> Column:
    """Return the digests of a URL's host suffix and path prefix combinations. There is always at least one."""
    host, path = F.col("host"), F.col("path")
    prefix_lengths = F.filter(
        F.lit(path_lengths), lambda length: length <= F.length(path)
    )

    def digests_for_suffix(num_labels: Column) -> Column:
        suffix = F.call_function("substring_index", host, F.lit("."), -num_labels)
        return F.transform(
            prefix_lengths, lambda length: _url_digest(suffix, F.left(path, length))
        )

    label_counts = F.sequence(
        F.lit(1), F.least(_count_host_labels(host), F.lit(max_labels))
    )
    return F.flatten(F.transform(label_counts, digests_for_suffix))


def _count_host_labels(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _url_digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 of the host and path, delimited by ``?`` because a host cannot contain one."""
    return F.sha2(F.concat_ws("?", host, path), 256)


def _hash_prefix(digest: Column, prefix_bytes: int) -> Column:
    return F.unhex(F.left(digest, F.lit(2 * prefix_bytes))).alias("short_hash")
