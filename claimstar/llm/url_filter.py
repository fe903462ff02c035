"""Allow or block URLs using host and path rule sets of any size.

Each URL is expanded into the host-suffix and path-prefix expressions that a rule could match. These are equi-joined
to the rules on a SHA-256 prefix. Matches are verified against the full digest, and the longest rule takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    explode,
    flatten,
    left,
    lit,
    posexplode_outer,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
)

from claimstar.llm.expressions import index_range, long_array
from claimstar.operators.joins import lookup_join
from claimstar.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
HASH_PREFIX_BYTES = 4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    hash_prefix_bytes: int = HASH_PREFIX_BYTES,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the matched `rule` and the `verdict` for each row of `pages` (page_id, url).

    A rule (verdict, host, path) matches its host and all subdomains if its path is a prefix of the URL's. Precedence
    is longest rule, then longest host, then `block`. If no rule matches, `rule` is null and the verdict is `default`.

    The host is everything between `://` and the path, with ASCII letters lowercased. A URL that is null or has no `://`
    has an empty host and path. A rule without a host or verdict is ignored, and one without a path matches every path.
    Duplicate pages are preserved, other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= hash_prefix_bytes <= 7:
        raise ValueError("a hash prefix has 1 to 7 bytes")

    def with_hash_columns(df: DataFrame, host: Column, path: Column) -> DataFrame:
        # Hosts cannot contain a question mark, so it is an unambiguous delimiter.
        with_digest = df.withColumn(
            "digest", unhex(sha2(concat(host, lit("?"), path), 256))
        )
        prefix = conv(F.hex(substring("digest", 1, hash_prefix_bytes)), 16, 10).cast(
            "long"
        )
        return with_digest.withColumn("prefix", prefix)

    normalized = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    valid_rules = normalized.where("host != '' AND verdict IS NOT NULL")
    entries = with_hash_columns(valid_rules, col("host"), col("path")).withColumn(
        "entry", struct("digest", _rule_precedence_struct())
    )
    rule_index = materialize(
        entries.groupBy("prefix").agg(collect_set("entry").alias("entries")),
        "url-rules",
    )

    expressions = with_hash_columns(
        _explode_url_expressions(_split(pages), valid_rules),
        col("expression.host"),
        col("expression.path"),
    )
    candidates = lookup_join(
        expressions.drop("expression"), rule_index, ["prefix"], "left"
    )
    best_match = array_max(
        F.filter("entries", lambda entry: entry.digest == col("digest"))
    ).decision
    decisions = candidates.groupBy("page_id", "host", "path").agg(
        F.max(best_match).alias("decision"),
        count_if(coalesce("number", lit(0)) == 0).alias("copies"),
    )
    verdict = coalesce("decision.verdict", lit(default)).alias("verdict")
    with_duplicates = decisions.withColumn("copy", explode(index_range(col("copies"))))
    return with_duplicates.select("page_id", "host", "path", "decision.rule", verdict)


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _host_label_count() -> Column:
    return size(split("host", r"\."))


def _split(pages: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))


def _rule_precedence_struct() -> Column:
    """Build a struct that sorts rules by precedence."""
    return struct(
        F.length(concat("host", "path")).alias("length"),
        F.length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        concat("host", "path").alias("rule"),
        "verdict",
    ).alias("decision")


def _explode_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one numbered row per `expression`, or a single row with nulls if it has none.

    Only label counts and path lengths found in the rules are used. The longest rule bounds the size of both lists.
    """
    label_counts, path_lengths = rules.agg(
        collect_set(_host_label_count()), collect_set(F.length("path"))
    ).first()
    depths = F.filter(
        long_array(label_counts).cast("array<int>"),
        lambda depth: depth <= _host_label_count(),
    )
    lengths = F.filter(
        long_array(path_lengths).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )

    def build_suffix_expressions(depth: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -depth)
        return transform(
            lengths,
            lambda length: struct(
                suffix.alias("host"), left("path", length).alias("path")
            ),
        )

    expressions = flatten(transform(depths, build_suffix_expressions))
    return urls.select("*", posexplode_outer(expressions).alias("number", "expression"))
