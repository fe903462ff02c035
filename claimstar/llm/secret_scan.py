"""Find credentials in every version of every file, scanning each distinct blob once per rule version.

Blobs are content-addressed by SHA-256. A ledger table records the rule versions applied to each blob and their
findings, so scans are incremental: later runs scan new blobs, and rescan existing ones only with new or changed rules.
The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from claimstar.llm.corpus import join_narrow, text_digest, text_or_empty
from claimstar.llm.expressions import long_array
from claimstar.llm.spans import find_spans
from claimstar.operators.joins import lookup_join, prefilter_by_keys
from claimstar.sources.scratch import release_materialized, materialize
from claimstar.sources.warehouse import Warehouse

LEDGER = "secret_scan_ledger"
LEDGER_SCHEMA = "blob binary, scanned array<long>, findings array<struct<rule: long, start: long, end: long>>"


class SecretRule(NamedTuple):
    """A Java regex and an optional `confirm` regex that must be found in each match. Failed matches are not retried."""

    kind: str
    pattern: str
    confirm: str = ""

    @property
    def version(self) -> int:
        """A 64-bit hash that changes whenever the rule definition changes."""
        return int.from_bytes(
            hashlib.sha256("\0".join(self).encode()).digest()[:8], "big", signed=True
        )


CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]++""",
        r"""^[^:=]++[:=] *+["']?+.{12}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}+"),
    SecretRule("hex", r"[0-9a-f]{16,}+"),
)
DEFAULT_RULES = (
    *CORE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule(
        "service_token",
        r"(?=[gsx])(?:gh[pousr]_|xox[abpr]-|sk_live_)[A-Za-z0-9-]{20,}+",
    ),
    SecretRule("url_password", r"://[^\s/:@]{1,64}+:[^\s/:@]{3,128}+@"),
)


def scan_secrets(
    versions: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    path_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `path` struct, `blob` digest and secret `spans` (kind, start, end) for each row of `versions`.

    `path_cols` names the columns that identify a `text`, such as file name and commit. Spans are sorted by start, then
    in rule order, and may overlap across rules. Findings from rules no longer in `rules` are excluded. Null or empty
    text has no spans, duplicate rows are preserved, and empty input returns an empty DataFrame. New scans are appended
    to the ledger in a single commit, so an interrupted run is safe to retry.
    """
    rules = list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("there must be at least one rule")
    if LEDGER not in warehouse:
        warehouse.create(LEDGER, StructType.fromDDL(LEDGER_SCHEMA))
    hashed = versions.select(
        struct(*path_cols).alias("path"),
        text_digest().alias("blob"),
        text_or_empty().alias("text"),
    )
    paths = materialize(hashed.drop("text"), "blob-paths")
    # Read each blob from one representative path to avoid shuffling duplicate text.
    blob_stats = paths.groupBy("blob").agg(
        F.min(xxhash64("path")).alias("holder"), count("*").alias("copies")
    )
    blobs = materialize(blob_stats, "blobs")

    unscanned = materialize(
        _find_unscanned_blobs(blobs, warehouse.read(LEDGER), rules), "unseen-blobs"
    )
    if not unscanned.isEmpty():
        keyed_texts = hashed.select(
            struct("blob", xxhash64("path").alias("holder")).alias("copy"), "text"
        )
        texts_to_scan = join_narrow(
            prefilter_by_keys(keyed_texts, unscanned, "copy"), unscanned, "copy"
        )
        scans = texts_to_scan.select(
            "copy.blob", "scanned", concat(*map(_match_rule, rules)).alias("findings")
        )
        warehouse.append(LEDGER, scans.dropDuplicates(["blob"]))

    blob_spans = materialize(
        _current_spans(warehouse.read(LEDGER), rules), "blob-spans"
    )
    path_spans = lookup_join(
        paths, blob_spans, ["blob"], "left", key_source=blobs, key_count="copies"
    )
    release_materialized(blobs, unscanned)
    return path_spans.select("path", "blob", coalesce("spans", array()).alias("spans"))


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return long_array([rule.version for rule in rules])


def _find_unscanned_blobs(
    blobs: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return one `copy` join key per blob that needs scanning, with its pending rule versions in `scanned`."""
    completed = ledger.groupBy("blob").agg(
        flatten(collect_list("scanned")).alias("done")
    )
    missing = array_except(_rule_versions(rules), coalesce("done", array()))
    pending = blobs.join(completed, "blob", "left").select(
        struct("blob", "holder").alias("copy"), missing.alias("scanned")
    )
    return pending.where(size("scanned") > 0)


def _match_rule(rule: SecretRule) -> Column:
    version = lit(rule.version).cast("long")
    confirmed = F.filter(
        find_spans(col("text"), rule.pattern),
        lambda span: span.value.rlike(rule.confirm),
    )
    findings = transform(
        confirmed,
        lambda span: struct(
            version.alias("rule"), span.start.alias("start"), span.end.alias("end")
        ),
    )
    return when(array_contains("scanned", version), findings).otherwise(array())


def _current_spans(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the `spans` of each blob that has at least one finding from the given rules."""
    rank = array_position(_rule_versions(rules), col("rule")).cast("int")
    ranked = (
        ledger.select("blob", inline("findings"))
        .withColumn("rank", rank)
        .where("rank > 0")
    )
    kinds = lit([rule.kind for rule in rules])

    def to_span(finding: Column) -> Column:
        return struct(
            element_at(kinds, finding.rank).alias("kind"),
            finding.start.alias("start"),
            finding.end.alias("end"),
        )

    sorted_findings = sort_array(collect_list(struct("start", "rank", "end")))
    return ranked.groupBy("blob").agg(
        transform(sorted_findings, to_span).alias("spans")
    )
