"""Jobs that run each corpus operator on a directory of tables with the project's default settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, sha2, size

from claimstar.llm.bpe import encode_documents
from claimstar.llm.corpus import BENCHMARK, DOCUMENTS, PAGES
from claimstar.llm.decontamination import flag_contaminated
from claimstar.llm.near_duplicates import near_duplicate_classes
from claimstar.llm.pii import CORE_KINDS, find_pii
from claimstar.llm.quality import assess_quality
from claimstar.llm.secret_scan import CORE_RULES, scan_secrets
from claimstar.llm.sharding import assign_shards
from claimstar.llm.spans import count_kind, format_spans
from claimstar.llm.token_counts import count_tokens
from claimstar.llm.token_files import read_token_files, write_token_files
from claimstar.llm.tokenizer import tokenizer_path
from claimstar.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from claimstar.sources.scratch import new_scratch_path
from claimstar.sources.tables import create_inline_table, read_table
from claimstar.sources.warehouse import Warehouse

SHARDS = 24
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
END_OF_DOCUMENT_ID = 1


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards balanced by byte size, co-locating identical texts."""
    sharded = assign_shards(read_table(spark, sf_dir, DOCUMENTS), SHARDS)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    return classify_urls(
        read_table(spark, sf_dir, PAGES),
        create_inline_table(spark, URL_RULES, RULE_SCHEMA),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    encoded = encode_documents(
        read_table(spark, sf_dir, DOCUMENTS),
        tokenizer_path(TRAINING_TOKENIZER),
        decoded=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest of the high-confidence spans."""
    findings = find_pii(read_table(spark, sf_dir, DOCUMENTS))
    return _build_span_report(
        findings, F.filter("spans", lambda span: span.certain), CORE_KINDS
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, sf_dir, DOCUMENTS), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document the id of its cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, sf_dir, DOCUMENTS)).drop("key")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the quality filter."""
    verdicts = assess_quality(read_table(spark, sf_dir, DOCUMENTS)).verdicts
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def secret_findings(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Report the credentials in each document. Reuse the same `output` across runs to scan incrementally."""
    findings = scan_secrets(
        read_table(spark, sf_dir, DOCUMENTS), Warehouse(spark, output)
    ).select("path.doc_id", "spans")
    kinds = [rule.kind for rule in CORE_RULES]
    return _build_span_report(
        findings, F.filter("spans", lambda span: span.kind.isin(kinds)), kinds
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    return flag_contaminated(
        read_table(spark, sf_dir, DOCUMENTS), read_table(spark, sf_dir, BENCHMARK)
    )


def packed_token_files(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as packed token files, then read them back and return per-document metadata."""
    output_dir = output or new_scratch_path(spark, "tokens")
    docs = read_table(spark, sf_dir, DOCUMENTS)
    write_token_files(
        docs, output_dir, tokenizer_path(TRAINING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, output_dir, with_ids=False)


def _build_span_report(
    findings: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    return findings.withColumn("base", base_spans).select(
        "doc_id",
        *(count_kind(col("base"), kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(col("base")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
