"""Turn raw documents into token IDs: filter by quality, deduplicate, decontaminate, redact PII and tokenize.

Each stage reads the previous stage's output from Parquet in the cluster's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from claimstar.llm.bpe import encode_documents
from claimstar.llm.corpus import BENCHMARK, DOCUMENTS
from claimstar.llm.decontamination import drop_contaminated
from claimstar.llm.jobs import TRAINING_TOKENIZER
from claimstar.llm.near_duplicates import drop_near_duplicates
from claimstar.llm.pii import redact_pii
from claimstar.llm.quality import drop_low_quality
from claimstar.llm.tokenizer import tokenizer_path
from claimstar.sources.scratch import release_materialized, keeps_only_result
from claimstar.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, decoded text and token count."""
    encoded_df = encode_documents(
        docs, tokenizer_path(TRAINING_TOKENIZER), decoded=True
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii_redaction", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    The first stage drops null and empty texts, and the second drops duplicate rows. Extra columns pass through every
    stage except the last. Empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    previous_outputs = []
    for _, stage in STAGES:
        docs = keeps_only_result(stage)(spark, docs, sf_dir)
        release_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
