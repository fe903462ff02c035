"""Corpus table schemas, and helpers for joining per-document results back to the documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, unhex, xxhash64

from claimstar.operators.joins import fits_broadcast, prefilter_by_keys
from claimstar.schema import ID, TEXT, Table

DOCUMENTS = Table(
    "documents",
    {"doc_id": ID, "text": TEXT, "lang": TEXT, "source": TEXT, "n_chars": ID},
)
PAGES = Table("pages", {"page_id": ID, "url": TEXT, "html": TEXT})
BENCHMARK = Table("benchmark", {"item_id": ID, "text": TEXT})


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 content hash of `text`."""
    return unhex(sha2(text_or_empty(), 256))


def document_key() -> Column:
    """Return a composite key of `doc_id` and text hash, which identifies documents even with null or duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def document_key_like(reference: DataFrame, is_stored: bool = False) -> Column:
    """Return `document_key` cast to the exact type of `key` in `reference`.

    An implicit cast in the join would cause an extra shuffle downstream.
    """
    return (
        (col("key") if is_stored else document_key())
        .cast(reference.schema["key"].dataType)
        .alias("key")
    )


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def attach_texts(
    keys: DataFrame, docs: DataFrame, stored_as: Sequence[str] = ()
) -> DataFrame:
    """Join document `text` onto the narrow `keys` table by `key`, filtering out most other documents before any shuffle.

    If `docs` already has a `key` column and preprocessed text, `stored_as` lists the columns to add instead.
    """
    content_columns = stored_as or [text_or_empty().alias("text")]
    keyed_docs = docs.select(
        document_key_like(keys, is_stored=bool(stored_as)), *content_columns
    )
    return join_narrow(prefilter_by_keys(keyed_docs, keys, "key"), keys, "key")


def drop_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `docs` against `keys` on the document key, preserving all columns of `docs`."""
    keyed_docs = docs.select(document_key(), struct("*").alias("document"))
    return join_narrow(keyed_docs, keys.select("key"), "key", "left_anti").select(
        "document.*"
    )


def join_narrow(
    wide: DataFrame, narrow: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join on a non-skewed key, broadcasting `narrow` if it fits and using a shuffle hash join otherwise.

    Both strategies avoid sorting the document text.
    """
    return wide.join(
        narrow.hint("broadcast" if fits_broadcast(narrow) else "shuffle_hash"),
        join_key,
        how,
    )
