"""Exact token counts, with long documents distributed across the cluster as overlapping chunks.

A chunk that starts mid-text may tokenize its beginning incorrectly. However, pre-tokenization has no lookbehind and
merges never cross pre-token boundaries, so once a later chunk shares such a boundary with a correct encoding, it is
correct from that point on. The first chunk is correct from its start, so each overlap can be verified in turn. If two
chunks share no such boundary, the rest of the text is retried with a larger overlap. If whole chunks after that point
consist of a single pre-token, the retry is deferred until the overlap spans all of them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    count_if,
    element_at,
    get,
    greatest,
    lag,
    lead,
    left,
    length,
    lit,
    map_keys,
    octet_length,
    posexplode,
    regexp_extract_all,
    substr,
    transform,
    when,
)
from tokenizers import Encoding, Tokenizer

from claimstar.llm.batches import split_text_batches
from claimstar.llm.corpus import text_digest, texts
from claimstar.llm.expressions import index_range, let
from claimstar.llm.tokenizer import (
    WordCache,
    build_library_encoder,
    load_tokenizer,
    cache_per_worker,
    read_definition,
)
from claimstar.operators.joins import lookup_join, union_all
from claimstar.sources.scratch import materialize

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 256
WIDENING = 8
# Maximum pre-tokenizer lookahead past the end of a pre-token, excluding the length of an added token.
LOOKAHEAD_CHARS = 4


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each row, using the tokenizer at `tokenizer_path`.

    Counts match encoding the whole text at once without adding special tokens, regardless of chunk size. Null or empty
    texts have 0 bytes and 0 tokens, duplicate rows are preserved, and empty input produces empty output.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and at most half a chunk")
    spark = docs.sparkSession
    definition = read_definition(spark, tokenizer_path)
    get_cache = cache_per_worker(
        spark, definition, lambda config: WordCache(build_library_encoder(config))
    )

    def count_unchunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            counts = get_cache().encode(batch["text"]).value_lengths().cast(pa.int64())
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    rows = texts(docs).withColumn("n_bytes", octet_length("text").cast("long"))
    needs_chunking = col("n_bytes") > chunk_chars
    short_counts = rows.where(~needs_chunking).mapInArrow(
        count_unchunked, "doc_id long, n_bytes long, n_tokens long"
    )
    long_docs = rows.where(needs_chunking).withColumn("digest", text_digest())
    doc_digests = materialize(long_docs.drop("text"), "chunked-texts")
    long_counts = _count_chunked(
        long_docs,
        doc_digests,
        cache_per_worker(spark, definition, load_tokenizer),
        chunk_chars,
        overlap_chars,
    )
    return short_counts.unionByName(
        lookup_join(doc_digests, long_counts, ["digest"]).drop("digest")
    )


def _count_chunked(
    rows: DataFrame,
    owners: DataFrame,
    get_tokenizer: Callable[[], Tokenizer],
    size: int,
    overlap: int,
) -> DataFrame:
    """Return `n_tokens` per distinct `digest`. At worst, the overlap grows until the remaining text is one chunk."""
    attempts = []
    pending = rows.select("digest", lit(0).alias("resume"), "text")
    while True:
        encoded = _encode_chunks(
            _chunks(pending, size, overlap), get_tokenizer, size, overlap
        )
        attempts.append(
            materialize(_merge_chunk_counts(encoded, overlap), "spliced-counts")
        )
        unresolved = union_all(attempts).where(col("needs") > overlap)
        min_overlap = unresolved.agg(F.min("needs")).first()[0]
        if min_overlap is None:
            return (
                union_all(attempts)
                .groupBy("digest")
                .agg(F.sum("n_tokens").alias("n_tokens"))
            )
        while overlap < min_overlap:
            overlap *= WIDENING
        size = max(size, 2 * overlap)
        retries = unresolved.where(col("needs") <= overlap).select("digest", "resume")
        remaining_text = substr("text", col("resume") + 1).alias("text")
        pending = lookup_join(rows, retries, ["digest"], key_source=owners).select(
            "digest", "resume", remaining_text
        )


def _chunks(pending: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split texts into chunks of `size` characters plus `overlap`. Deduplicating also shuffles them across tasks."""

    def add_overlap(blocks: Column) -> Column:
        # A final block that fits within the overlap is already covered by the previous chunk.
        is_last_covered = (F.size(blocks) > 1) & (
            length(element_at(blocks, -1)) <= overlap
        )
        return transform(
            index_range(F.size(blocks) - is_last_covered.cast("int")),
            lambda i: concat_ws("", blocks[i], left(get(blocks, i + 1), lit(overlap))),
        )

    chunk_array = let(
        regexp_extract_all("text", lit(f"(?s).{{1,{size}}}+"), 0), add_overlap
    )
    exploded = pending.select(
        "digest", "resume", posexplode(chunk_array).alias("number", "text")
    )
    return exploded.select(
        "digest", (col("resume") + col("number") * size).alias("start"), "text"
    ).distinct()


def _encode_chunks(
    chunks: DataFrame, get_tokenizer: Callable[[], Tokenizer], size: int, overlap: int
) -> DataFrame:
    """Replace each chunk's text with `before`, a map from its endpoints and overlap boundaries to prefix token counts.

    `unbroken` is true if the chunk has no internal pre-token boundary.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added_tokens = get_tokenizer().get_added_tokens_decoder().values()
        margin = LOOKAHEAD_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )
        for batch in split_text_batches(batches):
            prefix_counts, is_single_pretoken = [], []
            for start, text in zip(
                batch["start"].to_pylist(), batch["text"].to_pylist()
            ):
                encoding = get_tokenizer().encode(text, add_special_tokens=False)
                boundaries = _find_stable_boundaries(
                    encoding, text, size, margin, overlap - margin
                )
                prefix_counts.append(
                    [(start + offset, count) for offset, count in boundaries]
                )
                is_single_pretoken.append(
                    encoding.token_to_word(0)
                    == encoding.token_to_word(max(len(encoding) - 1, 0))
                )
            result = batch.drop_columns("text").append_column(
                "before", pa.array(prefix_counts, pa.map_(pa.int32(), pa.int64()))
            )
            yield result.append_column(
                "unbroken", pa.array(is_single_pretoken, pa.bool_())
            )

    return chunks.mapInArrow(
        encode_batches,
        "digest binary, start int, before map<int, long>, unbroken boolean",
    )


def _find_stable_boundaries(
    encoding: Encoding, text: str, size: int, low: int, high: int
) -> Iterator[tuple[int, int]]:
    """Yield (offset, token count) at both ends and at stable boundaries `low` to `high` characters into each overlap.

    A boundary is stable if a pre-token ends there and neither whitespace nor a combining mark joins the two sides.
    """
    offsets = encoding.offsets
    word_ids = encoding.word_ids
    offsets_in_block = np.fromiter((end for _, end in offsets[:-1]), np.int64) % size
    yield 0, 0
    for token_idx in np.flatnonzero(
        (offsets_in_block >= low) & (offsets_in_block <= high)
    ).tolist():
        end, next_start = offsets[token_idx][1], offsets[token_idx + 1][0]
        is_boundary = (
            word_ids[token_idx] != word_ids[token_idx + 1]
            and end <= next_start
            and not text[end:next_start].strip()
        )
        if (
            is_boundary
            and not text[end - 1].isspace()
            and not unicodedata.category(text[end]).startswith("M")
        ):
            yield end, token_idx + 1
    yield len(text), len(offsets)


def _merge_chunk_counts(encoded: DataFrame, overlap: int) -> DataFrame:
    """Sum each text's token counts up to the first pair of adjacent chunks with no shared boundary.

    If there is such a pair, `resume` is the offset to retry from and `needs` is the minimum overlap for the retry.
    """
    window = Window.partitionBy("digest").orderBy("start")
    bounds = map_keys("before")
    next_bounds = map_keys(lead("before").over(window))
    exit_offset = when(next_bounds.isNull(), array_max(bounds)).otherwise(
        array_min(array_intersect(bounds, next_bounds))
    )
    aligned_chunks = encoded.withColumn("exit", exit_offset).withColumns(
        {
            "entry": coalesce(lag("exit").over(window), "start"),
            "failures": count_if(col("exit").isNull()).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    token_count = col("before")[col("exit")] - col("before")[col("entry")]
    is_verified = col("failures") == 0
    start = col("start")
    resume_offset = F.max(when(is_verified & col("exit").isNull(), col("entry")))
    next_break = coalesce(
        F.min(when(~is_verified & ~col("unbroken"), start)), F.max(start)
    )
    min_overlap = when(
        resume_offset.isNotNull(),
        greatest(next_break - F.min(when(~is_verified, start)), lit(overlap + 1)),
    )
    total_tokens = F.sum(when(is_verified, token_count)).alias("n_tokens")
    return aligned_chunks.groupBy("digest").agg(
        total_tokens, resume_offset.alias("resume"), min_overlap.alias("needs")
    )
