"""Detect benchmark passages in training documents, tolerating word substitutions.

A spaced seed hashes the words at the 1 positions of a fixed mask and ignores those at the 0 positions, so it can match
across a substitution that breaks every contiguous n-gram. Document seeds are equi-joined with benchmark item seeds.
Each hit identifies an alignment of the two texts, which is then verified word by word around the hit.

A phrase shared by many items produces one hit per item in every document that contains it, so strip boilerplate
instructions from the items first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from claimstar.llm.corpus import (
    attach_texts,
    document_key,
    drop_documents,
    text_or_empty,
)
from claimstar.llm.expressions import index_range, let
from claimstar.operators.joins import lookup_join, prefilter_by_keys
from claimstar.sources.scratch import keeps_only_result, materialize

# Broadcast threshold for benchmark seeds, at about 60 bytes each. Larger indexes use a salted shuffle join.
MAX_BROADCAST_SEEDS = 4_000_000
# In the salted join, the postings of a hot seed are split into lists of about this length.
MAX_POSTINGS_PER_LIST = 1024
# Seeds are extracted from chunks of this many words, so that no operator copies the full text for each position.
WORDS_PER_CHUNK = 256

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]++"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria: `window` aligned words with at most `substitutions` mismatches.

    The masks must be lossless: for any placement of the substitutions, at least one mask must still match.
    A benchmark item shorter than the window must match exactly and have at least `min_words` words.
    """

    masks: Sequence[str] = ("110111", "111011", "1100001011")
    window: int = 13
    substitutions: int = 3
    min_words: int = 8

    def __post_init__(self) -> None:
        if self.min_words < min(map(len, self.masks)):
            raise ValueError("no mask fits into the shortest item")
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in placements):
                raise ValueError(f"the masks would miss substitutions at {mismatches}")


@keeps_only_result
def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    max_broadcast_seeds: int = MAX_BROADCAST_SEEDS,
    places_per_list: int = MAX_POSTINGS_PER_LIST,
) -> DataFrame:
    """Find every alignment of a document with a `benchmark` item (item_id, text) that contains an overlap.

    Returns `doc_id`, `item_id`, the document's word range [`start`, `end`), the `matched` word count, and the
    document's `key`. Words are runs of letters and digits, compared case-insensitively, so punctuation and formatting
    are ignored. Null and empty texts never match. Duplicate rows are reported once, and items with identical words are
    reported under their lowest id. The result is empty if either input is empty.
    """
    tokenized = benchmark.select("item_id", _words().alias("words")).where(
        size("words") >= seeds.min_words
    )
    deduplicated = tokenized.groupBy("words").agg(F.min("item_id").alias("item_id"))
    items = materialize(
        deduplicated.withColumn("item", monotonically_increasing_id()),
        "benchmark-items",
    )
    seed_index = materialize(
        _extract_seeds(items, "item", seeds).withColumnRenamed("at", "item_at"),
        "benchmark-seeds",
    )

    doc_seeds = _extract_seeds(
        docs.select(document_key(), _words().alias("words")), "key", seeds
    )
    if seed_index.count() <= max_broadcast_seeds:
        hits = doc_seeds.join(broadcast(seed_index), "seed")
    else:
        hits = _skew_join_seeds(doc_seeds, seed_index, places_per_list)
    diagonals = hits.groupBy("key", "item", (col("at") - col("item_at")).alias("shift"))
    alignments = materialize(
        diagonals.agg(F.min("item_at").alias("first"), F.max("item_at").alias("last")),
        "seed-hits",
    )

    candidate_docs = attach_texts(
        alignments.select("key").distinct(), docs
    ).dropDuplicates(["key"])
    contexts = _extract_hit_context(
        candidate_docs.select("key", _words().alias("words")).join(alignments, "key"),
        seeds,
    )
    return _verify_overlaps(
        lookup_join(contexts, items, ["item"], key_source=alignments), seeds
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, and counts of matched benchmark items and words."""
    overlaps = find_overlaps(docs, benchmark, **options)
    per_item = overlaps.groupBy("key", "item_id").agg(F.sum("matched").alias("matched"))
    per_doc = per_item.groupBy("key").agg(
        count("*").alias("n_items"), F.sum("matched").alias("matched_words")
    )
    flagged = (
        docs.select(document_key())
        .join(per_doc, "key", "left")
        .fillna(0, ["n_items", "matched_words"])
    )
    return flagged.select(
        "key.doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "matched_words",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows for which `find_overlaps` reports an overlap, preserving all columns."""
    return drop_documents(docs, find_overlaps(docs, benchmark, **options))


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(_WORD_PATTERN), 0)


def _extract_seeds(df: DataFrame, id_col: str, seeds: SpacedSeeds) -> DataFrame:
    """Emit a `seed` hash and its position (`at`) for each mask at every position of `words` where the mask fits."""
    chunk_length = WORDS_PER_CHUNK + max(map(len, seeds.masks)) - 1

    def split_into_chunks(words: Column) -> Column:
        chunk_indices = index_range(ceil(size(words) / WORDS_PER_CHUNK))
        return transform(
            chunk_indices,
            lambda i: F.slice(words, i * WORDS_PER_CHUNK + 1, chunk_length),
        )

    chunk, offset = col("piece"), col("offset")
    hashes = [
        when(
            offset + len(mask) <= size(chunk),
            xxhash64(
                lit(mask_index),
                *(chunk[offset + mask_offset] for mask_offset in _mask_offsets(mask)),
            ),
        )
        for mask_index, mask in enumerate(seeds.masks)
    ]
    word_hashes = transform("words", lambda word: xxhash64(word))
    return (
        df.select(
            id_col,
            posexplode(let(word_hashes, split_into_chunks)).alias("number", "piece"),
        )
        .withColumn(
            "offset", explode(index_range(least(size(chunk), lit(WORDS_PER_CHUNK))))
        )
        .select(
            id_col,
            (col("number") * WORDS_PER_CHUNK + offset).alias("at"),
            explode(array(*hashes)).alias("seed"),
        )
        .where("seed IS NOT NULL")
    )


def _skew_join_seeds(
    doc_seeds: DataFrame, seed_index: DataFrame, places_per_list: int
) -> DataFrame:
    """Join on `seed`, which may be skewed on both sides, without collecting a hot seed into a single row or task."""
    list_counts = materialize(
        seed_index.groupBy("seed").agg(
            ceil(count("*") / places_per_list).alias("lists")
        ),
        "seed-lists",
    )
    salted = lookup_join(seed_index, list_counts, ["seed"]).withColumn(
        "list", pmod(F.hash("item", "item_at"), "lists").cast("int")
    )
    postings = salted.groupBy("seed", "list").agg(
        collect_list(struct("item", "item_at")).alias("places")
    )
    prefiltered = prefilter_by_keys(doc_seeds, list_counts, "seed", min_ratio=0)
    matched = materialize(
        lookup_join(prefiltered, list_counts, ["seed"]), "known-seeds"
    )
    replicated = matched.withColumn("list", explode(index_range(col("lists"))))
    return lookup_join(
        replicated, materialize(postings, "seed-places"), ["seed", "list"]
    ).select("key", "at", inline("places"))


def _extract_hit_context(alignments: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Slice the document words within a window of the hits into `nearby`, aligned with the item at offset `begin`."""
    shift = col("shift")
    begin = greatest(col("first") - seeds.window, -shift, lit(0))
    context = F.slice("words", begin + shift + 1, col("last") + seeds.window - begin)
    return alignments.select(
        "key", "item", "shift", begin.alias("begin"), context.alias("nearby")
    )


def _verify_overlaps(pairs: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the overlap span of each candidate pair that has enough matching words within one window.

    A window with N matches exists if and only if N successive matches span at most the window length.
    """
    item_length = size("words")
    window = least(item_length, lit(seeds.window))
    min_matches = when(item_length < seeds.window, item_length).otherwise(
        seeds.window - seeds.substitutions
    )
    aligned_length = least(size("nearby"), item_length - col("begin"))
    match_positions = F.filter(
        index_range(aligned_length),
        lambda i: col("nearby")[i] == col("words")[col("begin") + i],
    )
    doc_offset = col("begin") + col("shift")

    def find_span(matches: Column) -> Column:
        def build_span(starts: Column) -> Column:
            first = starts[0]
            last = element_at(starts, -1) + min_matches - 1
            start = doc_offset + matches[first]
            end = doc_offset + matches[last] + 1
            span = struct(
                start.alias("start"),
                end.alias("end"),
                (last - first + 1).alias("matched"),
            )
            return when((size(starts) > 0) & (aligned_length >= window), array(span))

        window_starts = F.filter(
            index_range(size(matches) - min_matches + 1),
            lambda i: matches[i + min_matches - 1] - matches[i] < window,
        )
        return let(window_starts, build_span)

    return pairs.select(
        "key.doc_id", "item_id", inline(let(match_positions, find_span)), "key"
    )
