"""Cluster exact and near-duplicate documents.

Two texts share an edge if a banded alignment of their words meets the `SimilarityConfig` threshold. Clusters are the
connected components of that graph. The result matches an all-pairs comparison without materializing any bucket's pairs:

1. Tokenize each text once and store its word hashes with its sketches. Exact duplicates collapse into one node.
2. Align each node with one pivot from its Order MinHash buckets and assign it the pivot's label if they are similar.
   This resolves near-duplicate groups of any size with one alignment per member.
3. Sketches and pivots miss some edges. Counting shared word n-grams rules out further edges for most texts.
   Bucket the rest by signatures that similar texts are guaranteed to share.
4. Split those buckets into blocks of bounded size, where each pair of blocks forms a tile. Within the tiles, bitmaps
   of a few bits per word prune most texts as dissimilar to all others, and the rest form new buckets.
5. Tile the new buckets, this time with their words. Each task aligns a tile's pairs and returns edges between labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from claimstar.llm.alignment import (
    DistanceBounds,
    are_similar,
    group_candidates,
    word_bitmap,
)
from claimstar.llm.batches import lengths_to_offsets, split_text_batches, word_sequences
from claimstar.llm.corpus import (
    attach_texts,
    document_key,
    join_narrow,
    document_key_like,
    text_digest,
    text_or_empty,
)
from claimstar.llm.order_minhash import OrderMinHash, hash_words
from claimstar.llm.signatures import (
    candidate_buckets,
    find_overlapping_texts,
    tier_midpoint_length,
)
from claimstar.operators.components import connected_components
from claimstar.operators.joins import (
    build_bloom_filter,
    lookup_join,
    prefilter_by_keys,
    split_by_bloom_filter,
)
from claimstar.session import get_shuffle_partitions
from claimstar.sources.scratch import (
    release_materialized,
    keeps_only_result,
    materialize,
    short_lived_shuffles,
)

SIMILARITY = 0.8
# Target number of texts per block. A long text counts as one extra text for every WORDS_PER_TEXT words.
BLOCK_TEXTS = 256
WORDS_PER_TEXT = 2048
# Size of the bitmaps that are shuffled instead of the word hashes.
BITS_PER_WORD = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criterion: 1 - (word edit distance / longer text's word count) must be at least `similarity`.

    `minhash` only selects which texts to align first. It does not affect whether they are considered similar.
    """

    similarity: float
    minhash: OrderMinHash

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two arrays of word hashes meet the similarity threshold."""
        return are_similar(left, right, self.similarity)


@keeps_only_result
def near_duplicate_classes(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    minhash: OrderMinHash = OrderMinHash(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the lowest id in its cluster), `is_representative` flag and `key`.

    Texts are compared as defined by `SimilarityConfig`, ignoring case and whitespace. Null, empty and blank texts form
    one cluster. Null ids sort first, and ties on id are broken by a hash of the text. Rows with the same id and text
    each get the same result. Empty input produces an empty result.
    """
    if not 0 < similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    config = SimilarityConfig(similarity, minhash)
    with short_lived_shuffles(docs.sparkSession):
        sketched = materialize(_compute_sketches(docs, config.minhash), "sketches")
        deduplicated = sketched.groupBy("digest").agg(
            F.min("node").alias("node"),
            F.min("key").alias("key"),
            count("*").alias("copies"),
        )
        nodes = materialize(deduplicated, "distinct-texts")

        labels = _follow_pivots(sketched, nodes, config)
        representatives = _select_representatives(
            _merge_labels(labels, _link_labels(sketched, labels, config, block_texts))
        )

    digest_lookup = nodes.join(representatives, "node", "left").select(
        "digest", coalesce("leader", "key").alias("leader")
    )
    clustered = lookup_join(
        sketched.select("digest", "key"),
        digest_lookup,
        ["digest"],
        key_source=nodes,
        key_count="copies",
    )
    return clustered.selectExpr(
        "key.doc_id",
        "leader.doc_id AS class_id",
        "key = leader AS is_representative",
        "key",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one representative row per `near_duplicate_classes` cluster, preserving all columns."""
    representative_keys = (
        near_duplicate_classes(docs, **options)
        .where("is_representative")
        .select("key")
        .distinct()
    )
    keyed_docs = docs.select(
        document_key_like(representative_keys), struct("*").alias("document")
    )
    return (
        join_narrow(keyed_docs, representative_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )


def _compute_sketches(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Compute each row's `key`, `digest`, `sketches`, word hashes (`words`), word count (`length`) and `node` id."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            word_hashes = hash_words(batch["text"])
            sketch_hashes = minhash.sketch_all(word_hashes).ravel()
            sketches = pa.FixedSizeListArray.from_arrays(
                sketch_hashes, minhash.sketches
            ).cast(pa.list_(pa.int64()))
            words = pa.array([hashes.tobytes() for hashes in word_hashes], pa.binary())
            yield batch.drop_columns("text").append_column(
                "sketches", sketches
            ).append_column("words", words)

    texts = docs.select(
        document_key(), text_digest().alias("digest"), text_or_empty().alias("text")
    )
    sketched = texts.mapInArrow(
        sketch_batches,
        texts.drop("text").schema.toDDL() + ", sketches array<long>, words binary",
    )
    return sketched.withColumns(
        {"length": expr("length(words) DIV 4"), "node": monotonically_increasing_id()}
    )


def _find_candidate_buckets(sketched: DataFrame) -> DataFrame:
    """Return each `node` of each `bucket` with multiple distinct texts, plus its `size` and `pivot` (lowest node).

    Exact duplicates share all their buckets, so a pivot is always the canonical node for its text.
    """
    members = sketched.select(
        "node", F.hash("digest").alias("text"), explode("sketches").alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("size"),
        F.min("node").alias("pivot"),
        (F.min("text") != F.max("text")).alias("is_mixed"),
    )
    buckets = materialize(bucket_stats.where("is_mixed").drop("is_mixed"), "buckets")
    prefiltered = prefilter_by_keys(
        members.drop("text"), buckets, "bucket", min_ratio=0
    )
    return materialize(
        lookup_join(
            prefiltered, buckets, ["bucket"], key_source=buckets, key_count="size"
        ),
        "bucket-members",
    )


def _fetch_words(sketched: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join word hashes (`words`) and word counts (`length`) onto `wanted` by document `key`."""
    fetched = attach_texts(
        materialize(wanted, "wanted-nodes"), sketched, stored_as=["words", "length"]
    )
    return materialize(fetched.dropDuplicates(["key"]).drop("key"), "words")


def _find_overlapping_nodes(
    sketched: DataFrame, labels: DataFrame, similarity: float
) -> DataFrame:
    """Run `find_overlapping_texts` on all nodes. Most are their own label, so their words are read without a join."""
    merged_nodes = sketched.select("node").join(
        labels.where("label = node"), "node", "left_anti"
    )
    bloom = materialize(build_bloom_filter(merged_nodes, "node"), "absorbed-nodes")
    _, unmerged = split_by_bloom_filter(
        sketched.selectExpr("node", "node AS label", "words", "length"), bloom, "node"
    )
    possibly_merged, _ = split_by_bloom_filter(labels, bloom, "node")
    fetched = _fetch_words(sketched, possibly_merged)
    overlapping = find_overlapping_texts(unmerged.unionByName(fetched), similarity)
    release_materialized(fetched)
    return overlapping


@keeps_only_result
def _follow_pivots(
    sketched: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign each node a `label`, shared with the most frequent pivot of its buckets if the two are similar."""

    @arrow_udf("boolean")
    def is_similar(node_words: pa.Array, pivot_words: pa.Array) -> pa.Array:
        pairs = zip(word_sequences(node_words), word_sequences(pivot_words))
        return pa.array([likeness.holds(*pair) for pair in pairs], pa.bool_())

    pivot_counts = (
        _find_candidate_buckets(sketched)
        .groupBy("node", expr("nullif(pivot, node) AS pivot"))
        .count()
    )
    best_pivots = pivot_counts.groupBy("node").agg(
        expr("max_by(pivot, struct(pivot IS NOT NULL, count, -pivot)) AS pivot")
    )
    words = _fetch_words(
        sketched, nodes.join(best_pivots, "node").select("key", "node", "pivot")
    )
    pivots = words.selectExpr("node AS pivot", "words AS pivot_words")
    pivot_pairs = lookup_join(words.where("pivot IS NOT NULL"), pivots, ["pivot"])
    label = (
        when(is_similar("words", "pivot_words"), col("pivot"))
        .otherwise(col("node"))
        .alias("label")
    )
    pivot_labels = materialize(pivot_pairs.select("node", label), "followed-pivots")
    relabelled = pivot_labels.where("label != node")
    chain_edges = relabelled.join(
        relabelled.selectExpr("label AS node").distinct(), "node", "left_semi"
    ).toDF("a", "b")
    labels = nodes.join(relabelled, "node", "left").selectExpr(
        "node", "key", "coalesce(label, node) AS label"
    )
    return _merge_labels(labels, chain_edges)


def _mixed_buckets(labelled: DataFrame, block_texts: int) -> DataFrame:
    """Return the buckets with multiple labels and at least one probe row (`seeks`), with their block counts.

    Blocks are counted separately for the main group, which needs no internal comparisons, and the remaining rows.
    The main group is the highest-weight label (`main_label`) or, if that is null, all non-probe rows.
    """

    def count_blocks(weight: Column) -> Column:
        return greatest(ceil(weight / block_texts), lit(1))

    label_stats = labelled.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight"),
        expr("sum(if(seeks, 0, weight)) AS passive"),
        F.max("seeks").alias("seeks"),
        count("*").alias("size"),
    )
    main_weight = greatest(F.max("weight"), F.sum("passive"))
    layouts = label_stats.groupBy("bucket").agg(
        count("*").alias("labels"),
        F.max("seeks").alias("is_sought"),
        F.sum("size").alias("size"),
        when(F.max("weight") >= F.sum("passive"), max_by("label", "weight")).alias(
            "main_label"
        ),
        count_blocks(main_weight).alias("main_blocks"),
        count_blocks(F.sum("weight") - main_weight).alias("other_blocks"),
    )
    return materialize(layouts.where("labels > 1 AND is_sought"), "mixed-buckets")


@keeps_only_result
def _link_labels(
    sketched: DataFrame, labels: DataFrame, likeness: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return enough edges (a, b) to connect any two labels that have a pair of similar texts."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(_tile_spanning_forest(tile, likeness), np.int64).reshape(-1, 2)
        return pa.table({"a": edges.min(axis=1), "b": edges.max(axis=1)})

    overlapping = _find_overlapping_nodes(sketched, labels, likeness.similarity)
    candidates = candidate_buckets(overlapping, likeness.similarity)
    node_tiers = candidates.groupBy("node").agg(collect_set("tier").alias("tiers"))
    words = overlapping.select("node", "words")
    refined = _screen(
        candidates, words.join(node_tiers, "node"), likeness.similarity, block_texts
    )
    tiles = _assign_tiles(
        refined, prefilter_by_keys(words, refined, "node"), ["node"], block_texts
    )
    return (
        tiles.groupBy("bucket", "low", "high")
        .applyInArrow(find_tile_edges, "a long, b long")
        .distinct()
    )


@keeps_only_result
def _screen(
    candidates: DataFrame, words: DataFrame, similarity: float, block_texts: int
) -> DataFrame:
    """Build smaller buckets that retain every candidate pair not ruled out by its word bitmaps."""

    @arrow_udf("binary")
    def build_bitmaps(words: pa.Array, tiers: pa.Array) -> pa.Array:
        bits = (
            BITS_PER_WORD * tier_midpoint_length(tier, similarity)
            for tier in tiers.to_pylist()
        )
        return pa.array(
            [word_bitmap(*args).tobytes() for args in zip(word_sequences(words), bits)],
            pa.binary(),
        )

    def prune_candidates(tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by(
            [(name, "ascending") for name in ("bucket", "low", "high", "block")]
        )
        bitmaps = np.frombuffer(
            b"".join(tiles["bitmap"].to_pylist()), np.uint64
        ).reshape(tiles.num_rows, -1)
        lengths = tiles["length"].to_numpy()
        labels = tiles["label"].to_numpy()
        rows, buckets = group_candidates(
            bitmaps, lengths, labels, *_comparison_ranges(tiles), similarity
        )
        return (
            tiles.select(["node", "label", "length", "seeks"])
            .take(rows)
            .append_column("bucket", pa.array(buckets))
        )

    words_by_tier = words.select("node", "words", explode("tiers").alias("tier"))
    bitmaps = words_by_tier.select(
        "node", "tier", build_bitmaps("words", "tier").alias("bitmap")
    )
    # Most tiles are tiny, so batch many of them into each UDF call.
    batch_id = pmod(
        xxhash64("bucket", "low", "high"), get_shuffle_partitions(words.sparkSession)
    )
    batches = (
        _assign_tiles(candidates, bitmaps, ["node", "tier"], block_texts)
        .withColumn("lot", batch_id)
        .groupBy("tier", "lot")
    )
    refined = batches.applyInArrow(
        prune_candidates,
        "node long, label long, length int, seeks boolean, bucket long",
    )
    return refined.groupBy("bucket", "node", "label", "length").agg(
        F.max("seeks").alias("seeks")
    )


def _comparison_ranges(tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the [start, end) range of later rows to compare with each row. Rows must be sorted by tile and block."""

    def find_group_ends(*cols: str) -> np.ndarray:
        group_ids = lengths_to_offsets(
            np.any([np.diff(tiles[name].to_numpy()) != 0 for name in cols], axis=0)
        )
        return group_ids.searchsorted(group_ids, "right")

    is_single_block = tiles["low"].to_numpy() == tiles["high"].to_numpy()
    starts = np.where(
        is_single_block,
        np.arange(tiles.num_rows) + 1,
        find_group_ends("bucket", "low", "high", "block"),
    )
    return starts, find_group_ends("bucket", "low", "high")


def _assign_tiles(
    members: DataFrame, payloads: DataFrame, join_keys: list[str], block_texts: int
) -> DataFrame:
    """Join mixed-bucket members to their payloads and replicate them to each tile (`low`, `high`) of their `block`."""
    weighted = members.withColumn("weight", 1 + col("length") / WORDS_PER_TEXT)
    mixed_buckets = _mixed_buckets(weighted, block_texts)

    # A bucket's main group gets dedicated blocks, which never need to be compared with each other.
    is_main = expr("coalesce(label = main_label, NOT seeks)")
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    node_hash = xxhash64("node")
    block = when(is_main, other_blocks + pmod(node_hash, main_blocks)).otherwise(
        pmod(node_hash, other_blocks)
    )
    n_tiles = when(is_main, other_blocks).otherwise(other_blocks + main_blocks)
    return (
        lookup_join(
            weighted,
            mixed_buckets,
            ["bucket"],
            key_source=mixed_buckets,
            key_count="size",
        )
        .select(*members.columns, block.alias("block"), n_tiles.alias("partners"))
        .join(payloads, join_keys)
        .withColumn("partner", explode(sequence(lit(0), col("partners") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner", "partners")
    )


def _tile_spanning_forest(
    tile: pa.Table, likeness: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return a spanning forest of the labels connected by similar texts across two blocks, or within a single block."""
    low, high = (tile[name][0].as_py() for name in ("low", "high"))
    block_ids = tile["block"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    words = word_sequences(tile["words"])
    right_rows = np.flatnonzero(block_ids == high)
    bounds, edges = None, []
    for left in np.flatnonzero(block_ids == low):
        candidates = right_rows[right_rows > left] if low == high else right_rows
        candidates = candidates[labels[candidates] != labels[left]]
        if not len(candidates):
            continue
        bounds = bounds or DistanceBounds(words)
        for right in bounds.possibly_similar(
            left, candidates, likeness.similarity
        ).tolist():
            if labels[left] != labels[right] and likeness.holds(
                words[left], words[right]
            ):
                edges.append((labels[left], labels[right]))
                labels[labels == max(edges[-1])] = min(edges[-1])
    return edges


def _merge_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel each node with its label's connected component. The graph contains only labels, not all nodes."""
    joined = lookup_join(
        labels,
        connected_components(edges).toDF("label", "component"),
        ["label"],
        "left",
    )
    return joined.selectExpr("node", "key", "coalesce(component, label) AS label")


def _select_representatives(labels: DataFrame) -> DataFrame:
    """Map each node in a multi-node cluster to the cluster's lowest key (`leader`)."""
    clusters = materialize(labels, "classes")
    cluster_stats = clusters.groupBy("label").agg(
        F.min("key").alias("leader"), count("*").alias("size")
    )
    return materialize(
        lookup_join(clusters, cluster_stats.where("size > 1"), ["label"]).select(
            "node", "leader"
        ),
        "class-leaders",
    )
