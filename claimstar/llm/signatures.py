"""Blocking signatures: any two texts that meet an edit similarity threshold are guaranteed to share one.

Removing frequent words from two texts never increases their edit distance. Each edit breaks at most two of the
remaining bigrams, so if a text retains enough words, some of its bigrams appear in every similar text.

Words are bucketed into frequency grades. Each text *probes* with the bigrams at the lowest grade that retains enough
words, and *indexes* those of all lower grades, so in a similar pair the text with the lower grade finds the other. A
text that is mostly boilerplate probes with its rare unigrams instead, which every text indexes. Grades affect only the
number of false positives, never recall.

Unrelated texts occasionally share a bigram, and these collisions grow quadratically with corpus size. A count filter
that generates no candidate pairs therefore runs first: split each text into non-overlapping shingles. An edit breaks at
most one, so a text has no near-duplicate if more of its shingles are unique to it than the number of edits allowed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, floor, log, xxhash64

from claimstar.llm.alignment import max_edit_distance
from claimstar.llm.batches import lengths_to_offsets, split_text_batches, word_sequences
from claimstar.llm.corpus import join_narrow
from claimstar.llm.order_minhash import splitmix64_mix
from claimstar.operators.joins import prefilter_by_keys, union_all
from claimstar.sources.scratch import keeps_only_result, materialize

# Word frequencies are counted in a fixed-size hash table. Each grade is four times as frequent as the one below.
WORD_SLOTS = 2**20
RARE_GRADE = 2
# Each text gets enough probes to tolerate this many extra edits per word, so its most frequent ones can be dropped.
SPARE_EDITS = 0.05
# Approximate number of words whose signatures a task matches at a time.
WORDS_PER_PART = 2**20
# Above this word count, partitions are matched in several passes so their signatures are not all on disk at once.
WORDS_PER_PASS = 2**26
MAX_PASSES = 4
MAX_RUN_WORDS = 5

_SLICES = 16
_OWNER = np.dtype(
    [
        ("node", "i8"),
        ("shift", "i8"),
        ("length", "i4"),
        ("spare", "i4"),
        ("count", "i4"),
    ]
)
_MEMBER = ["crowd", "node", "label", "length", "spare"]
_MATCHES = (
    "crowd long, node long, label long, length int, spare int, size long, sought long"
)
_SHARED_RUNS = "node long, runs long"

_SignatureFn = Callable[[list[np.ndarray]], tuple[np.ndarray, ...]]


def find_overlapping_texts(labelled: DataFrame, similarity: float) -> DataFrame:
    """Return the rows that share enough shingles with differently labelled texts to be possible near-duplicates.

    `labelled` has one row per `node`, with its `label`, its word hashes in `words` and its word count in `length`.
    """
    # Start with the widest shingles of which a fifth survive the edits, as these rarely collide by chance. Bigrams do,
    # but less often among the few remaining texts, and they also rule out texts with a larger share of boilerplate.
    width = int(np.clip(0.8 * similarity / max(1 - similarity, 1e-6), 1, MAX_RUN_WORDS))
    candidates = _sharing_runs(labelled, width, similarity)
    return _sharing_runs(candidates, 2, similarity) if width > 2 else candidates


@keeps_only_result
def candidate_buckets(labelled: DataFrame, similarity: float) -> DataFrame:
    """Return `bucket`, `node`, `label` and `length` rows in which similar texts with different labels share a bucket.

    See `find_overlapping_texts` for the schema of `labelled`. Each bucket covers one length `tier`, and two of its
    texts need to be compared only if at least one of them is a probe (`seeks` is true).
    """
    grades = labelled.sparkSession.sparkContext.broadcast(
        _compute_word_grades(labelled)
    )
    collisions = _match_hash_partitions(
        labelled,
        lambda texts: compute_signatures(texts, grades.value, similarity),
        lambda part: _aggregate_collisions(part, similarity),
        _MATCHES,
    )
    member_stats = collisions.groupBy(*_MEMBER).agg(
        F.max("size").alias("size"), F.sum("sought").alias("sought")
    )
    cumulative_probes = F.sum("sought").over(
        Window.partitionBy("node").orderBy(desc("size"), "crowd")
    )
    is_probe = (col("sought") > 0) & (cumulative_probes > col("spare"))

    # Similar texts fall in the same or adjacent length tiers.
    tier = floor(log(tier_midpoint_length(1, similarity), "length"))
    members = member_stats.withColumn("seeks", is_probe).withColumn(
        "tier", explode(array(tier, tier + 1))
    )
    return members.select(
        xxhash64("crowd", "tier").alias("bucket"),
        "tier",
        "node",
        "label",
        "length",
        "seeks",
    )


def tier_midpoint_length(tier: int, similarity: float) -> float:
    """Return a tier's midpoint length. Tier spacing slightly exceeds the maximum length ratio of similar texts."""
    return (1.05 / similarity) ** tier


def compute_shingles(texts: list[np.ndarray], width: int) -> tuple[np.ndarray, ...]:
    """Return all `width`-word shingles in the `compute_signatures` format. The non-overlapping ones are the probes."""
    lengths = np.array([len(text) for text in texts])
    text_idx = np.repeat(np.arange(len(texts)), lengths)
    positions = np.arange(len(text_idx)) - lengths_to_offsets(lengths)[text_idx]
    words = np.concatenate([*texts, np.zeros(width, np.uint32)])
    hashes = np.zeros(len(text_idx), np.uint64)
    for offset in range(width):
        hashes = splitmix64_mix(hashes + words[offset : offset + len(text_idx)])
    in_bounds = positions + width <= lengths[text_idx]
    return (
        hashes[in_bounds],
        text_idx[in_bounds],
        positions[in_bounds] % width == 0,
        np.zeros(len(texts), np.int32),
    )


def compute_signatures(
    texts: list[np.ndarray], grades: np.ndarray, similarity: float
) -> tuple[np.ndarray, ...]:
    """Return each signature's hash, text index and probe flag, plus the number of spare probes per text.

    For any two similar texts, one matches more of the other's probes than that text's spare count.
    """
    lengths = np.array([len(text) for text in texts])
    # Insert a sentinel with the lowest grade before each text and after the last.
    text_offsets = lengths_to_offsets(lengths)
    flat_words = np.concatenate(texts)
    words = np.insert(flat_words.astype(np.uint64), text_offsets, 0)
    word_grades = np.insert(grades[flat_words % len(grades)], text_offsets, -1)
    text_idx = np.append(np.repeat(np.arange(len(texts)), lengths + 1), len(texts) - 1)

    width = max(int(word_grades.max()), RARE_GRADE) + 2
    histogram = np.bincount(
        text_idx * width + word_grades + 1, minlength=len(texts) * width
    ).reshape(-1, width)[:, 1:]
    cum_counts = histogram.cumsum(axis=1)
    rows = np.arange(len(texts))
    max_edits = max_edit_distance(lengths, similarity)
    # A longer text may be more edits away, but the extra edits are insertions, which break only one bigram each.
    max_lost_bigrams = np.minimum(2 * max_edits + 1, lengths)
    min_words = np.minimum(
        max_lost_bigrams + 1 + np.int64(2 * SPARE_EDITS * lengths), lengths
    )
    probe_grade = (cum_counts >= min_words[:, None]).argmax(axis=1)
    if similarity < 0.5:
        # This many edits can break every bigram, but at least one unigram survives.
        rare_grade = width - 2
        use_unigrams = np.ones(len(texts), bool)
    else:
        rare_grade = RARE_GRADE
        has_boilerplate = (probe_grade > RARE_GRADE + 1) & (
            3 * histogram[rows, probe_grade] > lengths
        )
        use_unigrams = has_boilerplate & (cum_counts[:, rare_grade] > max_edits)
    spare_probes = np.where(
        use_unigrams,
        cum_counts[:, rare_grade] - max_edits - 1,
        cum_counts[rows, probe_grade] - max_lost_bigrams,
    )

    def hash_bigrams(
        positions: np.ndarray, mask: np.ndarray | bool, is_probe: bool
    ) -> tuple[np.ndarray, ...]:
        is_word = word_grades[positions] >= 0
        mask = mask & (is_word[:-1] | is_word[1:])
        left = positions[:-1][mask]
        right = positions[1:][mask]
        return (
            splitmix64_mix(words[left] << 32 | words[right]),
            text_idx[left],
            np.full(len(left), is_probe),
        )

    rare_idx = np.flatnonzero((word_grades >= 0) & (word_grades <= rare_grade))
    word_idx = np.flatnonzero(
        word_grades <= np.where(use_unigrams, -1, probe_grade)[text_idx]
    )
    signatures = [
        (
            splitmix64_mix(~words[rare_idx]),
            text_idx[rare_idx],
            use_unigrams[text_idx[rare_idx]],
        ),
        hash_bigrams(word_idx, True, True),
    ]
    for cutoff_grade in range(probe_grade.max(), 0, -1):
        below_cutoff = np.flatnonzero(word_grades[word_idx] < cutoff_grade)
        word_idx = word_idx[below_cutoff]
        signatures.append(hash_bigrams(word_idx, np.diff(below_cutoff) > 1, False))
    return *map(np.concatenate, zip(*signatures)), spare_probes


@keeps_only_result
def _sharing_runs(labelled: DataFrame, width: int, similarity: float) -> DataFrame:
    """Keep rows whose `width`-word shingles also occur under other labels, except for as many as edits can break."""
    shared_counts = _match_hash_partitions(
        labelled,
        lambda texts: compute_shingles(texts, width),
        lambda part: _count_shared_shingles(part, similarity),
        _SHARED_RUNS,
    )
    deficits = labelled.select(
        "node", (-_min_shared_shingles(width, similarity)).alias("runs")
    )
    candidates = (
        shared_counts.unionByName(deficits)
        .groupBy("node")
        .agg(F.sum("runs").alias("runs"))
        .where("runs >= 0")
    )
    nodes = materialize(candidates.select("node"), "overlapping-nodes")
    return join_narrow(
        prefilter_by_keys(labelled, nodes, "node"), nodes, "node", "left_semi"
    )


def _min_shared_shingles(width: int, similarity: float) -> Column:
    """Return the minimum number of shingles that a text of a given `length` shares with any similar text."""
    max_edits = col("length") * (1 - similarity) + 2e-6
    # A longer text may be more edits away. The extra edits are insertions, which can break any shingle but a unigram.
    return floor(col("length") / width) - floor(
        max_edits / similarity if width > 1 else max_edits
    )


def _compute_word_grades(labelled: DataFrame) -> np.ndarray:
    """Return the frequency grade of each slot in the word hash table."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_SLOTS, np.int64)
        for batch in split_text_batches(batches, column="words"):
            counts += np.bincount(
                np.concatenate(word_sequences(batch["words"])) % WORD_SLOTS,
                minlength=WORD_SLOTS,
            )
        yield pa.record_batch(
            {
                "slice": range(_SLICES),
                "counts": list(map(_to_byte_planes, np.split(counts, _SLICES))),
            }
        )

    def assign_grades(rows: pa.Table) -> pa.Table:
        counts = sum(
            _from_byte_planes(planes, np.dtype(np.int64)) for planes in rows["counts"]
        )
        grades = (np.log2(counts.clip(1)) // 2).astype(np.int8)
        return pa.table({"slice": rows["slice"][:1], "grades": [grades.tobytes()]})

    partial_counts = labelled.select("words").mapInArrow(
        count_words, "slice long, counts binary"
    )
    slices = sorted(
        partial_counts.groupBy("slice")
        .applyInArrow(assign_grades, "slice long, grades binary")
        .collect()
    )
    return np.frombuffer(b"".join(row.grades for row in slices), np.int8)


def _match_hash_partitions(
    labelled: DataFrame,
    signature_fn: _SignatureFn,
    match: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Compute signatures with `signature_fn`, partition them by hash, and apply `match` to each partition."""
    total_words = labelled.agg(F.sum("length")).first()[0] or 0
    n_passes = min(1 + total_words // WORDS_PER_PASS, MAX_PASSES)
    n_partitions = max(
        labelled.sparkSession.sparkContext.defaultParallelism,
        total_words // WORDS_PER_PART,
    )
    packed_dfs = (
        _pack_signatures(labelled, signature_fn, range(i, n_partitions, n_passes))
        for i in range(n_passes)
    )
    *earlier_passes, last_pass = (
        df.groupBy("part").applyInArrow(match, schema) for df in packed_dfs
    )
    return union_all(
        [*(materialize(df, "matches") for df in earlier_passes), last_pass]
    )


def _pack_signatures(
    labelled: DataFrame, signature_fn: _SignatureFn, partitions: range
) -> DataFrame:
    """Pack signatures into one row per batch and hash partition. A row per signature would exceed the corpus size."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 2 * 1024**2, "words"):
            texts = word_sequences(batch["words"])
            hashes, text_idx, is_probe, spare_probes = signature_fn(texts)
            partition_ids = (hashes >> 32).astype(np.uint32) % partitions.stop
            selected_idx = np.flatnonzero(
                partition_ids % partitions.step == partitions.start
            )
            if not len(selected_idx):
                continue
            group_keys = (
                partition_ids[selected_idx].astype(np.int64) * len(texts)
                + text_idx[selected_idx]
            )
            order = selected_idx[group_keys.argsort()]
            codes = (hashes.astype(np.uint32) << 1 | is_probe)[order]
            group_keys, counts = np.unique(group_keys, return_counts=True)
            partition_ids, text_idx = np.divmod(group_keys, len(texts))

            nodes = batch["node"].to_numpy()
            lengths = np.array(list(map(len, texts)))
            fields = nodes, batch["label"].to_numpy() - nodes, lengths, spare_probes
            text_meta = np.asarray(
                np.rec.fromarrays(
                    [*(field[text_idx] for field in fields), counts], _OWNER
                )
            )
            distinct_partitions, starts = np.unique(partition_ids, return_index=True)
            bounds = np.append(starts, len(partition_ids))
            yield pa.record_batch(
                {
                    "part": distinct_partitions,
                    "owners": [
                        _to_byte_planes(text_meta[start:stop])
                        for start, stop in pairwise(bounds)
                    ],
                    "codes": [
                        codes[start:stop].tobytes()
                        for start, stop in pairwise(lengths_to_offsets(counts)[bounds])
                    ],
                }
            )

    return labelled.select("node", "label", "words").mapInArrow(
        pack_batches, "part long, owners binary, codes binary"
    )


def _find_signature_collisions(
    part: pa.Table, similarity: float
) -> tuple[np.ndarray, ...]:
    """Find signatures shared by texts of similar length and different labels, where at least one uses it as a probe.

    Returns one entry per signature and text: the text's metadata, the hash, its probe count, and the number of texts.
    """
    text_meta = np.concatenate(
        [_from_byte_planes(planes, _OWNER) for planes in part["owners"]], dtype=_OWNER
    )
    codes = np.concatenate(
        [np.frombuffer(blob.as_buffer(), np.uint32) for blob in part["codes"]]
    )
    order = codes.argsort()
    is_duplicate = np.diff(codes[order] >> 1) == 0
    order = order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    text_idx = np.repeat(np.arange(len(text_meta), dtype=np.int32), text_meta["count"])[
        order
    ]
    codes = codes[order]
    length_order = text_meta["length"].argsort()
    postings = (codes >> 1).astype(np.int64) << 32 | length_order.argsort()[text_idx]
    postings, posting_idx = np.unique(postings, return_inverse=True)
    text_meta = text_meta[length_order[postings & 0xFFFFFFFF]]
    signatures = postings >> 32
    probe_counts = np.bincount(posting_idx[codes & 1 == 1], minlength=len(postings))

    lengths = text_meta["length"]
    labels = text_meta["node"] + text_meta["shift"]
    sort_keys = signatures << 32 | lengths
    max_lengths = np.minimum(np.ceil(lengths / similarity), 2**31).astype(np.int64)
    start = sort_keys.searchsorted(sort_keys - max_edit_distance(lengths, similarity))
    stop = sort_keys.searchsorted(signatures << 32 | max_lengths, "right")
    cum_probes = lengths_to_offsets(probe_counts)
    cum_label_changes = lengths_to_offsets(np.diff(labels) != 0)
    is_collision = (cum_probes[stop] > cum_probes[start]) & (
        cum_label_changes[stop - 1] > cum_label_changes[start]
    )
    return (
        text_meta[is_collision],
        signatures[is_collision],
        probe_counts[is_collision],
        (stop - start)[is_collision],
    )


def _count_shared_shingles(part: pa.Table, similarity: float) -> pa.Table:
    """Count each node's probe shingles that also occur in a text with a different label, as `runs`."""
    text_meta, _, probe_counts, _ = _find_signature_collisions(part, similarity)
    nodes, shingle_counts = np.unique(
        np.repeat(text_meta["node"], probe_counts), return_counts=True
    )
    return pa.table({"node": nodes, "runs": shingle_counts})


def _aggregate_collisions(part: pa.Table, similarity: float) -> pa.Table:
    """Aggregate each text's collisions by `crowd`, a key that groups signatures shared by roughly the same texts."""
    text_meta, signatures, probe_counts, collision_sizes = _find_signature_collisions(
        part, similarity
    )
    labels = text_meta["node"] + text_meta["shift"]
    _, starts, group_sizes = np.unique(
        signatures, return_index=True, return_counts=True
    )
    min_labels, max_labels = (
        ufunc.reduceat(labels, starts).view(np.uint64)
        for ufunc in (np.minimum, np.maximum)
    )
    collisions = pa.table(
        {
            "crowd": np.repeat(
                (splitmix64_mix(min_labels) + max_labels).view(np.int64), group_sizes
            ),
            "node": text_meta["node"].copy(),
            "label": labels,
            "length": text_meta["length"].copy(),
            "spare": text_meta["spare"].copy(),
            "size": collision_sizes,
            "sought": probe_counts,
        }
    )
    aggregated = collisions.group_by(_MEMBER, use_threads=False).aggregate(
        [("size", "max"), ("sought", "sum")]
    )
    return aggregated.rename_columns({"size_max": "size", "sought_sum": "sought"})


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Serialize values grouped by byte position (byte stream split), which compresses far better in a shuffle."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_byte_planes(planes: pa.BinaryScalar, dtype: np.dtype) -> np.ndarray:
    return (
        np.frombuffer(planes.as_buffer(), np.uint8)
        .reshape(dtype.itemsize, -1)
        .T.ravel()
        .view(dtype)
    )
