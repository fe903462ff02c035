"""Packed binary files of token ids in document order, which a trainer can memory-map.

A token directory contains the data files in `segments`, and `index`, a Parquet table mapping each `file` to its `start`
offset in the global token stream. The index is written last, so its presence means the directory is complete. A segment
consists of little-endian 64-bit words:

    header          the magic bytes S8BTOKEN and the fields of `Header`
    doc ids         one per document
    doc offsets     the offset of each document's first token id, followed by the total id count
    block offsets   the offset of the first word of each 1,024-id block, followed by the total word count
    words           the Simple-8b encoded token ids
    trailer         the magic bytes S8B-END and a line feed

Segments are written one record per file with Spark's text writer, which passes bytes through unchanged. This reuses its
commit protocol on any storage, so a retried task leaves no partial or duplicate file. It also adds a `.txt` extension.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring, substring_index

from claimstar.llm.batches import (
    build_token_lists,
    lengths_to_offsets,
    split_text_batches,
)
from claimstar.llm.corpus import texts
from claimstar.llm.simple8b import BLOCK_IDS, pack, unpack
from claimstar.llm.tokenizer import (
    WordCache,
    build_library_encoder,
    cache_per_worker,
    read_definition,
)
from claimstar.operators.joins import lookup_join
from claimstar.operators.numbering import running_total
from claimstar.sources.scratch import release_materialized, materialize

MARK, TRAILER = b"S8BTOKEN", b"S8B-END\n"
IDS_PER_FILE = 2**24
IDS_PER_BATCH = 2**20


class Header(NamedTuple):
    """Segment metadata. Segments sort by `first_doc_id`, then `number`. Null doc ids come first within a segment."""

    first_doc_id: int
    number: int
    n_docs: int
    n_null_ids: int
    n_ids: int


HEADER_BYTES = len(MARK) + 8 * len(Header._fields)


class Segment:
    """A view over one segment file's bytes that can decode any range of documents."""

    def __init__(self, content: bytes | memoryview) -> None:
        if bytes(content[-len(TRAILER) :]) != TRAILER:
            raise ValueError("the token file is cut off")
        self.header = header = _read_header(content)
        section_sizes = [
            header.n_docs,
            header.n_docs + 1,
            -(-header.n_ids // BLOCK_IDS) + 1,
        ]
        body = np.frombuffer(content, "<i8", offset=HEADER_BYTES)[:-1]
        doc_ids, self.doc_offsets, self._block_offsets, words = np.split(
            body, np.cumsum(section_sizes)
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.arange(header.n_docs) < header.n_null_ids
        )
        self._words = words.view("<u8")

    def ids(self, start: int, stop: int) -> pa.ListArray:
        """Decode the token ids of the documents at positions `[start, stop)` in this segment."""
        offsets = self.doc_offsets[start : stop + 1]
        flat_ids = unpack(
            self._words, self._block_offsets, int(offsets[0]), int(offsets[-1])
        )
        return build_token_lists(offsets - offsets[0], flat_ids.astype(np.int32))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Encode each text with the tokenizer at `tokenizer_path`, append `end_id`, and write a new token directory.

    Documents are sorted by ascending `doc_id` (nulls first), then by text. A null or empty text encodes to `end_id`
    alone, and duplicate rows are preserved. A file rolls over after the document that brings it to `ids_per_file`.
    Empty input produces a directory with no documents. The write fails if the token directory already exists.
    """
    spark = docs.sparkSession
    get_cache = cache_per_worker(
        spark,
        read_definition(spark, tokenizer_path),
        lambda config: WordCache(build_library_encoder(config)),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            token_lists = get_cache().encode(batch["text"])
            offsets = token_lists.offsets.to_numpy()
            ids_with_eos = np.insert(token_lists.values.to_numpy(), offsets[1:], end_id)
            yield batch.drop_columns("text").append_column(
                "ids",
                build_token_lists(offsets + np.arange(len(offsets)), ids_with_eos),
            )

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_number, rows in enumerate(
            _group_batches_into_files(encode_batches(batches), ids_per_file)
        ):
            yield pa.record_batch(
                {
                    "content": pa.array(
                        [_serialize_segment(rows, segment_number)], pa.binary()
                    )
                }
            )

    sorted_docs = (
        texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    records = sorted_docs.mapInArrow(build_segments, "content binary").select(
        col("content").cast("string")
    )
    records.write.option("maxRecordsPerFile", 1).text(
        f"{path}/segments", compression="none", lineSep=TRAILER.decode()
    )
    _write_index(spark, path)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read a token directory as one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

    `start` is the document's offset in the global token stream. The checksum is over little-endian unsigned 32-bit ids.
    """

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(batch["file"], batch["content"]):
                for rows in _decode_documents(
                    Segment(memoryview(content.as_buffer())), file_name
                ):
                    yield rows if with_ids else rows.drop_columns("ids")

    columns = ["n_tokens", "ids_crc32", *(["ids"] if with_ids else [])]
    schema = "file string, doc_id long, offset long, n_tokens long, ids_crc32 long"
    decoded = _read_segments(spark, path).mapInArrow(
        decode_segments, schema + (", ids array<int>" if with_ids else "")
    )
    index = spark.read.parquet(f"{path}/index")
    with_offsets = lookup_join(
        decoded,
        index.select("file", "start"),
        ["file"],
        key_source=index,
        key_count="n_docs",
    )
    return with_offsets.select(
        "doc_id", (col("start") + col("offset")).alias("start"), *columns
    )


def _group_batches_into_files(
    batches: Iterator[pa.RecordBatch], ids_per_file: int
) -> Iterator[pa.Table]:
    buffered, remaining_capacity = [], ids_per_file
    for batch in batches:
        while batch.num_rows:
            end_offsets = np.cumsum(batch["ids"].value_lengths().to_numpy())
            n_rows = min(
                int(np.searchsorted(end_offsets, remaining_capacity)) + 1,
                batch.num_rows,
            )
            buffered.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_capacity = remaining_capacity - end_offsets[n_rows - 1]
            if remaining_capacity <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining_capacity = [], ids_per_file
    if buffered:
        yield pa.Table.from_batches(buffered)


def _serialize_segment(rows: pa.Table, segment_number: int) -> bytes:
    """Serialize a segment without its trailer, which the text writer appends as the line separator."""
    token_lists = rows["ids"].combine_chunks()
    doc_ids = rows["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    doc_offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    words, block_offsets = pack(token_lists.flatten().to_numpy())
    header = Header(
        doc_ids[0],
        segment_number,
        len(doc_ids),
        rows["doc_id"].null_count,
        doc_offsets[-1],
    )
    metadata = np.concatenate([header, doc_ids, doc_offsets, block_offsets]).astype(
        "<i8"
    )
    return b"".join([MARK, metadata.data, words.astype("<u8", copy=False).data])


def _read_header(content: bytes | memoryview) -> Header:
    if bytes(content[: len(MARK)]) != MARK:
        raise ValueError("not a token file")
    return Header(
        *np.frombuffer(content, "<i8", len(Header._fields), len(MARK)).tolist()
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    segment_files = (
        spark.read.format("binaryFile").load(f"{path}/segments").where("length > 0")
    )
    return segment_files.select(
        substring_index("path", "/", -1).alias("file"), "content"
    )


def _write_index(spark: SparkSession, path: str) -> None:
    def parse_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = [
                _read_header(raw_header)._asdict()
                for raw_header in batch["head"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(headers).append_column(
                "file", batch["file"]
            )

    raw_headers = _read_segments(spark, path).select(
        "file", substring("content", 1, HEADER_BYTES).alias("head")
    )
    schema = ", ".join(f"{field} long" for field in Header._fields) + ", file string"
    headers = materialize(
        raw_headers.mapInArrow(parse_headers, schema).withColumn("stream", lit(0)),
        "token-headers",
    )
    with_offsets = running_total(
        headers, "stream", ["first_doc_id", "number"], col("n_ids"), "end"
    )
    index = with_offsets.select(
        "file",
        "first_doc_id",
        "n_docs",
        (col("end") - col("n_ids")).alias("start"),
        "n_ids",
    )
    index.write.parquet(f"{path}/index")
    release_materialized(headers)


def _decode_documents(
    segment: Segment, file_name: pa.Scalar
) -> Iterator[pa.RecordBatch]:
    offsets = segment.doc_offsets
    batch_starts = np.searchsorted(offsets, np.arange(0, offsets[-1], IDS_PER_BATCH))
    for start, stop in pairwise(
        np.unique([*batch_starts, segment.header.n_docs]).tolist()
    ):
        token_lists = segment.ids(start, stop)
        flat_ids = token_lists.values.to_numpy().astype("<u4")
        checksums = [
            zlib.crc32(flat_ids[lo:hi])
            for lo, hi in pairwise(token_lists.offsets.to_pylist())
        ]
        yield pa.record_batch(
            {
                "file": pa.repeat(file_name, stop - start),
                "doc_id": segment.doc_ids[start:stop],
                "offset": offsets[start:stop],
                "n_tokens": np.diff(offsets[start : stop + 1]),
                "ids_crc32": pa.array(checksums, pa.int64()),
                "ids": token_lists,
            }
        )
