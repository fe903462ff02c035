"""Byte-pair encoding (BPE) and decoding that match the output of the `tokenizers` library.

The library only normalizes and pre-tokenizes the distinct words in each block of text; `pair_index` applies the merges.
No shuffle is required, and task memory is bounded by the block size and the word cache.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from claimstar.llm.batches import concat_lists, lengths_to_offsets, split_text_batches
from claimstar.llm.corpus import texts
from claimstar.llm.pair_index import MergeTable, merge_words
from claimstar.llm.tokenizer import (
    WordCache,
    load_tokenizer,
    cache_per_worker,
    read_definition,
)

DECODE_BATCH_SIZE = 1024


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decoded: bool = False
) -> DataFrame:
    """Tokenize each document's full text with the byte-level BPE at `tokenizer_path`, returning `doc_id` and `ids`.

    No special tokens are added, but any that appear in the text are mapped to their ids. If `decoded` is true, a
    `decoded` column holds the round-trip text. Null or empty text yields an empty list, duplicate rows are each
    encoded, and empty input yields empty output.
    """
    get_codec = _get_shared_codec(docs, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches):
            columns = {
                "doc_id": block["doc_id"],
                "ids": get_codec().encode(block["text"]),
            }
            yield pa.record_batch(
                columns
                | ({"decoded": get_codec().decode(columns["ids"])} if decoded else {})
            )

    return texts(docs).mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>" + (", decoded string" if decoded else ""),
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and the `decoded` text, including special tokens.

    Null and unknown ids are skipped, and a null list is treated as empty. If the tokenizer has no decoder, tokens are
    joined with spaces. Invalid UTF-8 sequences are replaced with U+FFFD.
    """
    get_codec = _get_shared_codec(encoded, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DECODE_BATCH_SIZE):
                block = batch.slice(start, DECODE_BATCH_SIZE)
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "decoded": get_codec().decode(block["ids"]),
                    }
                )

    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    return encoded.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, decoded string"
    )


def _get_shared_codec(df: DataFrame, tokenizer_path: str):
    definition = read_definition(df.sparkSession, tokenizer_path)
    _check_supported(json.loads(definition))
    return cache_per_worker(df.sparkSession, definition, BytePairCodec)


def _check_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or "ByteLevel" not in str(config["pre_tokenizer"])
    ):
        raise ValueError(
            f"only byte-level BPE models without {', '.join(unsupported_options)} are supported"
        )
    if (decoder and decoder["type"] != "ByteLevel") or any(
        token["normalized"] for token in config["added_tokens"]
    ):
        raise ValueError(
            "only the byte-level decoder, and added tokens that are matched as they are, are supported"
        )


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping. Printable bytes keep their code point; the rest count up from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    non_printable = sorted(set(range(256)) - printable)
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


class BytePairCodec:
    """A vectorized BPE codec, built from a tokenizer definition, that encodes and decodes one block of rows at a time."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        tokenizer = load_tokenizer(definition)
        vocabulary = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first_pattern or '(?!)'})")

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        alphabet = _byte_alphabet()
        self._inner_ids, self._final_ids = np.zeros(
            (2, ord(max(alphabet)) + 1), np.int32
        )
        for character in alphabet:
            self._inner_ids[ord(character)] = vocabulary[character]
            self._final_ids[ord(character)] = vocabulary[character + suffix]

        self._decodes_bytes = bool(config["decoder"])
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (vocabulary | self._added).items()
        }
        if self._decodes_bytes:
            byte_level_vocab = {
                token: token_id
                for token, token_id in vocabulary.items()
                if alphabet.keys() >= set(token)
            }
            id_to_bytes |= {
                token_id: bytes(map(alphabet.get, token))
                for token, token_id in byte_level_vocab.items()
            }
        self._tokens = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self._known = self._tokens.is_valid().to_numpy(zero_copy_only=False)
        self._cache = WordCache(self._encode_words)

    def encode(self, block: pa.Array) -> pa.ListArray:
        """Encode non-null texts into lists of token ids."""
        return self._cache.encode(block)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode non-null lists of token ids into texts."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        is_known = (ids >= 0) & self._known.take(ids, mode="clip")
        if not is_known.all():
            ids = ids[is_known]
            offsets = lengths_to_offsets(is_known)[offsets]
        tokens = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._tokens.take(ids)
        )
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(tokens, b"").to_pylist()
            ],
            pa.string(),
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        pre_tokens = []
        word_offsets = [0]
        added_ids_by_index = {}
        for word in words:
            for part in self._added_pattern.split(word):
                if part in self._added:
                    added_ids_by_index[len(pre_tokens)] = self._added[part]
                    pre_tokens.append("!")
                else:
                    pre_tokens += [
                        pre_token for pre_token, _ in self._split(self._normalize(part))
                    ]
            word_offsets.append(len(pre_tokens))

        offsets = lengths_to_offsets(list(map(len, pre_tokens)))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), np.uint16)
        symbols = self._inner_ids[code_points]
        symbols[offsets[1:] - 1] = self._final_ids[code_points[offsets[1:] - 1]]
        # Each added token is a single-symbol pre-token; replace its "!" placeholder with the token id.
        symbols[offsets[list(added_ids_by_index)]] = list(added_ids_by_index.values())
        return concat_lists(
            merge_words(symbols, offsets, self._merges), np.array(word_offsets)
        )
