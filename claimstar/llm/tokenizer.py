"""Load `tokenizers` definitions and encode text with a cache, so each distinct word is tokenized only once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from claimstar.llm.batches import build_token_lists, concat_lists, lengths_to_offsets
from claimstar.sources import files

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
WORD_CACHE_BYTES = 48 * 1024**2
CHARS_PER_CALL = 2048

WordEncoder = Callable[[list[str]], pa.ListArray]

# Detects tokenizers that merge trailing whitespace or add a prefix space: they encode this differently word by word.
_PROBE_TEXT = "It's 12345 o'clock...\n\n  (Yes!) \r\n\tnaïve, ok?\nend  "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return f"{folder or os.environ[TOKENIZER_FOLDER_VARIABLE]}/{name}"


def read_definition(spark: SparkSession, path: str) -> str:
    """Read a tokenizer's JSON from a local file or any URL that Spark supports. Executors never need the file.

    The tokenizer is rejected unless it ends a token at every `split_words` boundary, as typical word-splitting BPEs do.
    """
    definition = (
        files.read_text(spark, path)
        if "://" in path
        else Path(path).read_text(encoding="utf-8")
    )
    tokenizer = load_tokenizer(definition)
    word_by_word_ids = (
        WordCache(build_library_encoder(definition))
        .encode(pa.array([_PROBE_TEXT]))[0]
        .as_py()
    )
    has_cross_word_tokens = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or len(split_words(pa.array([f"x{token.content}"]))[0]) > 1
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        has_cross_word_tokens
        or word_by_word_ids
        != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"the tokens of {path} can reach across white space or punctuation"
        )
    return definition


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a `Tokenizer` with truncation, padding and offset trimming disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    return tokenizer


def build_library_encoder(definition: str) -> WordEncoder:
    """Build a `tokenizers`-backed encoder that encodes each word independently, without adding special tokens."""
    tokenizer = load_tokenizer(definition)

    def encode_words(words: list[str]) -> pa.ListArray:
        ids, end_offsets, base_offset = array("i"), array("q"), 0
        for chunk in _join_words_at_whitespace(words):
            encoding = tokenizer.encode(chunk, add_special_tokens=False)
            ids.extend(encoding.ids)
            end_offsets.extend([base_offset + end for _, end in encoding.offsets])
            base_offset += len(chunk)
        return build_token_lists(
            np.searchsorted(
                end_offsets, lengths_to_offsets(list(map(len, words))), side="right"
            ),
            np.asarray(ids),
        )

    return encode_words


def cache_per_worker(
    spark: SparkSession, definition: str, factory: Callable[[str], object]
) -> Callable[[], object]:
    """Broadcast `definition` and return a getter that lazily calls `factory` on it once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> object:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["definition"])
        return state["built"]

    return get_or_create


class WordCache:
    """Encodes texts word by word, caching each word's token ids until the cache reaches `max_bytes`."""

    def __init__(
        self, encode_words: WordEncoder, max_bytes: int = WORD_CACHE_BYTES
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        words, text_offsets = split_words(texts)
        dict_array = words.dictionary_encode()
        cache_to_dict_idx = pc.index_in(self._words, value_set=dict_array.dictionary)
        hit_idx = cache_to_dict_idx.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(dict_array.dictionary)), hit_idx)
        new_words = dict_array.dictionary.take(miss_idx)
        new_ids = self._encode_words(new_words.to_pylist())
        ids = pa.concat_arrays(
            [self._ids.filter(cache_to_dict_idx.is_valid()), new_ids]
        )

        if (
            sum(arr.nbytes for arr in (self._words, self._ids, new_words, new_ids))
            <= self._max_bytes
        ):
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return concat_lists(
            ids.take(np.append(hit_idx, miss_idx).argsort()).take(dict_array.indices),
            text_offsets,
        )


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts where whitespace begins and where punctuation follows a letter. The split is lossless and zero-copy.

    Returns the words, and the index of each text's first word followed by the total word count.
    """
    texts = texts.cast(pa.string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    utf8_bytes = np.frombuffer(data, np.uint8)

    # Guaranteed non-whitespace: printable ASCII, two-byte characters from U+00C0, and three-byte ones from U+4000.
    is_non_space = (utf8_bytes > 0x20) & (utf8_bytes < 0x80)
    is_non_space[1:] |= utf8_bytes[:-1] >= 0xC3
    is_non_space[2:] |= utf8_bytes[:-2] >= 0xE4
    is_letter = (utf8_bytes | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(utf8_bytes) + 1, bool)
    for preceding_mask, delimiters in ((is_non_space, b" \n"), (is_letter, b".,;:!?")):
        for delimiter in delimiters:
            is_boundary[1:-1] |= preceding_mask[:-1] & (utf8_bytes[1:] == delimiter)
    is_boundary[offsets] = True
    word_starts = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_starts) - 1, pa.py_buffer(word_starts), data
    )
    return words, np.searchsorted(word_starts, offsets)


def _join_words_at_whitespace(words: list[str]) -> Iterator[str]:
    """Concatenate words at whitespace boundaries, since `tokenizers` encodes one string faster than many short ones."""
    chunk = ""
    for word in words:
        if chunk and (
            len(chunk) > CHARS_PER_CALL or word[0] not in " \n" or chunk[-1].isspace()
        ):
            yield chunk
            chunk = ""
        chunk += word
    yield chunk
