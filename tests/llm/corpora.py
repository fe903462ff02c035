"""Small synthetic corpora for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from claimstar.llm.tokenizer import tokenizer_path
from claimstar.sources.tables import create_arrow_dataframe

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = """
    blob bucket candidates digest document group ids item kept key n_tokens node number path position rule seed shard
    size slot spans start votes words
""".split()

# Tokenizer edge cases: whitespace runs, combining marks, special tokens and scripts without spaces.
EDGE_CASE_TEXTS = [
    " ",
    "  leading and trailing  ",
    "tabs\tand\r\nline\n\n feeds \n x\x0b\x0c\x1c\x85 y",
    "It's they'RE we'll ''s 'd rock'n'roll",
    "no\u00a0 break\u2003 em\u2028 line\u3000 wide\u1680 ogham\u205f math \u202f\n",
    "e\u0301 \u0301 a\u0323\u0308 İstanbul ΟΔΟΣ Straße ǅ \u1100\u1161\u11a8",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endof",
    "日本語のテキスト、空白なし。中文 文本 😀😀 👩\u200d👩\u200d👧 \x00 \ufffd",
    "aaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!!!! 1234567890123 -----------",
]


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text) rows."""
    return create_arrow_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df):
    """Add extra columns, including ones with conflicting names, that the operators must ignore without failing."""
    extra_cols = {
        name: lit("extra")
        for name in [*CONFLICTING_COLUMNS, "with space"]
        if name not in df.columns
    }
    return df.withColumns(extra_cols | {"tags": create_map(lit("a"), lit(1))})


def generate_random_words(count, seed):
    """Generate `count` words from random syllables."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def prose(num_words, seed):
    """Generate synthetic text with stop words and full stops, so that it passes the quality rules."""
    words = generate_random_words(num_words, seed)
    words[::5] = random.Random(seed).choices(
        ["the", "of", "and", "to", "with"], k=len(words[::5])
    )
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


def make_edge_case_documents(long_doc_words=30_000):
    """Build rows covering null IDs and texts, empty and very long texts, a duplicate row and a duplicate ID."""
    duplicate_text = prose(80, 1)
    return [
        (None, prose(70, 2)),
        (1, None),
        (2, ""),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, prose(60, 3)),
        (4, prose(65, 4)),
        (5, prose(long_doc_words, 5)),
        (None, None),
    ]


def read_documents(folder):
    """Read the documents table in `folder` as (doc_id, text) tuples."""
    table = pq.read_table(f"{folder}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def load_reference_tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids
