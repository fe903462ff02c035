"""Score document quality by combining votes from heuristic rules instead of requiring every rule to pass.

Each rule votes good or bad, or abstains. The label model estimates each rule's accuracy from their agreement, so a
single outlier signal does not reject an otherwise good document. All signals are computed per row, in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
)

from claimstar.llm.corpus import text_or_empty
from claimstar.llm.expressions import index_range, let
from claimstar.llm.label_model import LabelModel, count_patterns, fit_label_model, vote
from claimstar.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
PRIOR_ACCURACY = 0.85

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()

Rules = Callable[[], Mapping[str, Column]]


class QualityAssessment(NamedTuple):
    """Per-document quality results and the label model holding the estimated rule accuracies."""

    verdicts: DataFrame
    model: LabelModel


def default_rules() -> dict[str, Column]:
    """Return the default quality rules as vote expressions over the columns from `compute_signals`."""

    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(numerator, denominator)

    stop_word_ratio = ratio("n_stop_words", "n_words")
    letter_ratio = ratio("n_letters", "word_chars")
    sentence_ratio = ratio("n_sentence_ends", "n_words")
    return {
        "stop_words": vote(yes=stop_word_ratio >= 0.08, no=stop_word_ratio < 0.02),
        "sentences": vote(
            yes=sentence_ratio.between(1 / 60, 1 / 3),
            no=(sentence_ratio == 0) | (sentence_ratio > 0.5),
        ),
        "letters": vote(yes=letter_ratio >= 0.9, no=letter_ratio < 0.8),
        "letterless_words": vote(no=ratio("n_letterless_words", "n_words") > 0.2),
        "symbols": vote(no=ratio("n_symbols", "n_words") > 0.1),
        "capitals": vote(no=ratio("n_capitals", "n_letters") > 0.5),
        "word_length": vote(no=~ratio("word_chars", "n_words").between(3, 10)),
        "duplicate_lines": vote(no=ratio("n_dup_lines", "n_lines") > 0.3),
        "repeated_words": vote(no=ratio("n_repeat_words", "n_words") > 0.2),
    }


def compute_signals(docs: DataFrame) -> DataFrame:
    """Return each row as a `document` struct, plus the counts used by the rules. Words are split on ASCII whitespace.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words covered by
    trigrams that occur more than once, including their first occurrence.
    """
    text = text_or_empty()

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_signals(words: Column, lines: Column, word_chars: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": word_chars - count_matches(r"[^\p{L}\s\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_letterless_words": count_matches(r"(?:^|\s)[^\p{L}\s]++(?!\S)"),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "n_sentence_ends": count_matches(r"""[.!?]["')]?(?!\S)"""),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def signals_from_words(words: Column) -> Column:
        non_blank = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        char_count = length(concat_ws("", words))
        return let(
            non_blank,
            lambda lines: let(
                char_count, lambda word_chars: build_signals(words, lines, word_chars)
            ),
        )

    signals = let(regexp_extract_all(text, lit(r"\S++"), 0), signals_from_words)
    return docs.select(struct("*").alias("document"), inline(array(signals)))


def assess_quality(
    docs: DataFrame, rules: Rules = default_rules, min_probability: float = 0.5
) -> QualityAssessment:
    """Score each row, returning `doc_id`, its signals, `votes`, `base_failed`, the `quality` probability and `kept`.

    Text with under 50 words, or with over half of them in repeated trigrams, fails regardless of votes. So does null
    or empty text, whose counts are all 0. Any other row is kept if its probability reaches `min_probability`.
    Accuracies are estimated from all rows. Duplicate rows are each counted and scored. Empty input returns no rows.
    """
    return _score_documents(
        compute_signals(docs).select("document.doc_id", "*").drop("document"),
        rules(),
        min_probability,
    )


def drop_low_quality(
    docs: DataFrame, rules: Rules = default_rules, min_probability: float = 0.5
) -> DataFrame:
    """Return the full rows that pass `assess_quality`. Rows are materialized with their signals to avoid a shuffle."""
    return (
        _score_documents(compute_signals(docs), rules(), min_probability)
        .verdicts.where("kept")
        .select("document.*")
    )


def _score_documents(
    signals_df: DataFrame, votes: Mapping[str, Column], min_probability: float
) -> QualityAssessment:
    votes_df = materialize(signals_df, "quality-signals").withColumn(
        "votes", array(*votes.values())
    )
    model = fit_label_model(
        count_patterns(votes_df), dict.fromkeys(votes, PRIOR_ACCURACY)
    )
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    quality = model.probability(col("votes"))
    kept = ~base_failed & (quality >= min_probability)
    return QualityAssessment(
        votes_df.withColumns(
            {"base_failed": base_failed, "quality": quality, "kept": kept}
        ),
        model,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, so this takes O(n log n) time."""
    ngram_count = greatest(size(words) - (REPEAT_WINDOW - 1), lit(0))
    fields = [f"word{offset}" for offset in range(REPEAT_WINDOW)]
    shifted = [
        F.slice(words, offset + 1, ngram_count).alias(field)
        for offset, field in enumerate(fields)
    ]

    def count_covered_words(ngrams: Column) -> Column:
        def equals_next(index: Column) -> Column:
            is_equal = lit(True)
            for field in reversed(fields):
                is_equal &= ngrams[index][field] == ngrams[index + 1][field]
            return is_equal

        def positions(index: Column) -> Column:
            return array(
                *(
                    ngrams[index + step].at + offset
                    for step in (0, 1)
                    for offset in range(REPEAT_WINDOW)
                )
            )

        return size(
            array_distinct(
                flatten(
                    transform(
                        F.filter(index_range(ngram_count - 1), equals_next), positions
                    )
                )
            )
        )

    return let(
        sort_array(arrays_zip(*shifted, index_range(ngram_count).alias("at"))),
        count_covered_words,
    )
