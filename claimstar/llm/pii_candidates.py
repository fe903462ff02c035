"""Extract candidate PII spans from text. The patterns favour recall; labelers then vote on the matches."""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

CONTEXT_CHARS = 32
TITLES = "Dr|Herr|Frau|Miss|Mme|Mr|Mrs|Ms|Mx|Prof|Sr|Sra"


class CandidatePattern(NamedTuple):
    """A regex for one kind of PII. It runs only on texts that match `hint`, a cheap RE2 prefilter.

    Valid matches of a `core` pattern are always reported. All patterns run in linear time.
    """

    kind: str
    core: bool
    hint: str
    pattern: str


_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,24}+(?:-\p{Lu}\p{Ll}{1,24}+)?"

CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        True,
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidatePattern(
        "email",
        False,
        r"[\[(]at[\])]",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)++",
    ),
    CandidatePattern("ip", True, r"\d\.\d+\.\d", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CandidatePattern("card", True, r"(\d[ -]?){12}", r"[0-9](?:[ -]?[0-9]){11,}+"),
    CandidatePattern("phone", True, r"\+\d", r"\+[0-9][ ().0-9-]+[0-9]"),
    CandidatePattern(
        "phone",
        False,
        r"\d[ .-]\d{4}",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
    ),
    CandidatePattern(
        "national_id", False, r"\d[ .-]\d{4}", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"
    ),
    CandidatePattern(
        "birth_date",
        False,
        r"\d[-./]\d+[-./]\d",
        r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    ),
    CandidatePattern(
        "address", False, r"\d \p{Lu}", rf"\b[0-9]{{1,5}}(?: {_NAME_PATTERN}){{2,4}}\b"
    ),
    CandidatePattern(
        "name",
        False,
        rf"\p{{Lu}}\p{{Ll}}+ \p{{Lu}}\p{{Ll}}|({TITLES})\. \p{{Lu}}",
        rf"\b(?:(?:{TITLES})\.?|{_NAME_PATTERN})(?: (?!(?:{TITLES})\b){_NAME_PATTERN}){{1,2}}\b",
    ),
)

CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "core": pa.bool_(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value": pa.string(),
            "before": pa.string(),
            "after": pa.string(),
        }
    )
)


def extract_candidates(text: Column) -> Column:
    """Extract candidates and their context from non-null text, sorted by start, then in `CANDIDATE_PATTERNS` order."""

    @arrow_udf(from_arrow_type(CANDIDATES_TYPE))
    def extract_batch(texts: pa.Array) -> pa.Array:
        patterns_by_row: dict[int, list[CandidatePattern]] = {}
        for pattern in CANDIDATE_PATTERNS:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, pattern.hint)
            ).to_pylist():
                patterns_by_row.setdefault(row, []).append(pattern)
        candidates = {
            row: _match_candidates(texts[row].as_py(), patterns)
            for row, patterns in patterns_by_row.items()
        }
        return pa.array(
            [candidates.get(row, []) for row in range(len(texts))], CANDIDATES_TYPE
        )

    return extract_batch(text)


def _match_candidates(text: str, patterns: list[CandidatePattern]) -> list[tuple]:
    """Return matches with context, skipping non-core matches that are a suffix of the previous one of the same kind."""
    matches = [
        (match.span(), pattern)
        for pattern in patterns
        for match in regex.finditer(pattern.pattern, text)
    ]
    candidates, last_end_by_kind = [], {}
    for (start, end), pattern in sorted(matches, key=lambda match: match[0][0]):
        if pattern.core or end != last_end_by_kind.get(pattern.kind):
            last_end_by_kind[pattern.kind] = end
            before = text[max(0, start - CONTEXT_CHARS) : start]
            after = text[end : end + CONTEXT_CHARS]
            candidates.append(
                (pattern.kind, pattern.core, start, end, text[start:end], before, after)
            )
    return candidates
