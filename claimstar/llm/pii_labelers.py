"""Labeling functions that vote on whether a candidate span is PII, based on format, dictionary lookups and context."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from claimstar.llm.label_model import vote
from claimstar.llm.pii_candidates import TITLES

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = """
    Alice Ana Andrea Andreas Anna Anne Antonio Barbara Camille Carlos Carmen Charles Christine Claire Claudia Daniel
    David Elena Elizabeth Emily Emma Francisco Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John
    José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Manuel Maria Marie Mary María Michael Michel
    Miguel Monika Nathalie Nicolas Patricia Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan
    Susan Thomas Ursula William Wolfgang
"""
STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Terrace Way"
TOP_LEVEL_DOMAINS = "at au ca ch com de edu es eu fr gov info io it mx net nl org uk us"
# Words that mark a capitalised phrase as an organisation, a place or a title rather than a person.
IMPERSONAL_WORDS = """
    Bank City College Commons Company County Department Foundation General Hospital Inc Institute License Ltd National
    Public School States Street University
"""
# Prefixes of the major card networks and of international dialling codes.
CARD_PREFIXES = r"2[2-7]|3[04-9]|4|5[1-5]|6011|62|64[4-9]|65"
DIALLING_PREFIXES = r"\+[1-9]"

POSITIVE_KEYWORDS = {
    "email": "contact e-mail email mail mailto write",
    "ip": "client host ip logged login",
    "card": "amex card carte credit debit karte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "national_id": "insurance security ssn taxpayer",
    "birth_date": "birth birthday born dob geboren nacimiento naissance",
    "address": "address adresse dirección lives resides ship",
    "name": "dear name named patient regards signed sincerely",
}
NEGATIVE_KEYWORDS = (
    "build invoice isbn order part release section serial sku tracking version"
)


class Labeler(NamedTuple):
    """A labeling function (`vote`) and its prior accuracy (`belief`)."""

    vote: Callable[[Column], Column]
    belief: float


def is_certain(span: Column) -> Column:
    """Return whether a candidate is a valid match of a core pattern, and so is accepted regardless of votes."""
    validity_checks = {
        "email": lit(True),
        "ip": _is_ip(span.value),
        "card": _passes_luhn(span.value),
        "phone": _has_digit_count(span.value, 9, 15),
    }
    return span.core & _select_by_kind(span, validity_checks)


def _vote_well_formed(span: Column) -> Column:
    format_checks = {
        "email": span.value.rlike(r"[A-Za-z]{2}$"),
        "ip": _is_ip(span.value),
        "card": span.value.rlike(
            r"^(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{4,5})$"
        ),
        "phone": when(span.core, _has_digit_count(span.value, 9, 15)),
        "national_id": span.value.rlike(
            r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}$"
        ),
    }
    return _binary_vote(_select_by_kind(span, format_checks))


def _vote_phone_layout(span: Column) -> Column:
    """Vote for local phone formats. Many other numbers look alike, so this is weighted apart from stricter formats."""
    return vote(yes=(span.kind == "phone") & ~span.core)


def _vote_checksum(span: Column) -> Column:
    return _binary_vote(_select_by_kind(span, {"card": _passes_luhn(span.value)}))


def _vote_title_prefix(span: Column) -> Column:
    return vote(yes=(span.kind == "name") & span.value.rlike(rf"^(?:{TITLES})[. ]"))


def _vote_dictionary_match(span: Column) -> Column:
    required = {
        "name": when(
            _vote_title_prefix(span) == 0,
            span.value.rlike(_any_word_pattern(GIVEN_NAMES)),
        ),
        "address": span.value.rlike(_any_word_pattern(STREET_TYPES)),
    }
    positive_only = {
        "email": span.value.rlike(f"(?i){_any_word_pattern(TOP_LEVEL_DOMAINS)}$"),
        "phone": span.value.rlike(f"^{DIALLING_PREFIXES}"),
    }
    # A third of all numbers start with a valid card prefix, so only a mismatch is informative.
    negative_only = {"card": span.value.rlike(f"^(?:{CARD_PREFIXES})")}
    return vote(
        yes=_select_by_kind(span, required | positive_only),
        no=~_select_by_kind(span, required | negative_only),
    )


def _vote_non_person_name(span: Column) -> Column:
    return vote(
        no=(span.kind == "name") & span.value.rlike(_any_word_pattern(IMPERSONAL_WORDS))
    )


def _vote_positive_context(span: Column) -> Column:
    has_keyword = _select_by_kind(
        span,
        {
            kind: span.before.rlike(_preceding_keyword_pattern(words))
            for kind, words in POSITIVE_KEYWORDS.items()
        },
    )
    return vote(yes=has_keyword, no=~has_keyword & (span.kind == "birth_date"))


def _vote_negative_context(span: Column) -> Column:
    return vote(
        no=span.before.rlike(_preceding_keyword_pattern(NEGATIVE_KEYWORDS))
        & span.value.rlike(r"^[\d(+]")
    )


def _vote_embedded(span: Column) -> Column:
    return vote(
        no=span.before.rlike(r"[\p{L}\p{N}_]\z") | span.after.rlike(r"^[\p{L}\p{N}_]")
    )


LABELERS = {
    "well_formed": Labeler(_vote_well_formed, 0.85),
    "phone_layout": Labeler(_vote_phone_layout, 0.75),
    "checksum": Labeler(_vote_checksum, 0.95),
    "titled": Labeler(_vote_title_prefix, 0.95),
    "listed": Labeler(_vote_dictionary_match, 0.75),
    "impersonal": Labeler(_vote_non_person_name, 0.95),
    "cued": Labeler(_vote_positive_context, 0.95),
    "counter_cued": Labeler(_vote_negative_context, 0.95),
    "embedded": Labeler(_vote_embedded, 0.95),
}


def _select_by_kind(span: Column, values: Mapping[str, Column]) -> Column:
    """Return the value for the span's kind, or null if there is none."""
    return coalesce(*(when(span.kind == kind, value) for kind, value in values.items()))


def _binary_vote(condition: Column) -> Column:
    return vote(yes=condition, no=~condition)


def _any_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _preceding_keyword_pattern(words: str) -> str:
    """Build a regex matching context that ends with one of the keywords followed by at most two short words."""
    return rf"(?iu){_any_word_pattern(words)}(?:\W++\p{{L}}{{1,6}}+){{0,2}}\W*+\z"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return length(_extract_digits(value)).between(min_digits, max_digits)


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+(?:25[0-5]|2[0-4]\d|1?\d?\d?)$"),
    )


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    total = aggregate(terms, lit(0), lambda acc, x: acc + x)
    return when(_has_digit_count(value, 12, 19), total % 10 == 0).otherwise(False)
