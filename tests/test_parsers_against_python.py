"""Test type conversions and CSV parsing against regex-free Python reference parsers. Malformed inputs are synthetic."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from itertools import product

from claimstar.functions import parsing
from claimstar.schema import MONEY, TEXT, Table
from claimstar.sources.csv_text import parse_lines
from claimstar.sources.tables import create_arrow_dataframe
from tests.support import sort_rows, collect_sorted_rows


def is_digits(text):
    return text.isascii() and text.isdigit()


def strip_sign(text):
    return text[1:] if text[:1] in ("+", "-") else text


def reference_parse_integer(text):
    return (
        int(text)
        if is_digits(strip_sign(text)) and -(2**63) <= int(text) < 2**63
        else None
    )


def reference_parse_money(text):
    if not is_digits(strip_sign(text).replace(".", "", 1)):
        return None
    amount = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=500))
    return amount if abs(amount) < 10**8 else None


def reference_parse_date(text):
    parts = text.split("-")
    if [len(part) for part in parts] != [4, 2, 2] or not all(map(is_digits, parts)):
        return None
    try:
        return date(*map(int, parts))
    except ValueError:
        return None


def reference_parse_fields(line):
    """Return the fields of a CSV line, or None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "plain" if state in ("start", "plain") else "quoted"
    return None if state == "quoted" else [field or None for field in fields]


def test_conversions_match_reference_on_fuzzed_values(spark):
    rng = random.Random(4)
    long_decimal = "0" * 40 + "7." + "9" * 45
    seed_values = [
        "2020-02-29",
        "0001-12-31",
        "-9223372036854775808",
        "99999999.995",
        "0.005",
        long_decimal,
        "",
    ]
    fuzzed_values = set()
    for _ in range(30_000):
        characters = list(rng.choice(seed_values))
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(characters) + 1)
            characters[position : position + rng.randrange(2)] = rng.choice(
                [*"0123456789+-.,eEdT \t\r\n\0٣", ""]
            )
        fuzzed_values.add("".join(characters))
    converted = create_arrow_dataframe(spark, zip(fuzzed_values), "x string").select(
        "x",
        parsing.parse_integer("x"),
        parsing.parse_decimal("x", MONEY),
        parsing.parse_date("x"),
    )
    assert collect_sorted_rows(converted) == sort_rows(
        (
            text,
            reference_parse_integer(text),
            reference_parse_money(text),
            reference_parse_date(text),
        )
        for text in fuzzed_values
    )


def test_csv_parser_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(1, 8)
        for characters in product('",a\r', repeat=length)
    ]
    parsed = parse_lines(
        create_arrow_dataframe(spark, zip(lines), "line_text string"),
        Table("pair", dict.fromkeys("ab", TEXT)),
    )
    expected = [
        (
            (line, False, *fields)
            if len(fields := reference_parse_fields(line) or ()) == 2
            else (line, True, None, None)
        )
        for line in lines
    ]
    assert collect_sorted_rows(parsed) == sort_rows(expected)
