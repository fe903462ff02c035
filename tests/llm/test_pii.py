"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

from claimstar.llm import jobs
from claimstar.llm.pii import find_pii, redact_pii, train_pii_model
from tests.llm.corpora import (
    documents,
    generate_random_words,
    make_edge_case_documents,
    prose,
    read_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def make_labelled_corpus(count, seed):
    """Yield (doc_id, text, PII spans) for texts that each contain one candidate phrase, which may or may not be PII."""
    rng = random.Random(seed)
    for doc_id in range(count):
        first_word, second_word = (
            word.title() for word in generate_random_words(2, rng.random())
        )
        local_phone = f"{rng.randint(200, 899)}-555-{rng.randint(1000, 9999)}"
        date_str = f"19{rng.randint(40, 99)}-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}"
        context, value, is_pii = rng.choice(
            [
                ("call me at ", local_phone, True),
                ("order number ", local_phone, False),
                ("born on ", date_str, True),
                ("printed on ", date_str, False),
                ("ssn ", f"{rng.randint(100, 600)}-12-{rng.randint(1000, 9999)}", True),
                ("", f"{rng.choice(['Anna', 'Pierre', 'Carlos'])} {first_word}", True),
                ("", f"Dr. {first_word}", True),
                ("signed ", f"{first_word} {second_word}", True),
                ("", f"{first_word} {second_word}", False),
                ("", f"Thomas {first_word} University", False),
                ("lives at ", f"{rng.randint(1, 999)} {first_word} Street", True),
                ("", f"{first_word.lower()} [at] example [dot] org", True),
                ("version ", f"10.{rng.randint(300, 999)}.2.1", False),
            ]
        )
        prefix = f"{prose(8, rng.random())} {context}"
        span = (len(prefix), len(prefix) + len(value))
        yield doc_id, f"{prefix}{value} {prose(8, rng.random())}", (
            {span} if is_pii else set()
        )


def test_certain_spans_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = [
        *"0012459",
        "25",
        "256",
        ".",
        ".",
        "1.2.",
        "-",
        " ",
        "+",
        "(",
        "@",
        "a.b",
        "_",
        "😀",
        "\n",
        "4242 4242",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(600)]
    rows += [
        *make_edge_case_documents(),
        (6, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 000.0255.00.1"),
        (7, "é a@b.org " * 5000),
    ]
    pii_rows = find_pii(with_conflicting_columns(documents(spark, rows))).collect()
    certain_spans = [
        (row.doc_id, [span[:3] for span in row.spans if span.certain])
        for row in pii_rows
    ]
    assert_same_rows(
        certain_spans, [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    )
    assert {
        span[0] for _, spans in certain_spans for span in spans
    } == REFERENCE_RULES.keys()


def test_long_runs_take_linear_time(spark):
    runs = "a" * 300_000 + " " + "7" * 300_000 + " +1" + " " * 300_000
    (row,) = find_pii(documents(spark, [(1, f"{runs}x@y.org 1.2.3.4 (at)")])).collect()
    assert [span[:2] for span in row.spans] == [
        ("email", len(runs)),
        ("ip", len(runs) + 8),
    ]


def test_accuracy_on_held_out_texts(spark):
    model = train_pii_model(
        documents(spark, [row[:2] for row in make_labelled_corpus(1000, seed=1)])
    )
    held_out = list(make_labelled_corpus(500, seed=2))
    pii_rows = find_pii(
        documents(spark, [row[:2] for row in held_out]), model
    ).collect()
    predicted = {
        (row.doc_id, span.start, span.end) for row in pii_rows for span in row.spans
    }
    expected = {(doc_id, *span) for doc_id, _, spans in held_out for span in spans}
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_redaction_changes_only_pii_spans(spark):
    rows = [
        *make_edge_case_documents(),
        (6, "é 😀 write x.y@example.org, or call +1 (555) 555-0100."),
        (7, "a@10.0.0.1 b"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    redacted = redact_pii(docs)
    assert redacted.columns == docs.columns
    expected = [
        *make_edge_case_documents(),
        (6, "é 😀 write [EMAIL], or call [PHONE]."),
        (7, "[EMAIL] b"),
    ]
    assert_same_rows(redacted.select("doc_id", "text").collect(), expected)


def test_empty_input(spark):
    assert (
        find_pii(documents(spark, [])).isEmpty()
        and redact_pii(documents(spark, [])).isEmpty()
    )


def test_job_matches_reference(spark, tables):
    def expected_report(text):
        spans = find_reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    rows = jobs.personal_data(spark, tables).collect()
    texts = dict(read_documents(tables))
    assert_same_rows(
        [row[:-1] for row in rows],
        [(doc_id, *expected_report(text)) for doc_id, text in texts.items()],
    )
    assert not any(row.spans for row in rows if not re.search(r"\d", texts[row.doc_id]))
