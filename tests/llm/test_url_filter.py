import random
import re

import pytest

from claimstar.llm import jobs, jobs_sql
from claimstar.llm.url_filter import RULE_SCHEMA, classify_urls
from claimstar.sources.tables import create_arrow_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    settings,
)


def run_url_filter(spark, pages, rules=jobs.URL_RULES, **options):
    pages_df = with_conflicting_columns(
        create_arrow_dataframe(spark, pages, "page_id long, url string")
    )
    return classify_urls(
        pages_df, create_arrow_dataframe(spark, rules, RULE_SCHEMA), **options
    ).collect()


def test_job_matches_sql(spark, tables):
    assert_matches_sql(jobs.url_verdicts(spark, tables), tables, jobs_sql.URL_VERDICTS)


def test_verdicts_match_hand_computed_cases(spark):
    long_path = "/en/" + "x/" * 100_000
    long_host = "a." * 50_000 + "example.com"
    cases = [
        (
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://a.net/es", "a.net", "/es", None, "allow"),
        ("x://net/fr/y://z", "net", "/fr/y://z", "net/fr/", "block"),
        ("http://Ä.net:80/es/", "Ä.net:80", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            f"http://{long_host}{long_path}",
            long_host,
            long_path,
            "example.com/en/",
            "block",
        ),
    ]
    cases_with_ids = [
        *enumerate(cases),
        (0, cases[0]),
        (0, cases[1]),
        (None, cases[1]),
        (10, cases[10]),
    ]
    verdicts = run_url_filter(
        spark, [(page_id, case[0]) for page_id, case in cases_with_ids]
    )
    assert_same_rows(
        verdicts, [(page_id, *case[1:]) for page_id, case in cases_with_ids]
    )


@pytest.mark.parametrize("tuning", [{}, NO_BROADCAST_SETTINGS])
def test_many_rules_with_colliding_hash_prefixes_match_brute_force(spark, tuning):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(700)
    ]
    pages = [
        (i, "http://" + "".join(random_host_and_path() if i % 3 else ("a.b", "/x")))
        for i in range(600)
    ]
    expected = []
    for page_id, url in pages:
        host, path = re.match("http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
            for verdict, suffix, prefix in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, host, path, rule, verdict))
    with settings(spark, tuning):
        assert_same_rows(
            run_url_filter(spark, pages, rules, default="block", hash_prefix_bytes=1),
            expected,
        )


def test_edge_case_rules_and_empty_inputs(spark):
    rules = [
        ("block", "A.org", None),
        ("block", None, "/"),
        (None, "org", "/"),
        ("block", "", ""),
    ]
    verdicts = run_url_filter(
        spark, [(1, "http://a.org"), (2, "http://b.org/"), (3, None)], rules
    )
    assert sorted((row.page_id, row.verdict) for row in verdicts) == [
        (1, "block"),
        (2, "allow"),
        (3, "allow"),
    ]
    assert run_url_filter(spark, [(1, "http://a.org/")], []) == [
        (1, "a.org", "/", None, "allow")
    ]
    assert run_url_filter(spark, []) == []
