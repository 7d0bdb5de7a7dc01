"""URL filter tests. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest

from linkfield.frames import create_small_dataframe
from linkfield.llm.url_filter import apply_url_rules
from tests.llm.corpus import with_conflicting_columns

RULES = [
    *(
        ("test", "/", "allow"),
        ("A.test", "/x", "block"),
        ("a.test", "/x/y/", "allow"),
        ("b.a.test", None, "block"),
    ),
    *(
        ("c.test", "/", "allow"),
        ("c.test", "/", "block"),
        ("c.test", "/", "block"),
        ("test", "/x/y", "allow"),
    ),
    *((None, "/", "block"), ("b.test", "/", None)),
]
RULE_SCHEMA = "host string, path string, verdict string"


def expected_verdict(url):
    host, path = (
        match.groups()
        if (match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(rule_host + (prefix or "")),
            len(rule_host),
            verdict,
            rule_host.lower() + (prefix or ""),
        )
        for rule_host, prefix, verdict in RULES
        if rule_host
        and verdict
        and f".{host}".endswith(f".{rule_host.lower()}")
        and path.startswith(prefix or "")
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("prefix_bytes", [4, 0])
def test_edge_case_urls_match_brute_force_despite_hash_prefix_collisions(
    spark, request, prefix_bytes
):
    if not prefix_bytes:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    urls = [
        None,
        "",
        "a.test/x",
        "://",
        "x://É.A.TEST/x?://b/",
        "x://a.test:80/x",
        "x://a.test./",
        "?x://c.test/",
    ]
    urls += ["x://" + "a." * 50_000 + "test" + "/x" * 50_000, "x://aa.test/x\n"]
    for _ in range(300):
        host = ".".join([*rng.choices("abcA", k=rng.randrange(4)), "test"])
        urls.append(
            f"http://{host}"
            + "".join(rng.choices(["/x", "/y", "/", "y", "?", "#"], k=rng.randrange(4)))
        )
    pages = [
        *enumerate(urls),
        (20, urls[20]),
        (20, urls[21]),
        (None, urls[22]),
        (None, None),
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, pages, "page_id bigint, url string")
    )
    verdicts_df = apply_url_rules(
        pages_df,
        create_small_dataframe(spark, RULES, RULE_SCHEMA),
        "block",
        prefix_bytes,
    )
    assert Counter(map(tuple, verdicts_df.collect())) == Counter(
        (page_id, *expected_verdict(url)) for page_id, url in pages
    )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_empty_rules_use_default_and_unknown_verdicts_are_rejected(spark):
    pages = create_small_dataframe(
        spark, [(1, "http://a.test/")], "page_id bigint, url string"
    )
    assert apply_url_rules(
        pages, create_small_dataframe(spark, [], RULE_SCHEMA)
    ).collect() == [(1, "a.test", "/", None, "allow")]
    with pytest.raises(ValueError, match="deny"):
        apply_url_rules(
            pages, create_small_dataframe(spark, [("test", "/", "deny")], RULE_SCHEMA)
        )
