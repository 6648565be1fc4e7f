import random

import pytest

from ledgerloom.llm.queries import URL_RULES
from ledgerloom.llm.urls import PREFIX_BYTES, apply_url_rules, create_rule_table
from tests.builders import table, values
from tests.llm.corpora import in_order, get_physical_plan, with_clashing_columns


def pages(spark, rows):
    return with_clashing_columns(table(spark, "page_id long, url string", rows))


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://Shop.EXAMPLE.com/en/a?x=/y#z": (
            "shop.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com?next=http://a.net/es/": (
            "example.com",
            "",
            None,
            "undecided",
        ),
        "x://É.net/es/\n"
        + "a/" * 50_000: ("É.net", "/es/\n" + "a/" * 50_000, "net/es/", "block"),
        "http://a.net/es": ("a.net", "/es", None, "undecided"),
        "a.net/es/": ("", "", None, "undecided"),
        "": ("", "", None, "undecided"),
        None: ("", "", None, "undecided"),
    }
    verdicts_df = apply_url_rules(
        pages(spark, enumerate(expected)),
        create_rule_table(spark, URL_RULES),
        default="undecided",
    )
    assert [row[1:] for row in values(verdicts_df)] == list(expected.values())


@pytest.mark.parametrize("prefix_bytes", [PREFIX_BYTES, 1], ids=["usual", "colliding"])
def test_verdicts_match_brute_force_on_large_rule_set(spark, configure, prefix_bytes):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(14)

    def generate_host_and_path(max_length):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_length))
        )
        return host, "/"[: rng.randrange(9)] and "/" + "".join(
            rng.choices("ab/", k=rng.randrange(max_length))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4)) for _ in range(400)
    ]
    urls = [generate_host_and_path(6) for _ in range(300)]

    def evaluate_rules(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), rule[0], len(rule[1])),
            default=None,
        )
        return (
            (best_rule[1] + best_rule[2], best_rule[0])
            if best_rule
            else (None, "allow")
        )

    pages_df = pages(spark, enumerate(f"http://{host}{path}" for host, path in urls))
    verdicts_df = apply_url_rules(
        pages_df, create_rule_table(spark, rules), prefix_bytes=prefix_bytes
    )
    assert "SortMergeJoin" in get_physical_plan(verdicts_df)
    assert values(verdicts_df) == [
        (page_id, *url, *evaluate_rules(*url)) for page_id, url in enumerate(urls)
    ]


def test_handles_edge_case_pages_and_rules(spark):
    rules = [
        ("allow", "A.org", "/"),
        ("block", "a.org", "/"),
        ("block", "b.org", None),
    ] * 2
    rules += [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "c.org", "/"),
        ("maybe", "c.org", "/"),
    ]
    rows = [
        (1, "http://a.org/"),
        (1, "http://a.org/"),
        (None, "http://b.org"),
        (None, None),
        (2, "http://c.org/"),
    ]
    verdicts_df = apply_url_rules(
        pages(spark, rows), with_clashing_columns(create_rule_table(spark, rules))
    )
    expected = [
        (1, "a.org/", "block"),
        (None, "b.org", "block"),
        (None, None, "allow"),
        (2, None, "allow"),
    ]
    assert values(verdicts_df, "page_id", "rule", "verdict") == in_order(expected)


def test_handles_empty_input(spark):
    assert apply_url_rules(
        pages(spark, []), create_rule_table(spark, URL_RULES)
    ).isEmpty()
    verdicts_df = apply_url_rules(
        pages(spark, [(1, "http://a.org/")]), create_rule_table(spark, [])
    )
    assert values(verdicts_df) == [(1, "a.org", "/", None, "allow")]
