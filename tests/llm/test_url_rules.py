import random
import re

from pricetide.llm.url_rules import apply_url_rules
from tests.frames import make_df, rows_of
from tests.work import output_rows_per_task

PAGES = "page_id BIGINT, url STRING"
RULES = "host STRING, path STRING, verdict STRING"


def brute_force_url_verdict(url: str, rules: list[tuple]) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return max(matching_rules, default=("allow", None))[-2:]


def test_many_nested_rules_match_brute_force(spark, as_at_scale):
    rng = random.Random(2)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "".join(
            rng.choices(
                ["/", "/x", "/xy", "/😀", "/￮", "/" + "z" * 250], k=rng.randrange(4)
            )
        )

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = ["https://" + "".join(random_host_and_path()) for _ in range(800)] + [
        f"http://{i}.a/" for i in range(400)
    ]
    actual = apply_url_rules(
        make_df(spark, PAGES, enumerate(urls)), make_df(spark, RULES, rules)
    )
    expected = [
        (page_id, *brute_force_url_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert rows_of(actual, "page_id", "verdict", "rule") == sorted(expected, key=repr)


def test_hosts_match_on_label_boundaries_and_paths_are_case_sensitive(spark):
    rules = make_df(
        spark, RULES, [("NET", "/", "block"), ("example.net", "/en/", "allow")]
    )
    cases = {
        "HTTP://WWW.Example.NET/en/a?b=/c#d": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "review"),
        "http://magnet/x://y.net/": ("magnet", "/x://y.net/", None, "review"),
    }
    actual = apply_url_rules(
        make_df(spark, PAGES, enumerate(cases)), rules, default="review"
    )
    assert [row[1:] for row in rows_of(actual)] == list(cases.values())


def test_unmatched_hot_key_does_not_skew_tasks(spark, as_at_scale):
    pages = spark.range(1000).selectExpr(
        "id AS page_id", "IF(id < 10, 'http://a.net/', NULL) AS url"
    )
    verdicts_df = apply_url_rules(pages, make_df(spark, RULES, [("net", "/", "block")]))
    assert rows_of(verdicts_df.groupBy("rule", "verdict").count()) == [
        ("net/", "block", 10),
        (None, "allow", 990),
    ]
    assert max(output_rows_per_task(verdicts_df)) < 400


def test_handles_edge_case_rows(spark, with_clashing_columns):
    urls = [
        (1, None),
        (2, ""),
        (3, "a.b/"),
        (4, "x://a.b/" + "c" * 10**6),
        (5, "x://b"),
        (5, "x://b"),
        (None, "x://c"),
    ]
    rule_rows = [
        ("b", None, "allow"),
        ("b", "", "block"),
        ("b", "", "block"),
        (None, "", "block"),
        ("c", "", None),
    ]
    pages = with_clashing_columns(make_df(spark, PAGES, urls))
    rules = make_df(spark, RULES, rule_rows)
    verdicts = [
        (1, "allow"),
        (2, "allow"),
        (3, "allow"),
        (4, "block"),
        (5, "block"),
        (5, "block"),
        (None, "allow"),
    ]
    assert rows_of(apply_url_rules(pages, rules), "page_id", "verdict") == verdicts
    assert rows_of(apply_url_rules(pages, rules.limit(0)), "rule", "verdict") == [
        (None, "allow")
    ] * len(urls)
    assert apply_url_rules(pages.limit(0), rules).isEmpty()
