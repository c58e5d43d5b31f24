import random
import re
from collections import Counter

from formcheck.llm.url_filter import CRAWL_RULES, apply_url_rules, url_verdicts
from tests.llm.corpus import sample_rows, with_conflicting_columns

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def brute_force(pages, rules):
    for page_id, url in pages:
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        matching_rules = [
            (
                len(domain + prefix),
                len(domain),
                verdict == "block",
                domain + prefix,
                verdict,
            )
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        yield page_id, host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        sample_rows(sample_dir, "pages", "page_id", "url"), CRAWL_RULES
    )
    assert sorted(url_verdicts(spark, sample_dir).collect()) == sorted(expected)


def test_nested_rules_across_many_ranges_match_brute_force(spark):
    rng = random.Random(1)

    def random_host():
        return ".".join(rng.choices(["a", "a-b", "ab", "é", "0"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(rng.choices(["/", "/x", "/y/"], k=rng.randrange(4)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    pages = [
        (n, f"http://{random_host() if n % 3 else 'A.ab'}{random_path()}?q=/x")
        for n in range(3000)
    ]
    result = apply_url_rules(
        spark.createDataFrame(pages, PAGES), spark.createDataFrame(rules, RULES)
    )
    assert sorted(result.collect()) == list(brute_force(pages, rules))


def test_edge_case_rows(spark):
    long_host = "a." * 100_000 + "example.net"
    long_path = "/en/" + "x" * 10**6
    pages = [
        (1, None),
        (2, ""),
        (3, "example.net/en/"),
        (4, "https://example.net"),
        (5, "https://notexample.net/en/"),
        (None, "x://É.Example.NET/en/a#b://c"),
        (None, "x://É.Example.NET/en/a#b://c"),
        (6, f"http://{long_host}{long_path}"),
    ]
    rules = [
        *CRAWL_RULES,
        (None, "/", "allow"),
        ("net", "", None),
        ("NET", "/", "allow"),
    ]
    result = apply_url_rules(
        with_conflicting_columns(spark.createDataFrame(pages, PAGES)),
        spark.createDataFrame(rules, RULES),
        default_verdict="block",
    )
    assert Counter(map(tuple, result.collect())) == {
        (1, "", "", None, "block"): 1,
        (2, "", "", None, "block"): 1,
        (3, "", "", None, "block"): 1,
        (4, "example.net", "", None, "block"): 1,
        (5, "notexample.net", "/en/", "net/", "block"): 1,
        (None, "É.example.net", "/en/a", "example.net/en/", "allow"): 2,
        (6, long_host, long_path, "example.net/en/", "allow"): 1,
    }


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], PAGES)
    rules = spark.createDataFrame([("net", None, "block")], RULES)
    assert apply_url_rules(pages, rules).collect() == [
        (1, "a.net", "/", "net", "block")
    ]
    assert apply_url_rules(pages, rules.limit(0)).collect() == [
        (1, "a.net", "/", None, "allow")
    ]
    assert apply_url_rules(pages.limit(0), rules).collect() == []
