import hashlib
import random
import re
from itertools import count

from foldwise.llm.url_filter import apply_url_rules, create_rules_df
from foldwise.operators import skew
from tests.llm.corpus import (
    sort_rows,
    collect_sorted,
    uses_python_workers,
    table,
    with_conflicting_columns,
)

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"


def brute_force_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [
        (
            len(rule_host + path_prefix),
            verdict == "block",
            len(rule_host),
            rule_host + path_prefix,
            verdict,
        )
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return host, path, *(max(matches)[3:] if matches else (None, "allow"))


def assert_matches_brute_force(spark, urls, rules, ignored_rules=()):
    pages_df = with_conflicting_columns(
        table(spark, [(None, url) for url in urls], PAGES)
    )
    result_df = apply_url_rules(pages_df, table(spark, [*rules, *ignored_rules], RULES))
    assert not uses_python_workers(result_df) and set(result_df.columns) == {
        *pages_df.columns,
        "path",
        "verdict",
    }
    actual = collect_sorted(result_df.select("url", "host", "path", "rule", "verdict"))
    assert actual == sort_rows((url, *brute_force_verdict(url, rules)) for url in urls)


def test_random_rules_with_ties_using_shuffle_join(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("x/", k=4)))[: rng.randint(0, 5)]

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, ["http://" + "".join(random_host_and_path()) for _ in range(500)], rules
    )


def test_edge_case_urls_and_rules(spark):
    urls = [
        None,
        None,
        "",
        "a.net/x",
        "://",
        "http://a.net",
        "http://a.net?x=/",
        "HTTP://A.NET/En/",
        "x://ÄB.net/#/en/",
    ]
    urls += [
        "http://internet/",
        "http://a.net:80/",
        "/go?to=http://b.net/en/",
        "http://a.net/en/\n",
        "http://.net/",
    ]
    urls += ["http://" + "a." * 50_000 + "net/en" + "/" * 100_000]
    ignored_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "net", "/e"),
        ("maybe", "net", "/e"),
        ("block", "ne", "t/"),
    ]
    assert_matches_brute_force(
        spark,
        urls,
        [("block", "net", "/"), ("allow", "net", "/en/"), ("allow", "net", "/en/")],
        ignored_rules,
    )


def test_hash_prefix_collision_is_not_a_match(spark):
    host_by_hash_prefix = {}
    for host in map("h{}".format, count()):
        colliding_host = host_by_hash_prefix.setdefault(
            hashlib.sha256(f"{host}/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    assert_matches_brute_force(
        spark, [f"http://{host}/", f"http://{colliding_host}/"], [("block", host, "/")]
    )


def test_empty_tables_and_default_block_verdict(spark):
    assert_matches_brute_force(spark, [], [("block", "net", "/")])
    assert_matches_brute_force(spark, ["http://a.net/"], [])
    pages_df = table(spark, [(1, "http://a.org"), (2, "http://a.com")], PAGES)
    result_df = apply_url_rules(
        pages_df, create_rules_df(spark, [("allow", "ORG", None)]), default="block"
    )
    assert collect_sorted(result_df.select("page_id", "verdict")) == [
        (1, "allow"),
        (2, "block"),
    ]
