"""Test URL classification against brute-force rule matching. All URLs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import rows
from tests.llm.samples import documents, sort_rows
from wordmill.llm.batches import serialize_arrow_table
from wordmill.llm.url_filter import DigestArray, build_rule_index, classify_urls


def make_rule_index(spark, rules, **options):
    rules_df = spark.createDataFrame(rules, "host string, path string, verdict string")
    return build_rule_index(rules_df, **options)


def collect_verdicts(spark, urls, index, **options):
    pages_df = documents(spark, [(None, url) for url in urls]).withColumnRenamed(
        "text", "url"
    )
    verdicts_df = classify_urls(pages_df, index, **options)
    return rows(verdicts_df.select("url", "host", "path", "rule", "verdict"))


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("net", "/", "block"),
        ("Example.NET", "/en/", "allow"),
        ("b.org", None, "allow"),
    ]
    rules += [
        ("b.org", "", "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
    ]
    long_host = "a." * 50_000 + "net"
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?u=/en/", "example.net", "", None, "allow"),
        (
            "HTTP://É.Example.NET/en/A#b?c",
            "É.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/\n", "example.net", "/EN/\n", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://internet/?u=http://a.net/", "internet", "/", None, "allow"),
        *[("ftp://a.b.org", "a.b.org", "", "b.org", "block")] * 2,
        (f"://{long_host}/", long_host, "/", "net/", "block"),
    ]
    assert collect_verdicts(
        spark, [row[0] for row in expected], make_rule_index(spark, rules)
    ) == sort_rows(expected)


def test_selects_longest_matching_rule_across_segments(spark):
    rng = random.Random(0)

    def random_address():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/a", "/b", "/é/"], k=rng.randint(0, 3)))

    rules = [(*random_address(), rng.choice(["allow", "block"])) for _ in range(150)]
    expected = []
    for host, path in (random_address() for _ in range(500)):
        matching_rules = [
            (len(domain + prefix), verdict, len(domain), domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
        expected.append((f"http://{host}{path}", host, path, rule, verdict))
    index = make_rule_index(spark, rules, segment_bytes=2_000)
    assert len(index.files) > 2
    assert collect_verdicts(
        spark, [row[0] for row in expected], index, default="block"
    ) == sort_rows(expected)


def test_resolves_hash_collisions_by_comparing_keys(tmp_path):
    entries = pa.table(
        {"digest": [-5, 7, 7], "key": ["a", "b", "c"], "value": ["A", "B", "C"]}
    )
    (tmp_path / "entries").write_bytes(serialize_arrow_table(entries))
    probes = np.array([7, 7, -5, 8]), pa.array(["c", "impostor", "a", "b"])
    hits, values = DigestArray(str(tmp_path / "entries")).find(*probes)
    assert (hits.tolist(), values) == ([0, 2], ["C", "A"])


def test_handles_empty_inputs_and_rejects_unknown_verdict(spark):
    index = make_rule_index(spark, [])
    assert collect_verdicts(spark, ["a://b/c"], index) == [
        ("a://b/c", "b", "/c", None, "allow")
    ]
    assert collect_verdicts(spark, [], index) == []
    with pytest.raises(ValueError, match="unknown verdict"):
        make_rule_index(spark, [("net", "/", "deny")])
