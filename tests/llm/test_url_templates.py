"""The tree of path templates against one grown by recursion."""

from __future__ import annotations

import random
from collections import defaultdict
from math import sqrt

import pytest

from riskframe.llm.url_rules import judge_urls, template_tree

EXAMPLES = "host string, shape array<string>, n bigint, good bigint, bad bigint"


def plain_tree(rows, prior, depth=0, template=""):
    """``shape -> (template, purity)`` over (shape, n, good, bad) of one host."""
    good, bad = sum(r[2] for r in rows), sum(r[3] for r in rows)
    purity = (bad + 10 * prior) / (good + bad + 10) if good + bad else None
    found = {r[0]: (template, purity) for r in rows if len(r[0]) == depth}
    branches = defaultdict(list)
    for row in rows:
        if len(row[0]) > depth:
            branches[row[0][depth]].append(row)
    if purity is None:
        return {r[0]: (template + "".join("/" + ("*" if "0" in s else s) for s in r[0][depth:]), None) for r in rows}
    below, (all_good, all_bad) = defaultdict(list), [sum(r[i] for b in branches.values() for r in b) for i in (2, 3)]
    for segment, own in branches.items():
        b, k = sum(r[3] for r in own), sum(r[2] + r[3] for r in own)
        others = all_good + all_bad - k
        if not k:
            alone = sum(r[1] for r in own) >= 5
        elif not others:
            alone = True
        else:
            p = all_bad / (k + others)
            alone = abs(b / k - (all_bad - b) / others) > 1.96 * sqrt(p * (1 - p) * (1 / k + 1 / others))
        name = ("*" if "0" in segment else segment) if len(branches) == 1 else segment if alone else "*"
        below[name] += own
    for name, own in below.items():
        found |= plain_tree(own, purity, depth + 1, f"{template}/{name}")
    return found


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tree_equals_recursion(spark, seed):
    draw, hosts = random.Random(seed), defaultdict(dict)
    for _ in range(400):
        shape = tuple(draw.choice(["de", "en", "fr", "0", "p0", "news", "x"]) for _ in range(draw.choice([0, 1, 2, 2, 3, 4, 9])))
        n = draw.randrange(1, 12)
        labelled = draw.choice([0, 0, n // 2])
        bad = labelled if shape[:1] in (("de",), ("0",)) else draw.randrange(labelled + 1)
        hosts[draw.choice(["a", "a", "b", "c"])][shape] = (n, labelled - bad, bad)
    hosts["quiet"] = {("en",): (7, 0, 0), ("en", "0"): (3, 0, 0)}
    rows = [(host, list(shape), *counts) for host, shapes in hosts.items() for shape, counts in shapes.items()]
    prior = sum(r[4] for r in rows) / sum(r[3] + r[4] for r in rows)
    want = {(host, shape): found for host, shapes in hosts.items()
            for shape, found in plain_tree([(s, *c) for s, c in shapes.items()], prior).items()}
    got = {(r["host"], tuple(r["shape"])): (r["template"], r["purity"]) for r in template_tree(spark.createDataFrame(rows, EXAMPLES)).collect()}
    assert got.keys() == want.keys()
    for key, (template, purity) in want.items():
        assert got[key] == (template, None if purity is None else pytest.approx(purity)), key


def verdicts(spark, urls, rules):
    df = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {}
    for r in judge_urls(df, rules).collect():
        found.setdefault("/".join(r["path"].split("/")[:2]), set()).add(r["verdict"])
    return found


def test_sections_without_examples_stay_allowed(spark):
    urls = [f"http://shop.example/{section}/{i}" for section in ("de", "en") for i in range(60)]
    assert verdicts(spark, urls, [("block", "shop.example/de/")]) == {"/de": {"block"}, "/en": {"allow"}}


def test_small_and_deep_sections_are_learned(spark):
    """Examples judge half of a section that holds 3 % of a host's URLs, and of one nine levels down."""
    urls = [f"http://big.example/s{chr(97 + i % 20)}/{i}" for i in range(970)] + [f"http://big.example/offers/{i}" for i in range(100, 130)]
    rules = [("allow", "big.example/s")] + [("block", f"big.example/offers/1{i}") for i in (0, 1)]
    assert verdicts(spark, urls, rules)["/offers"] == {"block"}
    deep = [f"http://deep.example/a/b/c/d/e/f/g/{kind}/{i}" for kind in ("good", "bad") for i in range(100, 160)]
    rules = [(verdict, f"deep.example/a/b/c/d/e/f/g/{kind}/1{i}") for kind, verdict in (("good", "allow"), ("bad", "block")) for i in range(3)]
    df = spark.createDataFrame(list(enumerate(deep)), "page_id bigint, url string")
    assert {("bad" in r["path"], r["verdict"]) for r in judge_urls(df, rules).collect()} == {(True, "block"), (False, "allow")}
