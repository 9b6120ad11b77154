"""URL rules, main text and revisits."""

from __future__ import annotations

import html
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from riskframe.llm.extraction import extract_main_text, main_text, parse
from riskframe.llm.jobs import URL_RULES, page_main_text, page_url_verdicts
from riskframe.llm.revisits import canonical_url, resolve_revisits
from riskframe.llm.url_rules import judge_urls


def plain_verdict(url):
    host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", url.partition("://")[2] if url and "://" in url else "").groups()
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [(len(rule), rule, verdict) for verdict, rule in URL_RULES
               if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
    return host, path, *(max(fitting)[1:] if fitting else (None, None))


def test_rules(spark, medium_dir):
    urls = [None, "", "no scheme/en/", "http://A.Example.ORG/es/1?x=/en/", "https://notexample.org/es/", "x://example.org",
            "x://example.org/en/17#a", "x://example.org?/en/1", "x://a.com/de", "x://a.com/de/", "x://É.Com/fr/\n1", "a://b://c.org/"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").selectExpr("*", "1 AS host", "2 AS template")
    found = {r["page_id"]: r for r in judge_urls(df, URL_RULES).collect()}
    assert {i: tuple(r)[1:4] for i, r in found.items()} == {i: plain_verdict(u)[:3] for i, u in enumerate(urls)}
    pages = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{medium_dir}/pages.parquet").collect()}
    for r in page_url_verdicts(spark, medium_dir).collect():
        host, path, rule, verdict = plain_verdict(pages.pop(r["page_id"]))
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and r["verdict"] in ("allow", "block")
        assert verdict is None or r["verdict"] == verdict
    assert not pages
    assert judge_urls(df.limit(0), URL_RULES).count() == 0


def test_site_rules(spark):
    """The site's own rules, stated here a second time: the longest that fits decides."""
    expected = {"http://a.org/x": ("org/", "allow"), "http://example.org/es/1": ("example.org/es/", "block"),
                "http://www.example.org/en/17": ("example.org/en/1", "block"), "http://example.org/en/2": ("org/", "allow"),
                "http://shop.com/fr/1": ("com/fr/", "allow"), "http://shop.com/de/1": ("com/de/", "block")}
    df = spark.createDataFrame(list(enumerate(expected)), "page_id bigint, url string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(df, URL_RULES).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_templates_learn_from_examples(spark):
    """The rules judge some pages of a host; pages of the same shape follow them."""
    rules = [("block", f"shop.example/offers/{i}") for i in range(1, 6)] + [("allow", f"shop.example/guides/{i}") for i in range(1, 6)]
    urls = [f"http://shop.example/{kind}/{i}" for kind in ("offers", "guides") for i in range(100, 1000, 7)]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    for r in judge_urls(df, rules).collect():
        assert r["verdict"] == ("block" if "offers" in r["path"] else "allow")
        assert r["template"] == "/" + r["path"].split("/")[1] + "/*"


def test_main_text_of_tables(spark, medium_dir):
    """In these pages everything in ``article`` is content, as unclosed paragraphs and headings."""
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{medium_dir}/pages.parquet").collect()}
    for r in page_main_text(spark, medium_dir).collect():
        article = re.search(r"(?s)<article>(.*?)</article>", pages.pop(r["page_id"]))[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", article)]
        assert r["text"] == "\n".join(b for b in blocks if b)
        assert r["n_chars"] == len(r["text"])
    assert not pages


def test_template_is_removed(spark):
    """Made-up pages without ``article``: the blocks shared by the host go, marked ones too."""
    page = ("<body class='has-sidebar'><div id=top><p>Example Daily<p>Subscribe today</div><div class='c1'><h2>Story {i}</h2>"
            "<p>First&nbsp;words &lt;{i}&gt;<br>of\n <b>it</b><script>var x='<p>no</p>'</script><ul><li>one {i}<li>two {i}</ul>"
            "{more}</div><div class='user-comments'><p>Nice {i}</div><form><p>Mail {i}</form><div class=ad-slot>Buy {i}</div>"
            "<footer>&copy; {i}</footer>")
    rows = [(i, f"http://news.example/{i}", page.format(i=i, more="<p>again" * (i % 4))) for i in range(30)]
    rows += [(100, "http://solo.example/", "<p>Only & page"), (101, None, None), (102, "http://news.example/x", ""), (103, "x", "plain < text"),
             (104, "http://deep.example/", "<div>" * 3000 + "deep" + "</div>" * 3000), (105, "http://b.example/", "<main>a<article>b<p>c</article></main>d")]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "1 AS tree", "2 AS text")
    found = {r["page_id"]: r["text"] for r in extract_main_text(df).collect()}
    for i in range(30):
        assert found[i] == "\n".join([f"Story {i}", f"First words <{i}> of it", f"one {i}", f"two {i}"] + ["again"] * (i % 4))
    assert [found[i] for i in range(100, 106)] == ["Only & page", "", "", "plain < text", "deep", "b\nc"]
    assert extract_main_text(df.limit(0)).count() == 0


def test_copies_are_no_template(spark):
    """Made-up host where one article stands under most URLs: it stays, the real template goes."""
    page = "<body><div><p>Example Daily</div><article><h1>{0}</h1><p>Words of {0}</article><div><p>Imprint</div><!-- {1} -->"
    loose = page.replace("article", "div")
    rows = [(i, f"http://{host}.example/{i}", html.format("one" if i < 80 else f"other {i}", i))
            for host, html in (("a", page), ("b", loose)) for i in range(100)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    for r in extract_main_text(df).collect():
        name = "one" if r["page_id"] < 80 else f"other {r['page_id']}"
        assert r["text"] == f"{name}\nWords of {name}"


def test_every_layout_has_its_template(spark):
    """Made-up hosts: two layouts of half the pages each beside error pages, and one host of four pages."""
    layouts = ["<body><div><p>Example Daily</div><div><section><p>Story {0}</section></div>",
               "<body><section><p>Story {0}</section><section><div><p>Example Weekly</div></section>"]
    rows = [(i, f"http://news.example/{i}", layouts[i % 2].format(i)) for i in range(40)]
    rows += [(i, f"http://news.example/{i}", f"<p>Story {i}") for i in range(40, 44)]
    rows += [(i, f"http://small.example/{i}", layouts[0].format(i)) for i in range(44, 48)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_main_text(df).collect()} == {i: f"Story {i}" for i in range(48)}


def test_text_after_deep_part():
    """Elements far down close in order, and marked ones are left out there too."""
    deep = "<div>" * 200 + "deep<div class=ad-slot>Buy<div>now</div></div>still" + "</div>" * 200
    page = f"<div><article><p>before</p>{deep}<p>after</p></article></div><p>outside"
    assert main_text(parse(page), set()) == "before\ndeep\nstill\nafter"
    inner = "<div>" * 200 + "<article>story</article>" + "</div>" * 200 + "<p>outside"
    assert main_text(parse(inner), set()) == "story"


START = datetime(2024, 5, 1)
RECORDS = "record_id string, url string, captured_at timestamp, kind string, headers array<struct<name: string, value: string>>, payload string"


def test_revisits(spark):
    """Made-up captures around the borders of time slices."""
    hour = lambda h: START + timedelta(hours=h)
    rows = [
        ("r1", "http://www.A.example:80/p/?b=2&a=1&utm_source=x#top", hour(0), "response", [("ETag", '"1"'), ("Content-Type", "text/html"), ("Date", "d0")], "one"),
        ("r2", "https://a.example/p?a=1&b=2", hour(5), "response", [("etag", 'W/"2"'), ("Date", "d5")], "two"),
        ("v1", "https://a.example/p?a=1&b=2", hour(0), "revisit", [], None),
        ("v2", "https://a.example/p?a=1&b=2", hour(0.5), "revisit", [("ETag", '"1"'), ("date", "d1"), ("Content-Type", "x"), ("Age", "3")], None),
        ("v3", "https://a.example/p?a=1&b=2", hour(4), "revisit", None, None),
        ("v4", "https://a.example/p?a=1&b=2", hour(900), "revisit", [("ETag", '"2"')], None),
        ("v5", "https://a.example/p?a=1&b=2", hour(6), "revisit", [("ETag", '"1"')], None),
        ("v6", "https://b.example/", hour(6), "revisit", [], None), ("v7", None, hour(6), "revisit", [], None),
        ("v8", "https://a.example/p?a=1&b=2", None, "revisit", [], None)]
    df = spark.createDataFrame(rows, RECORDS).selectExpr("*", "1 AS key", "2 AS found")
    found = {r["record_id"]: r for r in resolve_revisits(df).collect()}
    assert {i: (r["outcome"], r["response_id"], r["payload"]) for i, r in found.items()} == {
        "v1": ("missing", None, None), "v2": ("resolved", "r1", "one"), "v3": ("resolved", "r1", "one"), "v4": ("resolved", "r2", "two"),
        "v5": ("changed", None, None), "v6": ("missing", None, None), "v7": ("missing", None, None), "v8": ("missing", None, None)}
    assert sorted(map(tuple, found["v2"]["headers"])) == [("Age", "3"), ("Content-Type", "text/html"), ("ETag", '"1"'), ("date", "d1")]
    assert resolve_revisits(df.limit(0)).count() == 0


def test_popular_response(spark):
    """A response with most of the revisits is joined in slices; every revisit gets it once."""
    later = lambda i: START + timedelta(minutes=i)
    rows = [(f"r{i}", f"https://a.example/{i}", START, "response", [], f"page {i}") for i in range(100)]
    rows += [(f"v{i}", f"https://a.example/{0 if i % 3 else i % 100}", later(i), "revisit", [], None) for i in range(1, 600)]
    rows += [("w", "https://b.example/", later(i % 2), "revisit", [], None) for i in range(50)]
    found = resolve_revisits(spark.createDataFrame(rows, RECORDS)).collect()
    assert sorted((r["record_id"], r["payload"]) for r in found) == sorted(
        [(f"v{i}", f"page {0 if i % 3 else i % 100}") for i in range(1, 600)] + [("w", None)] * 50)


def test_canonical_urls(spark):
    same = ["http://www.a.example/x/", "HTTPS://A.example:443/x?utm_medium=1#y", "a.example/x"]
    canonical = lambda urls: {r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url(F.col("url"))).collect()}
    assert canonical(same) == {"a.example/x"}
    # Many sites number their articles by "sid".
    assert len(canonical(["a.example/story?sid=1", "a.example/story?sid=2", "a.example/story"])) == 3
