"""Allow and block URLs by rules and by learned path templates.

Hand-written rules judge the URLs they fit.  For the others, every host gets a
tree of path templates: segments that vary become wildcards, sibling branches
whose labels don't differ statistically are merged, and a template is rejected if the
smoothed share of blocked examples under it is high.  Examples are the URLs
that the rules judge.  A section without examples stands by itself and is never rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.common import ascii_lower
from riskframe.session import checkpointed

ALLOW, BLOCK = "allow", "block"

# A branch without examples is a section of its own from this many URLs on; smaller ones are
# values of a segment that varies.
SECTION_URLS = 5
WILD = "*"

# Branches are merged with the rest of their parent when the difference of their
# blocked shares is below this many standard errors.
MERGE_Z = 1.96

# Examples that a parent's purity is worth below it, and the limit for rejection.
PRIOR = 10.0
REJECT = 0.7


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_verdicts(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else NULL.

    A rule is a host with all its subdomains, followed by the start of a path.
    """
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def segments(path: Column) -> Column:
    """A path's segments with numbers and identifiers levelled."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(parts, lambda s: F.when(s.rlike("[0-9]"), F.regexp_replace(s, "[0-9A-Fa-f]{8,}|[0-9]+", "0")).otherwise(s))


def smoothed(good: Column, bad: Column, prior: Column) -> Column:
    """Share of bad examples, with the parent's share standing for PRIOR more."""
    return (bad + PRIOR * prior) / (good + bad + PRIOR)


def template_tree(examples: DataFrame) -> DataFrame:
    """Purity of the path templates of each host.

    ``examples`` has ``host``, ``shape`` (an array of segments), ``n`` URLs and how
    many of them are labelled ``good`` and ``bad``.  Returns ``host``, ``shape``,
    ``template`` and ``purity``, the smoothed share of bad examples, NULL for a
    template without any.  The tree is grown one level at a time over grouped
    counts, never over single URLs, and only below nodes that hold
    examples and more than one shape; the purity of the others follows at once.
    """
    total = examples.agg(F.sum("bad").alias("bad"), F.sum(F.col("good") + F.col("bad")).alias("n")).first()
    overall = (total["bad"] or 0) / total["n"] if total["n"] else 0.0
    node, counts = ["host", "template"], ["n", "good", "bad"]
    shown = lambda s: F.when(s.contains("0"), F.lit(WILD)).otherwise(s)
    rows, finished, level = examples.withColumns({"template": F.lit(""), "prior": F.lit(overall)}), [], 0
    while True:
        sums = rows.groupBy(*node).agg(F.count(F.lit(1)).alias("shapes"), *[F.sum(c).alias(f"all_{c}") for c in counts])
        labels = F.col("all_good") + F.col("all_bad")
        purity = F.when(labels > 0, smoothed(F.col("all_good"), F.col("all_bad"), F.col("prior")))
        rows = checkpointed(rows.join(sums, node).withColumn("purity", purity))
        grows = (labels > 0) & (F.col("shapes") > 1) & (F.size("shape") > level)
        # Below a node of one shape every level holds the same examples.
        rest = F.slice("shape", level + 1, F.greatest(F.size("shape") - level, F.lit(0)))
        down = F.aggregate(rest, F.col("purity"), lambda p, _: smoothed(F.col("good").cast("double"), F.col("bad"), p))
        path = F.array_join(F.transform(rest, lambda s: F.concat(F.lit("/"), shown(s))), "")
        finished.append(rows.filter(~grows).select(
            "host", "shape", F.concat("template", path).alias("template"),
            F.when(F.col("shapes") == 1, down).otherwise(F.col("purity")).alias("purity")))
        rows = rows.filter(grows).withColumn("next", F.get("shape", F.lit(level)))
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        # Blocked shares of each branch and of its siblings, compared by a z-test.
        branches = rows.groupBy(*node, "next").agg(*[F.sum(c).alias(c) for c in counts])
        parents = branches.groupBy(*node).agg(F.count(F.lit(1)).alias("branches"), *[F.sum(c).alias(f"all_{c}") for c in counts])
        known = F.col("good") + F.col("bad")
        others = F.col("all_good") + F.col("all_bad") - known
        apart = F.abs(F.try_divide("bad", known) - F.try_divide(F.col("all_bad") - F.col("bad"), others))
        pooled = F.try_divide("all_bad", known + others)
        error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), known) + F.try_divide(F.lit(1), others)))
        by_itself = F.when(known == 0, F.col("n") >= SECTION_URLS).when(others == 0, F.lit(True)).otherwise(apart > MERGE_Z * error)
        name = F.when(F.col("branches") == 1, shown(F.col("next"))).when(by_itself, F.col("next")).otherwise(F.lit(WILD))
        names = branches.join(parents, node).select(*node, "next", name.alias("name"))
        rows = rows.join(names, [*node, "next"]).select(
            "host", "shape", *counts, F.concat("template", F.lit("/"), "name").alias("template"), F.col("purity").alias("prior"))
        level += 1


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of every URL.

    Reads ``page_id`` and ``url``; other columns are ignored.  ``rules`` are pairs of
    verdict and rule.  A URL that no rule fits is blocked if its template's purity
    exceeds REJECT; a template without examples of its own is allowed.  NULL URLs have an
    empty host and path and are judged like any other; repeated rows stay.
    """
    host, path = split_url(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("by_rule", rule_verdicts(F.col("host"), F.col("path"), rules))
              .withColumn("shape", segments(F.col("path"))))
    label = lambda v: F.sum(F.coalesce((F.col("by_rule.verdict") == v).cast("int"), F.lit(0)))
    examples = checkpointed(judged.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"), label(ALLOW).alias("good"), label(BLOCK).alias("bad")))
    learned = F.when(F.col("purity") > REJECT, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return judged.join(template_tree(examples), ["host", "shape"], "left").select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", learned).alias("verdict"), "template", "purity")
