"""Resolve not-modified revisits in web archives.

A crawler that is told "304 not modified" stores a revisit record without a
payload.  Each revisit is joined, by canonical URL and time, to the latest
earlier full response; if the validators agree, it gets that response's payload
and headers, updated with the headers a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.common import ascii_lower, slice_count
from riskframe.session import checkpointed

RESPONSE, REVISIT = "response", "revisit"

# Captures of one URL are searched in slices of this many seconds, so a URL that
# is crawled all the time is not a single task.
SLICE_SECONDS = 3_600

# Headers that describe the stored payload or one connection: never taken from a 304.
FIXED_HEADERS = [
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
]

# Query parameters that don't change the page.
TRACKING = "^(utm_[^=]*|gclid|fbclid|msclkid|phpsessid|jsessionid)(=|$)"


def canonical_url(url: Column) -> Column:
    """URL without scheme, ``www.``, default port, fragment, tracking parameters and
    last slash; the host is lower-cased and the parameters are sorted."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(ascii_lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/$", "")
    query = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~ascii_lower(p).rlike(TRACKING))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&"))).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """First value of a header, or NULL."""
    return F.get(F.filter(headers, lambda h: ascii_lower(h["name"]) == name), F.lit(0))["value"]


def earlier_responses(captures: DataFrame) -> DataFrame:
    """``captures`` with ``found``, the latest full response strictly before each.

    ``captures`` has ``key`` (canonical URL), ``at`` (microseconds), ``row`` and
    ``full``, a struct starting with the time for full responses, else NULL.
    Inside a time slice a window finds the response; before it, the last
    response of each slice is carried on to the next slices.
    """
    sliced = captures.withColumn("slice", F.floor(F.col("at") / (SLICE_SECONDS * 1_000_000)))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (sliced.groupBy("key", "slice").agg(F.max("full").alias("last"))
               .select("key", "slice", F.max("last").over(earlier).alias("carried")))
    before = Window.partitionBy("key", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return (sliced.withColumn("near", F.max("full").over(before))
            .join(carried, ["key", "slice"])
            .withColumn("found", F.coalesce("near", "carried")).drop("near", "carried", "slice"))


def join_stored(judged: DataFrame, stored: DataFrame) -> DataFrame:
    """``judged`` left-joined to ``stored`` by ``response_id``; of repeated responses one counts.

    A response with more than one in ``parts`` of all revisits is joined in
    slices, so that no task gets all of its revisits.  There are fewer than
    ``parts`` such responses, which bounds both the broadcast and the copies of
    payloads.  Revisits without a response are spread over all slices.
    """
    parts = slice_count(judged.sparkSession)
    judged = checkpointed(judged)
    share = judged.count() / parts
    popular = F.broadcast(judged.filter("response_id IS NOT NULL").groupBy("response_id").agg(F.count(F.lit(1)).alias("_uses"))
                          .filter(F.col("_uses") > share)
                          .select("response_id", F.ceil(F.col("_uses") / F.lit(share or 1.0)).cast("int").alias("_slices")))
    slices = F.when(F.col("response_id").isNull(), parts).otherwise(F.coalesce("_slices", F.lit(1)))
    left = (judged.join(popular, "response_id", "left")
            .withColumn("_slice", F.pmod(F.xxhash64("record_id", "captured_at", "url"), slices).cast("int")).drop("_slices"))
    right = (stored.join(popular, "response_id", "left")
             .withColumn("_slice", F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))).drop("_slices")
             .dropDuplicates(["response_id", "_slice"]))  # the join's keys: payloads are shuffled once
    return left.join(right, ["response_id", "_slice"], "left").drop("_slice")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit with what it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (``response`` or
    ``revisit``), ``headers`` (an array of name and value) and ``payload``; other columns
    are ignored.  Returns ``record_id``, ``url``, ``captured_at``, ``outcome``,
    ``response_id``, ``headers`` and ``payload``.  The outcome is ``resolved``,
    ``changed`` (the validators contradict the latest earlier response: no
    payload) or ``missing`` (no earlier response).  Entity tags decide if both
    records have one, else the dates of last modification; without common
    validators the latest response stands.  Records with a NULL URL, id or time
    resolve nothing, and such revisits are ``missing``.  Among responses of the
    same time the largest id wins; repeated revisits are resolved one by one.
    """
    etag = F.regexp_replace(header(F.col("headers"), "etag"), "^W/", "")
    at = F.unix_micros("captured_at")
    captures = (records.filter(F.col("kind").isin(RESPONSE, REVISIT))
                .select("record_id", "url", "captured_at", "kind", "headers",
                        canonical_url(F.col("url")).alias("key"), at.alias("at"), etag.alias("etag"),
                        header(F.col("headers"), "last-modified").alias("modified")))
    usable = F.col("key").isNotNull() & F.col("at").isNotNull() & F.col("record_id").isNotNull()
    full = F.when(F.col("kind") == RESPONSE, F.struct("at", "record_id", "etag", "modified"))
    marks = captures.filter(usable).select(
        "key", "at", full.alias("full"),
        F.when(F.col("kind") == REVISIT, F.struct("record_id", "url", "captured_at", "headers", "etag", "modified")).alias("revisit"))
    found = earlier_responses(marks).filter("revisit IS NOT NULL").select("revisit.*", "found")
    agree = F.coalesce(F.col("etag") == F.col("found.etag"), F.col("modified") == F.col("found.modified"), F.lit(True))
    outcome = F.when(F.col("found").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    judged = found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "headers", "outcome",
        F.when(F.col("outcome") == "resolved", F.col("found.record_id")).alias("response_id"))
    unusable = captures.filter(~usable & (F.col("kind") == REVISIT)).select(
        "record_id", "url", "captured_at", "headers", F.lit("missing").alias("outcome"),
        F.lit(None).cast(records.schema["record_id"].dataType).alias("response_id"))
    stored = (records.filter((F.col("kind") == RESPONSE) & F.col("record_id").isNotNull())
              .select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"), "payload"))
    sent = F.filter(F.coalesce("headers", F.array().cast(records.schema["headers"].dataType)),
                    lambda h: ~ascii_lower(h["name"]).isin(FIXED_HEADERS))
    names = F.transform("sent", lambda s: ascii_lower(s["name"]))
    kept = F.filter("stored", lambda h: ~F.array_contains("names", ascii_lower(h["name"])))
    return (join_stored(judged.unionByName(unusable), stored)
            .withColumn("sent", sent).withColumn("names", names)
            .select("record_id", "url", "captured_at", "outcome", "response_id",
                    F.when(F.col("stored").isNotNull(), F.concat(kept, "sent")).otherwise(F.col("headers")).alias("headers"),
                    "payload"))
