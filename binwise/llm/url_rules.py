"""Allowing and blocking URLs by host and path rules with a sort-merge range join.

A rule names a host, which stands for all its subdomains too, and the beginning of
a path.  With the labels of a host reversed, all URLs that begin like a rule lie in
one interval of the sorted keys, and two intervals are either nested or apart.

Rules and URLs are sorted together and swept once.  Passing the beginning of an
interval puts its rule on a stack, passing the end takes it off, so the rule on top
is the longest that fits.  The sweep runs in parallel over ranges of keys: the height
of the stack is a running sum, and the rule at a height is the last one put there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwise.operators.scan import segmented_scan

#: Sorts after every UTF-8 text with the same beginning.
LAST = b"\xff"


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _key(labels: Column, path: Column | str) -> Column:
    """Reversed host, a byte that no host holds, and the path."""
    return F.concat(F.array_join(F.reverse(labels), ".").cast("binary"), F.lit(b"\0"), F.col(path).cast("binary")
                    if isinstance(path, str) else path.cast("binary"))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Distinct rows (url, host, path, rule, verdict) for the URLs of a table.

    ``rules`` has columns host, path and verdict.  Of the rules that fit, the one
    with the longest host and path together wins, then the one with the longer
    host; URLs without a rule get the ``default`` verdict.  Rules with a null column
    are ignored, and of two with the same host and path 'block' wins.  A null URL has
    an empty host and path.
    """
    host, path = url_parts(url_col)
    parts = urls.select(F.col(url_col).alias("url")).distinct().select("url", host.alias("host"), path.alias("path"))
    places = parts.select("host", "path").distinct()
    # A URL is looked up under its host and every domain above it.
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.slice(labels, i, F.size(labels)))
    asked = places.where("host != ''").select("host", "path", F.explode(above).alias("labels")).select(
        _key(F.col("labels"), "path").alias("key"), F.lit(0).alias("step"), "host", "path")

    rules = (rules.select("host", "path", "verdict").dropna().groupBy("host", "path")
             .agg(F.max("verdict").alias("verdict")))
    key = _key(F.split("host", r"\."), "path")
    rule = F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                    F.concat("host", "path").alias("rule"), "verdict").alias("opened")
    events = (asked.unionByName(rules.select(key.alias("key"), F.lit(1).alias("step"), rule), allowMissingColumns=True)
              .unionByName(rules.select(F.concat(key, F.lit(LAST)).alias("key"), F.lit(-1).alias("step")),
                           allowMissingColumns=True)
              .withColumn("sweep", F.lit(0)))
    order = [F.col("key"), F.col("step").desc(), F.col("host"), F.col("path")]
    heights = segmented_scan(events, "sweep", order, sums={"height": "step"}, fills={})
    tops = segmented_scan(heights.where("step >= 0"), "height", order, sums={}, fills={"top": "opened"})
    best = (tops.where("step = 0 and height > 0").groupBy("host", "path").agg(F.max("top").alias("top")))
    return (parts.join(best, ["host", "path"], "left")
            .select("url", "host", "path", F.col("top.rule").alias("rule"),
                    F.coalesce("top.verdict", F.lit(default)).alias("verdict")))
