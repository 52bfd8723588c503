"""Judge URLs by a list of canonical URLs, which a blocked Bloom filter guards.

A list entry is a host and a path; it covers the host's subdomains and all
paths that start with its own. The keys under which a URL could be listed go
through the filter first, one small word per block, and only those that pass
are joined with the list itself, which removes the false positives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of 64 bits in the filter at most, which bounds its broadcast to some tens of MB. A longer list lets more false positives pass to the join.
MOST_BLOCKS = 1 << 20
ENTRIES_PER_BLOCK = 4
BITS = 5


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to /, ?, # or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ?, # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Host, path and query, without a leading www. or m., tracking parameters, scheme and fragment."""
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.(?=[^.]+\.)", "")
    query = F.split(F.regexp_extract(url, r"(?s)://[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_join(F.filter(query, lambda part: (part != "") & ~part.rlike(r"^(?:utm_\w+|ref|gclid|fbclid)(?:=|$)")), "&")
    return F.concat(host, url_path(url), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def _bits(key: Column) -> Column:
    """The bits of a key within its block."""
    places = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 20 + 6 * i).bitwiseAND(63).cast("int")) for i in range(BITS)]
    return reduce(lambda a, b: a.bitwiseOR(b), places)


def _pass_filter(keys: DataFrame, listed: DataFrame, count: int) -> DataFrame:
    """The rows whose key is probably among the ``count`` keys of ``listed``."""
    blocks = max(1, min(MOST_BLOCKS, count // ENTRIES_PER_BLOCK))
    block = F.pmod("key", F.lit(blocks)).cast("int")
    bloom = listed.groupBy(block.alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("word"))
    return keys.withColumn("block", block).join(F.broadcast(bloom), "block").filter(F.col("word").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")))


def mark_listed(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Add listed to ``pages``: whether exactly this URL is in the column url of ``urls``."""
    entries, key = urls.select("url").filter("url is not null").distinct(), F.xxhash64("url").alias("key")
    possible = _pass_filter(pages.select("url").distinct().select("url", key), entries.select(key), entries.count())
    found = possible.select("url").join(entries, "url").withColumn("listed", F.lit(True))
    return pages.drop("listed").join(found, "url", "left").withColumn("listed", F.coalesce("listed", F.lit(False)))


def repeated_urls(pages: DataFrame, by: str) -> DataFrame:
    """The URLs that share their value of ``by`` with a lower one, in order of host, path and URL. NULL values share nothing."""
    at = F.struct("host", "path", "url")
    known = pages.filter(F.col(by).isNotNull() & (F.col("host") != ""))
    first = known.groupBy(by).agg(F.min(at).alias("first"), F.max(at).alias("last")).filter("first < last")
    return known.join(first, by).filter(at > F.col("first")).select("url")


def judge_urls(pages: DataFrame, listed: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to ``pages``, which has a column url.

    ``listed`` has host, path and verdict. Of the entries that cover a URL the
    longest wins, counted over host and path; of entries listed twice the lowest verdict.
    rule is that entry as host and path. URLs that no entry covers have a NULL rule and the verdict
    ``default``; so have NULL URLs and those without ``://``, whose host and path are
    empty. Entries with a NULL host or path cover nothing. Columns of ``pages`` with the new names are replaced.
    """
    pages = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    entries = listed.filter("host <> '' and path is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    size = entries.agg(F.count("*"), F.collect_set(F.length("path"))).first()
    hashed = F.xxhash64("entry_host", "entry_path")
    entries = entries.select(F.col("host").alias("entry_host"), F.col("path").alias("entry_path"), F.col("verdict").alias("entry_verdict"))

    # Each different URL once: its host and the domains above it, with the path cut to every length that the list has.
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_distinct(F.transform(F.array(*map(F.lit, sorted(size[1]) or [0])), lambda n: F.substring("path", F.lit(1), n)))
    keys = pages.select("host", "path").filter("host <> ''").distinct()
    keys = keys.withColumn("entry_host", F.explode(domains)).withColumn("entry_path", F.explode(starts)).withColumn("key", hashed)
    found = _pass_filter(keys, entries.select(hashed.alias("key")), size[0]).join(entries, ["entry_host", "entry_path"])
    rank = F.struct(F.length("entry_host") + F.length("entry_path"), F.length("entry_host"))
    best = found.groupBy("host", "path").agg(F.max_by(F.struct(F.concat("entry_host", "entry_path").alias("rule"), F.col("entry_verdict").alias("verdict")), rank).alias("best"))
    return pages.drop("rule", "verdict").join(best, ["host", "path"], "left").withColumns(
        {"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))}).drop("best")
