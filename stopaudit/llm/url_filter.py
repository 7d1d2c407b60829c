"""Decide for each web page, by its URL alone, whether it may enter the corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopaudit.llm.text import UPPER
from stopaudit.session import fresh_path, stored

WORDS = range(8)
#: Addresses that a block of the filter takes on average at most, while it can grow: under 1 in 1000 others then pass it.
PER_BLOCK = 32


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains, below a path that starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, ``www.``, fragment, closing slash or tracking parameter.

    The other parameters are sorted. A null url or one without ``://`` gives the empty string.
    """
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    asked = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    asked = F.array_join(F.array_sort(F.filter(asked, lambda x: (x != "") & ~x.rlike("^(utm_[a-z]+|ref|fbclid|gclid)="))), "&")
    return F.coalesce(F.concat(host, F.regexp_replace(url_path(url), "/+$", ""), F.when(asked != "", F.concat(F.lit("?"), asked)).otherwise("")), F.lit(""))


def _place(address: Column, blocks: int) -> list[Column]:
    """The block of an address in the filter, and the bit that it sets in each of the block's words."""
    bits = F.xxhash64(F.lit(1), address)
    masks = [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(bits, 6 * i).bitwiseAND(63).cast("int")) for i in WORDS]
    return [F.pmod(F.xxhash64(address), F.lit(blocks)).alias("block"), *[m.alias(f"bit{i}") for i, m in enumerate(masks)]]


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule], max_blocks: int = 1 << 18) -> DataFrame:
    """Judge every page by ``rules``, and those that no rule fits by a list of blocked addresses.

    ``pages`` has ``url``; ``listed`` has ``url``, in any spelling and order, nulls and repeats included.
    Returns all columns of ``pages`` plus host, path, rule (the longest that fits, written as host and path,
    or null) and verdict (allow or block), which replace input columns of those names. Pages without a rule
    are blocked if their canonical address is listed; an empty address never is. Every row returns once.

    The list may be of any length. A blocked Bloom filter of it, which grows with it up to ``max_blocks`` rows of
    nine numbers (room for eight million addresses), is broadcast; only pages that may be listed go on to the exact hash join, which removes the
    filter's false positives. The list's canonical addresses are written to the shared folder once, and Spark
    splits the partition of an address that very many pages have.
    """
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    host, path = F.col("host"), F.col("path")
    fits = [((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path) for r in ordered]
    place = F.lit(None).cast("int")
    for i, fit in reversed(list(enumerate(fits))):
        place = F.when(fit, i).otherwise(place)
    names = F.array(*[F.lit(r.host + r.path) for r in ordered]) if ordered else F.array().cast("array<string>")
    verdicts = F.array(*[F.lit(r.verdict) for r in ordered]) if ordered else F.array().cast("array<string>")

    distinct = listed.select(canonical_url(F.col("url")).alias("address")).filter("address <> ''").distinct()
    addresses = stored(distinct, fresh_path(pages.sparkSession, "listed_urls"))
    blocks = min(max_blocks, 1 << (addresses.count() // PER_BLOCK).bit_length())
    words = [F.bit_or(f"bit{i}").alias(f"word{i}") for i in WORDS]
    bloom = addresses.select(*_place(F.col("address"), blocks)).groupBy("block").agg(*words)

    rows = (pages.select(F.struct("*").alias("page"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .select("*", place.alias("place"), canonical_url(F.col("page.url")).alias("address"))
            .select("page", "host", "path", "place", "address", *_place(F.col("address"), blocks)))
    may = F.col("place").isNull() & F.col("word0").isNotNull()
    for i in WORDS:
        may &= F.col(f"word{i}").bitwiseAND(F.col(f"bit{i}")) == F.col(f"bit{i}")
    screened = rows.join(F.broadcast(bloom), "block", "left").select("page", "host", "path", "place", "address", F.coalesce(may, F.lit(False)).alias("may"))
    exact = addresses.select("address", F.lit(True).alias("found")).hint("shuffle_hash")
    judged = (screened.filter("may").join(exact, "address", "left").select("page", "host", "path", "place", F.col("found").isNotNull().alias("found"))
              .union(screened.filter("not may").select("page", "host", "path", "place", F.lit(False))))
    method = F.when(F.col("found"), "block").otherwise("allow")
    return judged.select(*[F.col(f"page.`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")], "host", "path",
                         F.get(names, F.col("place")).alias("rule"), F.coalesce(F.get(verdicts, F.col("place")), method).alias("verdict"))
