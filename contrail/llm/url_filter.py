"""Judging page addresses by short policy rules and a long list of unwanted addresses.

The listed addresses, in canonical form, fill a blocked Bloom filter: each sets a few
bits within one 64-bit block.  The filter has a fixed largest size, so it can be
broadcast however long the list is.  Only pages that may be listed go on to the exact
hash join, which removes the filter's false positives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.text import free_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"
BITS_PER_ADDRESS = 16


class UrlRule(NamedTuple):
    """VERDICT for a host with all its subdomains, where the path starts with PATH."""

    host: str
    path: str
    verdict: str


def _rest(url: Column) -> Column:
    """The address behind its first '://'; NULL without one."""
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))


def host_of(url: Column) -> Column:
    """Host with ASCII letters in lower case; empty for NULL or an address without '://'."""
    return F.coalesce(F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty for NULL or an address without '://'."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling per address: no scheme, 'www.', default port, fragment or tracking parameters.

    Parameters are sorted and a final slash is dropped.  NULL for an address without a host.
    """
    host = F.regexp_replace(host_of(url), r"^www\.|\.?(:80|:443)?$", "")
    path = F.regexp_replace(path_of(url), "/+$", "")
    parts = F.split(F.regexp_extract(_rest(url), r"^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.array_sort(F.filter(parts, lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column, hashes: int = 4) -> Column:
    """The bits that KEY sets in its block."""
    code = F.xxhash64(key, F.lit("bits"))
    out = F.lit(0).cast("long")
    for i in range(hashes):
        place = F.pmod(F.shiftright(code, 6 * i), F.lit(64)).cast("int")
        out = out.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return out


def bloom_filter(keys: DataFrame, key: str, max_blocks: int = 1 << 18) -> tuple[DataFrame, int]:
    """Filter over column KEY as a table (block, bits), and its number of blocks.

    It grows with the list up to MAX_BLOCKS; past that it only lets more pages through to the exact join.
    """
    needed = keys.count() * BITS_PER_ADDRESS // 64 + 1
    blocks = min(max_blocks, 1 << (needed - 1).bit_length())
    return (keys.groupBy(_block(F.col(key), blocks).alias("block"))
            .agg(F.bit_or(_bits(F.col(key))).alias("bits"))), blocks


def mark_listed(pages: DataFrame, listed: DataFrame, url: str = "url", into: str = "listed",
                max_blocks: int = 1 << 18) -> DataFrame:
    """PAGES with boolean INTO: whether the canonical address is among LISTED's column `url`.

    Addresses without a host, NULL ones included, are never listed.  LISTED may repeat
    addresses or be empty.  Repeated pages and other columns stay; a column named INTO is replaced.
    """
    key, found, block, bits = (free_name(pages, name) for name in ("key", "found", "block", "bits"))
    keys = listed.select(canonical_url(F.col("url")).alias(found)).where(F.col(found).isNotNull()).distinct()
    table, blocks = bloom_filter(keys, found, max_blocks)
    others = [F.col(f"`{c}`") for c in pages.columns if c.lower() != into.lower()]
    keyed = pages.withColumn(key, canonical_url(F.col(url)))
    tested = keyed.join(F.broadcast(table.toDF(block, bits)), _block(F.col(key), blocks) == F.col(block), "left")
    maybe = F.coalesce(F.col(bits).bitwiseAND(_bits(F.col(key))) == _bits(F.col(key)), F.lit(False))
    exact = tested.where(maybe).join(keys.hint("shuffle_hash"), F.col(key) == F.col(found), "left")
    return (exact.select(*others, F.col(found).isNotNull().alias(into))
            .unionByName(tested.where(~maybe).select(*others, F.lit(False).alias(into))))


def judge(pages: DataFrame, rules: list[UrlRule], listed: DataFrame, url: str = "url") -> DataFrame:
    """PAGES with host, path, rule and verdict.

    The longest rule that fits decides (`rule` shows its host and path).  Where none fits,
    a page is blocked if its address is listed and allowed otherwise.  Columns of these names are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    host, path = host_of(F.col(url)), path_of(F.col(url))
    marked = mark_listed(pages, listed, url, listed_name := free_name(pages, "listed"))
    others = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in added]
    rule = verdict = None
    for r in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = F.when(fits, r.host + r.path) if rule is None else rule.when(fits, r.host + r.path)
        verdict = F.when(fits, r.verdict) if verdict is None else verdict.when(fits, r.verdict)
    by_list = F.when(F.col(listed_name), "block").otherwise("allow")
    return (marked.select(*others, F.col(listed_name), host.alias("host"), path.alias("path"))
            .withColumn("rule", F.lit(None).cast("string") if rule is None else rule)
            .withColumn("verdict", by_list if verdict is None else F.coalesce(verdict, by_list))
            .drop(listed_name))
