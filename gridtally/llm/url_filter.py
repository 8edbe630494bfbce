"""Blocking web pages by rules and by a list of addresses.

Listed addresses fill a blocked Bloom filter: one word of 64 bits per block,
each address setting a few bits of one block. A page whose bits are not all set
is certainly not listed. The few that pass go to an exact join with the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 18
BITS_PER_ADDRESS = 4


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", 2)
    lower = F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """One spelling per page: no scheme, ``www.`` or ``m.``, page suffix, or final slash."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""),
                    F.regexp_replace(path, r"(/index)?(\.html?)?/*$", ""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as a struct, or null.

    A rule fits its host and all its subdomains, if the path starts with the
    rule's path. The rules are a short, hand-kept list.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                       F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _block_and_bits(address: Column, blocks: int) -> tuple[Column, Column]:
    key = F.xxhash64(address)
    bits = F.lit(0).cast("long")
    for i in range(BITS_PER_ADDRESS):
        place = F.shiftrightunsigned(key, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(F.shiftrightunsigned(key, 6 * BITS_PER_ADDRESS), F.lit(blocks)), bits


def bloom_filter(addresses: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """The filter of the column ``address``: at most ``blocks`` rows of (block, listed_bits)."""
    block, bits = _block_and_bits(F.col("address"), blocks)
    return (addresses.where("address is not null").groupBy(block.alias("block"))
            .agg(F.bit_or(bits).alias("listed_bits")))


def filter_pages(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]],
                 blocks: int = BLOCKS) -> DataFrame:
    """Judge every page: page_id, host, path, rule, verdict.

    ``listed`` has the column ``url``. A page gets the verdict of the longest
    rule that fits; without one it is blocked if its canonical URL is listed and
    allowed if not. Null and malformed URLs have an empty host and path and are
    allowed. Every input row gives one row; other columns are ignored.

    The filter is broadcast: it has at most ``blocks`` rows of two numbers, however
    long the list is. With a longer list more pages reach the exact join, and
    the verdicts stay the same.
    """
    listed_host, listed_path = url_parts(F.col("url"))
    addresses = (listed.select(canonical_url(listed_host, listed_path).alias("address"))
                 .where("address <> ''").distinct())
    host, path = url_parts(F.col("url"))
    block, bits = _block_and_bits(F.col("address"), blocks)
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("address", canonical_url(F.col("host"), F.col("path")))
              .withColumn("block", block).withColumn("bits", bits)
              .join(F.broadcast(bloom_filter(addresses, blocks)), "block", "left"))
    possible = F.col("ruled").isNull() & (F.col("bits").bitwiseAND(F.col("listed_bits")) == F.col("bits"))
    # Pages that the filter clears get keys of their own, which spreads them over all tasks.
    # No address holds a question mark, so these match nothing.
    cleared = F.concat(F.lit("?"), F.monotonically_increasing_id().cast("string"))
    return (judged.withColumn("possible", F.when(possible, F.col("address")).otherwise(cleared))
            .join(addresses.select(F.col("address").alias("listed_address")),
                  F.col("possible") == F.col("listed_address"), "left")
            .select("page_id", "host", "path", F.col("ruled.rule").alias("rule"),
                    F.coalesce("ruled.verdict", F.when(F.col("listed_address").isNotNull(), "block")
                               .otherwise("allow")).alias("verdict")))
