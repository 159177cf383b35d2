"""Judge web pages by their address: written rules first, then a list of blocked addresses.

The list may hold many millions of addresses. A blocked Bloom filter of it is
small enough to broadcast: each address sets a few bits of one 512-bit block.
Pages whose bits are all set are possible hits, and only those are joined to
the list itself, which removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of 512 bits in the filter; the broadcast table has at most as many rows.
BLOCKS = 1 << 17
#: Bits that one address sets within its block, one in each of the block's words.
WORDS = 8


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that start with `path`."""

    host: str
    path: str
    verdict: str


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Lower-cased text between the first `://` and the next `/`, `?` or `#`; empty without `://`."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Text after the host up to `?` or `#`; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling per page: no scheme, query, fragment, `www.` or `m.`, page suffix or closing slash; null if there is no host."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.|:(80|443)$", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), r"(/index)?(\.html?)?/*$", "")))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else null. Rules are a short, written list."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _block(url: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(blocks)).cast("int")


def _bits(url: Column) -> list[Column]:
    """For each word of a block, the one bit that the address sets there."""
    hashed = F.xxhash64(url, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(hashed, 6 * k).bitwiseAND(F.lit(63)).cast("int")) for k in range(WORDS)]


def bloom_blocks(listed: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """The filter as a table: `block` and its eight 64-bit words. `listed` has a column `canonical`."""
    url = F.col("canonical")
    return (
        listed.select(_block(url, blocks).alias("block"), *[bit.alias(f"word{k}") for k, bit in enumerate(_bits(url))])
        .groupBy("block")
        .agg(*[F.bit_or(f"word{k}").alias(f"word{k}") for k in range(WORDS)])
    )


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule], id_column: str = "page_id", url_column: str = "url", blocks: int = BLOCKS) -> DataFrame:
    """Host, path, fitting rule and verdict of every page.

    `listed` has blocked addresses in a column `url`. A page with no rule is
    blocked if its canonical address is listed, else allowed. A null address,
    or one without `://`, has an empty host and path and is allowed. Repeated
    pages are judged alike, repeated or null list entries change nothing.
    """
    listed = listed.select(canonical_url(F.col("url")).alias("canonical")).where("canonical is not null").distinct()
    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    judged = pages.select(F.col(id_column), host.alias("host"), path.alias("path"), canonical_url(F.col(url_column)).alias("canonical"))
    name, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.select("*", name.alias("rule"), verdict.alias("ruled"))
    probe = F.when(F.col("ruled").isNull(), F.col("canonical"))
    hits = F.lit(True)
    for k, bit in enumerate(_bits(F.col("canonical"))):
        hits = hits & (F.col(f"word{k}").bitwiseAND(bit) != 0)
    tested = judged.join(F.broadcast(bloom_blocks(listed, blocks)), _block(probe, blocks) == F.col("block"), "left").select(
        *judged.columns, F.coalesce(F.col("ruled").isNull() & F.col("canonical").isNotNull() & hits, F.lit(False)).alias("possible")
    )
    blocked = tested.where("possible").join(listed.withColumnRenamed("canonical", "entry"), F.col("canonical") == F.col("entry"), "left")
    columns = [F.col(id_column), "host", "path", "rule"]
    return (
        tested.where("not possible")
        .select(*columns, F.coalesce("ruled", F.lit("allow")).alias("verdict"))
        .unionByName(blocked.select(*columns, F.when(F.col("entry").isNotNull(), "block").otherwise("allow").alias("verdict")))
    )
