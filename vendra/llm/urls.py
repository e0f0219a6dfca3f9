"""Filtering pages by their address: rules for hosts and paths, then a list of addresses.

The list of unwanted addresses may be long and most pages are not on it. Its
hashes are laid out as a Bloom filter in blocks: each address belongs to one
block of 64 bits and sets a few of them. A page looks at its one block; unless
all its bits are set it is not listed. The few pages that pass are joined with
the list itself, which removes those that passed by chance.

Everything is a DataFrame expression. The filter is a small table that Spark
broadcasts only below its own size threshold and joins by shuffle beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Addresses that share a block of 64 bits, on average, and the bits that each sets.
PER_BLOCK, BITS = 6, 4


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, for paths that begin as given."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One form for all addresses of a page.

    It has no scheme, query, fragment, ``www.`` or ``m.``, and no ``.html`` or ``/`` at the end.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    return F.concat(host, F.regexp_replace(path_of(url), r"(\.html?|/+)$", ""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        own = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(own, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _bits(key: Column) -> Column:
    """The bits that a key sets in its block."""
    h = F.xxhash64(F.lit("bits"), key)
    places = [F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS)]
    one = F.lit(1).cast("bigint")
    return reduce(lambda a, b: a.bitwiseOR(b), [F.call_function("shiftleft", one, p) for p in places])


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def listed(pages: DataFrame, key_col: str, unwanted: DataFrame) -> DataFrame:
    """Add ``listed`` to every page: whether ``key_col`` is among the first column of ``unwanted``.

    Null keys are not listed, and nulls and repeats in the list do not matter.
    """
    keys = unwanted.select(F.col(unwanted.columns[0]).alias("_key")).where("_key is not null").distinct()
    blocks = max(1, keys.count() // PER_BLOCK)
    bloom = keys.groupBy(_block(F.col("_key"), blocks).alias("_block")).agg(F.bit_or(_bits(F.col("_key"))).alias("_mask"))
    rows = pages.drop("listed").withColumn("_block", _block(F.col(key_col), blocks))
    own = _bits(F.col(key_col))
    possible = F.coalesce(F.col("_mask").bitwiseAND(own) == own, F.lit(False))
    rows = rows.join(bloom, "_block", "left").withColumn("_possible", possible).drop("_block", "_mask")
    # Only possible hits are shuffled and looked up, by a key that lets Spark split an address of very many pages.
    maybe, exact = rows.where("_possible"), keys.withColumn("listed", F.lit(True))
    looked_up = maybe.join(exact, F.reverse(maybe[key_col]) == F.reverse("_key"), "left").drop("_key")
    cleared = rows.where("not _possible").withColumn("listed", F.lit(False))
    return looked_up.withColumn("listed", F.coalesce("listed", F.lit(False))).union(cleared).drop("_possible")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], unwanted: DataFrame, url_col: str = "url") -> DataFrame:
    """Judge every page: ``host``, ``path``, the ``rule`` that decided (or null) and ``verdict``.

    The longest fitting rule decides. Without one, pages whose canonical address
    is in the first column of ``unwanted`` are blocked and all others allowed.
    The new columns replace columns of those names.
    """
    new = ("host", "path", "rule", "verdict", "listed")
    own = [c for c in pages.columns if c not in new]
    url = F.col(url_col)
    rows = pages.select(
        F.struct(*own, F.lit(0).alias("_")).alias("_row"),
        host_of(url).alias("host"),
        path_of(url).alias("path"),
        canonical(url).alias("_address"),
    )
    rows = listed(rows.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)), "_address", unwanted)
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return rows.select(
        *[F.col("_row")[c].alias(c) for c in own],
        "host",
        "path",
        F.col("_rule.name").alias("rule"),
        F.coalesce("_rule.verdict", by_list).alias("verdict"),
    )
