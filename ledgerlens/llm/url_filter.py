"""Allow or block URLs by a list of hosts and paths.

The list becomes a blocked Bloom filter: each entry sets four bits in one
block, so a test reads one row. URLs that pass it may be listed; a join with
the list itself removes the false positives. Everything is a DataFrame
expression, and the long list is shuffled, if at all, only against possible
hits.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Filters up to this size are broadcast; a larger one is joined by a shuffle.
BROADCAST_BYTES = 64 << 20
_BLOCK_BYTES, _BLOCK_ENTRIES = 48, 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a URL; both empty without `://`."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(host: str, path: str) -> list[Column]:
    """The four masks that an entry sets in its block."""
    bits = F.xxhash64(F.lit(1), path, host)
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(bits, 6 * k).bitwiseAND(63).cast("int")) for k in range(4)]


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", unlisted: str = "allow") -> DataFrame:
    """The rows of `urls` in `document`, with `host`, `path`, `rule` and `verdict`.

    `rules` has `host`, `path` and `verdict`. A rule fits its host and all
    subdomains where the URL's path starts with the rule's; the longest one
    wins, then the one with the longer host. `rule` is its host and path
    together. URLs that none fits have no rule and get `unlisted`.

    Null URLs and those without `://` have an empty host and path, which no
    rule fits. Rules without host, path or verdict are ignored; of repeated
    rules the alphabetically first verdict counts. Repeated rows are kept.
    """
    rules = rules.where("host != '' and path is not null and verdict is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    labels = F.length("host") - F.length(F.translate("host", ".", "")) + 1
    shapes = rules.groupBy(labels.alias("labels"), F.length("path").alias("length")).count().collect()
    blocks = max(1, -(-sum(x["count"] for x in shapes) // _BLOCK_ENTRIES))
    block = F.pmod(F.xxhash64("host", "path"), F.lit(blocks)).alias("block")
    words = [f"word{k}" for k in range(4)]
    entries = rules.select(block, *[bits.alias(w) for bits, w in zip(_bits("host", "path"), words, strict=True)])
    bloom = entries.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words])
    if blocks * _BLOCK_BYTES <= BROADCAST_BYTES:
        bloom = F.broadcast(bloom)

    # What a rule of each shape would have to be to fit: the last labels of the host, the start of the path.
    host, path = host_and_path(F.col("url"))
    named = urls.select(F.coalesce(F.col(url), F.lit("")).alias("url")).distinct().select("url", host.alias("full_host"), path.alias("full_path"))
    have = F.length("full_host") - F.length(F.translate("full_host", ".", "")) + 1
    fitting = [
        F.when(
            (F.col("full_host") != "") & (have >= x["labels"]) & (F.length("full_path") >= x["length"]),
            F.struct(F.substring_index("full_host", ".", -x["labels"]).alias("host"), F.substring("full_path", 1, x["length"]).alias("path")),
        )
        for x in shapes
    ]
    if not fitting:
        fitting = [F.lit(None).cast("struct<host:string,path:string>")]
    tried = named.select("url", F.explode(F.array_compact(F.array(*fitting))).alias("entry")).select("url", "entry.host", "entry.path")
    bits = [bits.alias(f"own_{w}") for bits, w in zip(_bits("host", "path"), words, strict=True)]
    possible = tried.select("url", "host", "path", block, *bits).join(bloom, "block")
    for w in words:
        possible = possible.where(F.col(w).bitwiseAND(F.col(f"own_{w}")) != 0)
    length = F.struct(F.length("host") + F.length("path"), F.length("host"), F.concat("host", "path").alias("rule"), "verdict")
    listed = possible.select("url", "host", "path").join(rules, ["host", "path"]).groupBy("url").agg(F.max(length).alias("found"))
    listed = listed.select(F.col("url").alias("listed_url"), F.col("found.rule").alias("rule"), F.col("found.verdict").alias("verdict"))

    host, path = host_and_path(F.col(f"document.{url}"))
    packed = urls.select(F.struct("*").alias("document"))
    joined = packed.join(listed, F.coalesce(F.col(f"document.{url}"), F.lit("")) == F.col("listed_url"), "left")
    return joined.select("document", host.alias("host"), path.alias("path"), "rule", F.coalesce("verdict", F.lit(unlisted)).alias("verdict"))
