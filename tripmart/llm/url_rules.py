"""Decide which URLs to keep by lists that may be too large to compare with every URL.

Two lists are consulted: rules for a host with its subdomains and a path prefix, and single
canonical URLs. Listed entries are put into a blocked Bloom filter, in which an entry sets its
bits in one block only. A URL's possible entries are looked up there, and the few that
pass go on to an exact join, which removes the filter's false positives.
"""

from __future__ import annotations

import re
from html.entities import html5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import Scratch, table

#: A block is four 64-bit words; each entry sets one bit in every word.
BLOCK_WORDS = 4
ENTRIES_PER_BLOCK = 16
#: Blocks, about 16 MB, up to which a filter is sent to every task.
SMALL_BLOCKS = 400_000

#: Registrable suffixes and sites with a path prefix, and what happens to their URLs.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: A title is noise if at least this many of its words end in a run of three signs.
NOISY_WORDS = 3


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty if it is null or has no ``://``."""
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(after, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def canonical_url(host: Column, path: Column) -> Column:
    """One form for the addresses of a page: no scheme, ``www.``, port, query or trailing part."""
    site = F.regexp_replace(F.regexp_replace(host, r":\d*$", ""), r"^(www|m)\.", "")
    return F.concat(site, F.regexp_replace(path, r"(/|/index\.html?|\.html?)$", ""))


def _bits(key: Column, blocks: int) -> tuple[Column, list[Column]]:
    """Block of a key and the bit that it sets in each of the block's words."""
    spread = F.xxhash64(F.lit("bits"), key)
    shifts = [F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BLOCK_WORDS)]
    words = [F.call_function("shiftleft", F.lit(1).cast("long"), s) for s in shifts]
    return F.pmod(F.xxhash64(key), F.lit(blocks)), words


def blocked_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """Bloom filter of ``keys(key)``: rows ``(block, word0, ...)``, combined on the map side."""
    block, words = _bits(F.col("key"), blocks)
    names = [f"word{i}" for i in range(BLOCK_WORDS)]
    marked = keys.select(block.alias("block"), *(w.alias(n) for w, n in zip(words, names, strict=True)))
    return marked.groupBy("block").agg(*(F.bit_or(n).alias(n) for n in names))


def listed(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows of ``probes(key, ...)`` whose key is in ``entries(key, ...)``, with its columns.

    ``entries`` has distinct keys. The filter is broadcast only if it has few blocks. The probes
    never are: their compressed files may be small enough for Spark to try it with all of them.
    """
    blocks = max(1, -(-entries.count() // ENTRIES_PER_BLOCK))
    block, words = _bits(F.col("key"), blocks)
    how = "broadcast" if blocks <= SMALL_BLOCKS else "merge"
    passed = probes.withColumn("block", block).join(blocked_filter(entries, blocks).hint(how), "block")
    for i, word in enumerate(words):
        passed = passed.where(F.col(f"word{i}").bitwiseAND(word) == word)
    return passed.select(*probes.columns).join(entries, "key")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], blocked: DataFrame) -> DataFrame:
    """Verdict on every ``pages(page_id, url)``: one row per row.

    ``rules`` are (host, path prefix, verdict); a rule fits its host and all subdomains, and
    the longest wins. A URL without a rule is blocked if its canonical form is in
    ``blocked(url)``, else allowed. ``host`` and ``path`` are empty if the URL is null or has
    no ``://``. ``listed`` tells whether the canonical form is in the list. Other columns are
    ignored, and repeated rows are judged as often as they occur.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    parts = Scratch(spark, "urls").save(parts, "parts")

    rule_list = spark.createDataFrame(
        [(f"{h}{p}", v) for h, p, v in rules], "key string, rule_verdict string"
    )
    labels = max((h.count(".") + 1 for h, _, _ in rules), default=1)
    lengths = sorted({len(p) for _, p, _ in rules}) or [1]
    # Only endings and prefixes as long as a listed one can be in the list.
    suffixes = F.array(*(F.substring_index("host", ".", -n) for n in range(1, labels + 1)))
    prefixes = F.array(*(F.substring("path", 1, n) for n in lengths))
    probes = (
        parts.select("host", "path").distinct()
        .select("host", "path", F.explode(F.array_distinct(suffixes)).alias("site"))
        .select("host", "path", F.explode(F.array_distinct(F.transform(prefixes, lambda p: F.concat("site", p)))).alias("key"))
    )
    best = (
        listed(probes, rule_list)
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("key").alias("size"), "key", "rule_verdict")).alias("best"))
    )

    entries = blocked.where("url is not null").select(F.col("url").alias("key")).distinct()
    addresses = parts.where("host != ''").select(canonical_url(F.col("host"), F.col("path")).alias("key")).distinct()
    hits = listed(addresses, entries).select("key", F.lit(True).alias("listed"))
    return (
        parts.withColumn("key", canonical_url(F.col("host"), F.col("path")))
        .join(best, ["host", "path"], "left")
        .join(hits, "key", "left")
        .select(
            "page_id", "host", "path", F.col("best.key").alias("rule"),
            F.coalesce("best.rule_verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"),
            F.coalesce("listed", F.lit(False)).alias("listed"),
        )
    )


def _in_html(signs: str) -> str:
    """Pattern of one of ``signs`` as HTML may write it: plainly, by an entity's name or by number."""
    names = [name for name, sign in html5.items() if sign in signs]
    numbers = "|".join(str(ord(s)) for s in signs), "|".join(f"{ord(s):x}" for s in signs)
    return f"(?:[{re.escape(signs)}]|&(?:{'|'.join(names)}|#0*(?:{numbers[0]});?|#[xX]0*(?i:{numbers[1]});?))"


def noisy_urls(pages: DataFrame) -> DataFrame:
    """Canonical URLs, once each, of ``pages(url, html)`` whose title is mostly sign noise.

    Entities count as the signs that they stand for, also an ``&amp;`` that the title's end cuts.
    """
    title = F.regexp_extract("html", r"(?is)<title>(.*?)</title>", 1)
    sign, space = _in_html("#$%&*!"), _in_html(" \t\n\v\f\r")
    noise = F.regexp_count(title, F.lit(f"{sign}{{2}}(?:{sign}(?:{space}|$)|&am?$)"))
    host, path = url_parts(F.col("url"))
    return (
        pages.where(noise >= NOISY_WORDS)
        .select(canonical_url(host, path).alias("url"))
        .where("url != ''")
        .distinct()
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL; one noisy fetch blocks all its addresses."""
    pages = table(spark, data_dir, "pages")
    return judge_urls(pages, RULES, noisy_urls(pages))
