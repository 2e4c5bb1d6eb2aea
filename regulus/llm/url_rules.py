"""Judging web addresses by listed rules, and by association rules where no listed rule fits.

Labelled addresses are cut into tokens: the parts of the host, the folders of
the path and the names of the query's fields. Tokens that come with "block"
nearly always are rules by themselves. Among the rest, FP-growth finds
combinations that do so only together. Tokens that always occur in the same
addresses count as one there, so that long addresses don't multiply. To apply rules, rules are indexed
by their rarest token. An address looks up its tokens there, and a rule fits if
the address has all the others as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.llm.tables import ascii_lower, table
from regulus.session import shared_folder

#: verdict, host, start of the path
LISTED = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: Parts of host names that mark an address as unwanted when no list says otherwise.
UNWANTED = ("ads", "adult", "bets", "casino", "pills", "spam")

# Blocked addresses that a rule must have been seen in.
MIN_PAGES = 5
MIN_CONFIDENCE = 0.9
BLOCK = "=block"

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash; empty for null and without ://."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, _PARTS, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = LISTED) -> Column:
    """``rule`` and ``verdict`` of the longest listed rule that fits; null if none does."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        choice = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(choice)
    return choice


def tokens_of(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of an address; numbers all count as the same token."""
    number = lambda part: F.regexp_replace(part, r"\d+", "0")
    hosts = F.transform(F.split(host, r"[.\-]"), lambda part: F.concat(F.lit("host:"), number(part)))
    paths = F.transform(F.split(path, "/"), lambda part: F.concat(F.lit("path:"), number(part)))
    query = F.split(F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1), "&")
    fields = F.transform(query, lambda part: F.concat(F.lit("field:"), F.regexp_extract(part, "^[^=]*", 0)))
    return F.filter(F.array_distinct(F.concat(hosts, paths, fields)), lambda token: ~token.endswith(":"))


def block_rules(labelled: DataFrame, pages: int = MIN_PAGES, confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token sets (``needs``) that mean "block", each under its rarest ``token``; input columns ``tokens`` and ``blocked``.

    A null label is ignored. Repeated addresses count every time.
    """
    known = labelled.filter(F.col("blocked").isNotNull()).select("tokens", "blocked")
    address = F.xxhash64(F.array_sort("tokens"))
    seen = known.select(F.explode("tokens").alias("token"), "blocked", address.alias("address")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("blocked").alias("n_blocked"), F.sum(F.shiftright("address", 24).cast("decimal(20,0)")).alias("where")
    )
    seen = seen.filter(F.col("n_blocked") >= pages).checkpoint()
    alone = F.col("n_blocked") >= confidence * F.col("n")
    single = seen.filter(alone).select(F.array("token").alias("needs"), "token")

    # tokens with the same addresses are one item, named after the smallest
    items = seen.filter(~alone).groupBy("n", "n_blocked", "where").agg(F.min("token").alias("token"))
    tagged = known.select(F.monotonically_increasing_id().alias("page"), "tokens", "blocked").checkpoint()
    held = tagged.select("page", "blocked", F.explode("tokens").alias("token")).join(items.select("token", "n"), "token")
    baskets = held.groupBy("page", "blocked").agg(F.collect_set("token").alias("items")).filter(F.size("items") > 1)
    baskets = baskets.select(F.when(F.col("blocked"), F.array_append("items", F.lit(BLOCK))).otherwise(F.col("items")).alias("items")).checkpoint()
    total = baskets.count()
    if not total:
        return single
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, pages / total), minConfidence=confidence).fit(baskets)
    found = model.associationRules.filter(F.col("consequent") == F.array(F.lit(BLOCK))).select(F.col("antecedent").alias("needs"))
    entry = found.select("needs", F.explode("needs").alias("token")).join(items.select("token", "n"), "token")
    return single.unionByName(entry.groupBy("needs").agg(F.min(F.struct("n", "token"))["token"].alias("token")))


def judge(pages: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with ``page_id`` and ``url``.

    The listed rules decide first. ``labelled`` holds addresses (``url``) known to
    be ``blocked`` or not, from which further rules are mined. Without it, the
    pages' own addresses serve: listed rules and unwanted words in a host name
    label them, and all others count as allowed.
    A null address has no tokens and is allowed.
    """
    shared_folder(pages.sparkSession)
    url = F.col("url")
    parts = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    parts = parts.withColumn("listed", listed_rule(F.col("host"), F.col("path"))).withColumn("tokens", tokens_of(url, F.col("host"), F.col("path")))
    unwanted = F.arrays_overlap("tokens", F.array(*[F.lit(f"host:{word}") for word in UNWANTED]))
    parts = parts.withColumn("blocked", unwanted | F.coalesce(F.col("listed.verdict") == "block", F.lit(False))).checkpoint()
    if labelled is None:
        labelled = parts
    else:
        labelled = labelled.select("blocked", tokens_of(url, host_of(url), path_of(url)).alias("tokens"))
    rules = block_rules(labelled)
    open_parts = parts.filter(F.col("listed").isNull())
    met = open_parts.select("page_id", "tokens", F.explode("tokens").alias("token")).join(rules, "token")
    blocked = met.filter(F.size(F.array_except("needs", "tokens")) == 0).select("page_id").distinct().withColumn("mined", F.lit(True))
    verdict = F.coalesce("listed.verdict", F.when(F.col("mined"), "block").otherwise("allow"))
    return parts.join(blocked, "page_id", "left").select("page_id", "host", "path", F.col("listed.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the listed rule that says so, if one does."""
    return judge(table(spark, source, "pages").select("page_id", "url"))
