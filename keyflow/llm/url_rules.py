"""URL filtering: a domain policy first, then association rules mined from labelled URLs.

FP-growth finds combinations of URL tokens that go with a bad label. A combination becomes a rule
if enough labelled URLs hold it (support) and most of those are bad (confidence). The rules form an
inverted index on their rarest tokens; a URL meets only the rules listed under its own tokens, and a
rule applies if the URL has all that it combines.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD = "label:bad"
MIN_LIFT = 1.2
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The part from the host's end up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct tokens: host labels and their words, and path words without numbers."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.translate(path, UPPER, LOWER), r"[^\p{L}]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, words), lambda x: F.length(x) > 5)))


def policy_match(host: Column, path: Column, policy: Sequence[tuple[str, str]]) -> Column:
    """``struct(size, rule, verdict)`` of the longest policy rule that fits, else null.

    ``policy`` lists (verdict, rule) with rules such as ``example.com/de/``: a host, which stands for
    its subdomains too, and the start of the path.
    """
    fits = []
    for verdict, rule in policy:
        cut = rule.index("/") if "/" in rule else len(rule)
        domain, start = rule[:cut].lower(), rule[cut:]
        inside = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        fits.append(F.when(inside, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits).cast("array<struct<size:int,rule:string,verdict:string>>"))


def token_groups(baskets: DataFrame, least: int) -> DataFrame:
    """``token, item, alike`` of the tokens that ``least`` or more bad URLs hold.

    ``alike`` lists the tokens that occur in exactly the same URLs, and ``item`` is the first of them.
    Occurrence is compared by count and two sums of hashes of the URLs' token sets.
    """
    hashes = [F.xxhash64(F.lit(seed), "tokens").cast("decimal(38,0)") for seed in (1, 2)]
    held = baskets.select(F.explode("tokens").alias("token"), "bad", *[h.alias(n) for h, n in zip(hashes, "ab")])
    counts = held.groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("n_bad"), F.sum("a").alias("a"), F.sum("b").alias("b")
    ).where(F.col("n_bad") >= least)
    # Tokens that are alike stand in one URL together, so a list is no longer than a URL.
    alike = counts.groupBy("n", "a", "b").agg(F.array_sort(F.collect_list("token")).alias("alike"))
    return alike.select(F.explode("alike").alias("token"), F.col("alike")[0].alias("item"), "alike")


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_confidence: float = 0.5) -> DataFrame:
    """Rules ``tokens, confidence, support`` from ``labelled (url, bad)``.

    ``tokens`` is an array of lists; a URL fits the rule if it has a token of each list. Tokens that
    always occur together are mined as one, so a long path that many URLs share adds one item.
    URLs that fit a rule are bad at least :data:`MIN_LIFT` times as often as all URLs.
    A rule is dropped if a part of it is a rule of at least the same confidence. Rows with a null
    url or label teach nothing; without labelled rows there are no rules.
    """
    url = F.col("url")
    baskets = labelled.where("url is not null and bad is not null").select(
        tokens_of(host_of(url), path_of(url)).alias("tokens"), F.col("bad").cast("boolean").alias("bad")
    )
    groups = token_groups(baskets, max(1, math.ceil(min_support * baskets.count())))
    named = baskets.select("tokens").distinct().withColumn("token", F.explode("tokens")).join(groups, "token")
    items = named.groupBy("tokens").agg(F.collect_set("item").alias("items"))
    found = F.coalesce("items", F.array().cast("array<string>"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        baskets.join(items, "tokens", "left").select(F.when(F.col("bad"), F.concat(found, F.array(F.lit(BAD)))).otherwise(found).alias("items"))
    )
    rules = model.associationRules.where(
        (F.col("consequent") == F.array(F.lit(BAD))) & (F.col("lift") >= MIN_LIFT)
    ).select(
        F.array_sort("antecedent").alias("items"), "confidence", "support"
    )
    parts = rules.select(F.col("items").alias("part"), F.col("confidence").alias("part_confidence"))
    narrower = (F.size("part") < F.size("items")) & (F.size(F.array_except("part", "items")) == 0)
    # A part shares its first item with the rule, so the search for parts is a join, too.
    inside = (
        rules.withColumn("item", F.explode("items"))
        .join(parts.withColumn("item", F.col("part")[0]), "item")
        .where(narrower & (F.col("part_confidence") >= F.col("confidence")))
        .select("items").distinct()
    )
    kept = rules.join(inside, "items", "left_anti").withColumn("item", F.explode("items"))
    lists = groups.where("token = item").select("item", "alike")
    return kept.join(lists, "item").groupBy("items", "confidence", "support").agg(
        F.array_sort(F.collect_list("alike")).alias("tokens")
    ).select("tokens", "confidence", "support")


def judge_urls(
    pages: DataFrame, labelled: DataFrame, policy: Sequence[tuple[str, str]], url_col: str = "url",
    min_support: float = 0.001, min_confidence: float = 0.5,
) -> DataFrame:
    """Add ``host, path, rule, verdict, mined_rule, confidence`` to ``pages``.

    The longest policy rule that fits decides; elsewhere a URL is blocked if a mined rule applies
    and allowed if none does. ``mined_rule`` is the most confident one, with ``|`` between tokens
    of which one is enough. Null urls and urls without
    ``://`` have an empty host and path and are allowed. Columns of ``pages`` with the added names
    are replaced.
    """
    rules = mine_rules(labelled, min_support, min_confidence)
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    parsed = pages.withColumns({"host": host, "path": path}).withColumn("_tokens", tokens_of(F.col("host"), F.col("path")))

    # Many URLs have the same tokens, numbers aside, so each distinct token set is judged once.
    sets = parsed.select("_tokens").distinct()
    # A rule is listed under the rarest of its lists: every fitting URL has one of that list's tokens.
    lists = rules.withColumn("alike", F.explode("tokens"))
    rarity = lists.groupBy("alike").count()
    index = (
        lists.join(rarity, "alike").groupBy("tokens", "confidence")
        .agg(F.min_by("alike", F.struct("count", "alike")).alias("alike"))
        .withColumn("token", F.explode("alike"))
    )
    found = (
        sets.withColumn("token", F.explode("_tokens")).join(index, "token")
        .where(F.forall("tokens", lambda alike: F.arrays_overlap(alike, "_tokens")))
        .groupBy("_tokens")
        .agg(F.max(F.struct("confidence", "tokens")).alias("_mined"))
    )
    ruled = policy_match(F.col("host"), F.col("path"), policy)
    return (
        parsed.join(found, "_tokens", "left")
        .withColumn("_ruled", ruled)
        .withColumns({
            "rule": F.col("_ruled.rule"),
            "verdict": F.coalesce("_ruled.verdict", F.when(F.col("_mined").isNotNull(), "block").otherwise("allow")),
            "mined_rule": F.array_join(F.transform("_mined.tokens", lambda alike: F.array_join(alike, "|")), " "),
            "confidence": F.col("_mined.confidence"),
        })
        .drop("_tokens", "_mined", "_ruled")
    )
