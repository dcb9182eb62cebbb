"""URL filtering by curated rules, extended by association rules mined from what they block.

FP-growth finds combinations of host and path words that go with blocked pages. Combinations with
enough support and confidence become rules for the pages that no curated rule covers; an index
from words to rules finds the ones that apply.

The number of combinations can double with every further word of an address. So words that cannot
change which pages are blocked are set aside before the search, which keeps its result the same.
"""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekiln.session import staged

# Shares of all pages, and of the pages with a combination, that must be blocked.
MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.8

BLOCKED = "=block"
# Parts over which the pages of equal words are dealt when they get their verdict.
PARTS = 16


def url_host(url: Column) -> Column:
    """The host after the first ``://``, with A-Z in lower case; empty where there is none."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path after the host, without query and fragment; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of a short list of ``rules`` (host and path prefix, to verdict) that fits: its
    host is the page's or a parent domain, and the page's path starts with its path."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, prefix = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_words(host: Column, path: Column) -> Column:
    """The distinct words of a host and a path, marked by where they stand."""
    words = [
        F.transform(F.regexp_extract_all(F.lower(part), F.lit(r"(\p{L}+)"), F.lit(1)), lambda w: F.concat(F.lit(mark), w))
        for part, mark in ((host, "host:"), (path, "path:"))
    ]
    return F.array_distinct(F.concat(*words))


def word_counts(pages: DataFrame) -> DataFrame:
    """word, n (pages that hold it), n_blocked (those that are blocked) and ``held_by``, which two
    words share if the same pages hold them."""
    hashes = [F.sum(F.xxhash64("words", F.lit(seed)).cast("decimal(20, 0)")) for seed in (0, 1)]
    each = pages.select("words", "blocked", F.explode("words").alias("word"))
    return each.groupBy("word").agg(F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked"), F.struct(*hashes).alias("held_by"))


def mine_rules(pages: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``words``, rarest first, of the combinations that go with blocked pages.

    ``pages`` needs words (distinct) and blocked. A share of at least ``min_support`` of them must
    hold a combination and be blocked, and ``min_confidence`` of those that hold it. Every such
    combination contains one that is listed, or differs from one by words that the same pages hold.
    """
    least = max(1, ceil(min_support * pages.count()))
    # Words too rare among blocked pages are in no rule.
    words = staged(word_counts(pages).where(F.col("n_blocked") >= least), "url-words")
    rule_alone = F.col("n_blocked") >= min_confidence * F.col("n")
    single = words.where(rule_alone).select(F.array("word").alias("words"))
    # A word that is a rule by itself adds nothing in company, and words of the same pages act as one.
    # Their names begin with their counts, so that they sort from rare to common.
    named = F.concat(F.lpad(F.col("n").cast("string"), 18, "0"), F.lit(" "), F.min("word"))
    items = words.where(~rule_alone).groupBy("held_by", "n").agg(named.alias("item")).select("item", F.substring("item", 20, 1 << 30).alias("word"))
    marked = pages.withColumn("page", F.monotonically_increasing_id())
    held = marked.select("page", "blocked", F.explode("words").alias("word")).join(items, "word")
    baskets = held.groupBy("page", "blocked").agg(F.collect_list("item").alias("items"))
    baskets = baskets.select(F.when(F.col("blocked"), F.array_append("items", BLOCKED)).otherwise(F.col("items")).alias("items"))
    baskets = staged(baskets, "url-baskets")
    count = baskets.count()
    if not count:
        return single
    # The support is a share of the baskets; half a page less keeps rounding from raising it.
    found = FPGrowth(itemsCol="items", minSupport=max(0.0, (least - 0.5) / count), minConfidence=min_confidence).fit(baskets)
    combined = found.associationRules.where(F.array_contains("consequent", BLOCKED)).select(F.array_sort("antecedent").alias("items"))
    return single.union(combined.select(F.transform("items", lambda item: F.substring(item, 20, 1 << 30))))


def matched(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct words of ``pages`` that hold all words of one of ``rules``.

    Rules are indexed under their rarest word; pages with equal words are looked up once.
    """
    index = rules.select(F.get("words", 0).alias("word"), F.col("words").alias("needed"))
    each = pages.select("words").distinct().select("words", F.explode("words").alias("word"))
    return each.join(index, "word").where(F.size(F.array_except("needed", "words")) == 0).select("words").distinct()


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) of each row of ``pages`` (page_id, url).

    A curated rule decides where one fits; else a page is blocked if a mined combination matches.
    Null urls and urls without ``://`` have an empty host and path and are allowed. Other columns
    are ignored; repeated rows are judged alike.
    """
    url = F.col("url").cast("string")
    parts = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    parts = parts.withColumn("rule", curated_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    parts = parts.withColumns({"words": url_words(F.col("host"), F.col("path")), "known": F.element_at(verdicts, F.col("rule"))})
    parts = staged(parts, "url-parts")
    mined = mine_rules(parts.select("words", (F.coalesce("known", F.lit("")) == "block").alias("blocked")))
    hits = matched(parts.where("rule is null"), mined).withColumn("hit", F.lit("block"))
    hits = hits.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    dealt = parts.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(PARTS)).cast("int"))
    judged = dealt.join(hits, ["words", "part"], "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("known", "hit", F.lit("allow")).alias("verdict"))
