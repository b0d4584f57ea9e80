"""Allow or block urls by given rules, and the others by mined association rules.

FP-growth mines which combinations of url tokens go with bad pages.  Rules of
enough support and confidence are kept, those implied by a shorter rule dropped,
and the rest matched through an inverted index from token to rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
BAD = "label:bad"
MIN_SUPPORT = 0.002         # share of the labelled pages
MIN_PAGES = 25              # and at least so many of them
MIN_CONFIDENCE = 0.6
LONGEST_RULE = 4            # tokens of a rule

# (host, path, verdict): fits the host and its subdomains where the path starts alike.
SITE_RULES = (("net", "/", BLOCK), ("example.net", "/en/", ALLOW),
              ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW))


def url_parts(url: str = "url") -> tuple[Column, Column, Column]:
    """Host with A-Z lower-cased, path, and what follows; empty without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise(F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = [F.regexp_extract(rest, r"^([^/?#]*)([^?#]*)([\s\S]*)", i) for i in (1, 2, 3)]
    return F.translate(part[0], upper, upper.lower()), part[1], part[2]


def url_tokens(host: Column, path: Column, query: Column) -> Column:
    """Distinct tokens of a url: host labels, its last two labels, path words, query keys."""
    labels = F.split(host, r"\.")
    words = F.filter(F.split(path, r"[^\p{L}]+"), lambda w: w != "")
    keys = F.regexp_extract_all(query, F.lit(r"[?&]([^=&#]+)="), F.lit(1))
    return F.array_distinct(F.concat(
        F.transform(F.filter(labels, lambda x: x != ""), lambda x: F.concat(F.lit("host:"), x)),
        F.array(F.concat(F.lit("site:"), F.substring_index(host, ".", -2))),
        F.transform(words, lambda x: F.concat(F.lit("path:"), F.lower(x))),
        F.transform(keys, lambda x: F.concat(F.lit("query:"), x))))


def mine_rules(pages: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
               longest: int = LONGEST_RULE) -> DataFrame:
    """``(rule_id, tokens, confidence, support)`` from pages with ``tokens`` and a boolean ``bad``.

    The number of rules is bounded by the support: at most ``1 / min_support`` tokens a
    url are frequent.  Without labelled pages there are no rules.
    """
    baskets = pages.select(F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(BAD)))).otherwise(F.col("tokens")).alias("items"))
    share = min(1.0, max(min_support, MIN_PAGES / max(1, baskets.count())))
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=min_confidence).fit(baskets)
    rules = (model.associationRules.filter(F.col("consequent")[0] == BAD)
             .filter(F.size("antecedent") <= longest)
             .select(F.array_sort("antecedent").alias("tokens"), "confidence", "support")
             .withColumn("rule_id", F.xxhash64("tokens")))
    # A rule says nothing new if another one needs only some of its tokens.
    short = rules.select(F.col("tokens").alias("some"), F.explode("tokens").alias("token"), F.col("rule_id").alias("short_id"))
    long = rules.select("rule_id", "tokens", F.explode("tokens").alias("token"))
    implied = (long.join(short, "token").filter((F.size("some") < F.size("tokens")) & (F.size(F.array_except("some", "tokens")) == 0))
               .select("rule_id").distinct())
    return rules.join(implied, "rule_id", "left_anti")


def matched_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Urls that hold all tokens of a rule, found through the index from token to rule."""
    index = rules.select(F.explode("tokens").alias("token"), "rule_id", F.size("tokens").alias("needed"))
    found = urls.select("url", F.explode("tokens").alias("token")).join(index, "token")
    return (found.groupBy("url", "rule_id", "needed").agg(F.count(F.lit(1)).alias("n"))
            .filter("n = needed").select("url").distinct())


def site_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = SITE_RULES) -> Column:
    """The longest given rule that fits, as ``struct(length, rule, verdict)``, or null."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in rules]
    return F.array_max(F.array(*fits))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: Sequence[tuple[str, str, str]] = SITE_RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each page.

    ``labels`` holds ``(url, bad)`` of known pages.  A given rule decides where one fits;
    else mined rules block, and what none of them matches is allowed.  Null urls and urls
    without ``://`` have an empty host and path and are allowed.  Repeated pages are judged
    alike.
    """
    def tokenized(df: DataFrame) -> DataFrame:
        return df.withColumn("tokens", url_tokens(*url_parts()))

    known = tokenized(labels.filter("url is not null and bad is not null").select("url", "bad"))
    urls = tokenized(pages.filter("url is not null").select("url").distinct())
    blocked = matched_urls(urls, mine_rules(known)).withColumn("mined", F.lit(True))
    host, path, _ = url_parts()
    return (pages.select("page_id", "url").join(blocked, "url", "left")
            .select("page_id", "mined", host.alias("host"), path.alias("path"))
            .withColumn("fit", site_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.when(F.col("mined"), BLOCK).otherwise(ALLOW)).alias("verdict")))
