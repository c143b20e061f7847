"""URL filtering by rules and, where no rule fits, by two character language models.

One model learns from the URLs that rules allow, the other from those they block. Both are Markov
models of variable order: a character's probability after its last three characters is smoothed by
that after the last two, and so on. A URL passes if the models' log-likelihood difference per character
reaches the middle between the typical allowed and the typical blocked URL.

Null URLs and URLs without ``://`` have an empty host and path; no rule fits them, and their difference
is 0. Without both allowed and blocked examples, URLs that no rule fits pass.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CONTEXT = 3
# How many observations the shorter context's estimate counts for.
SMOOTHING = 4.0
ALPHABET = 256
PAD = "\n"

# Host and path beginnings; the longest that fits decides.
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block")]


def with_parts(pages: DataFrame, url: str) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of a URL, and ``address``: the host and all that follows it."""
    at = F.coalesce(F.instr(F.col(url), "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(F.col(url), at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.withColumns({
        "host": host,
        "address": F.concat(host, F.regexp_extract(rest, r"(?s)^[^/?#]*(.*)$", 1)),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def fitting_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; nulls where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for text, result in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(slash + path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, result).otherwise(verdict)
    return rule, verdict


def _grams(urls: DataFrame) -> DataFrame:
    """One row per character of ``address``: the character after its context."""
    padded = F.concat(F.lit(PAD * CONTEXT), "address")
    places = F.sequence(F.lit(1), F.length("address"))
    return (urls.filter(F.length("address") > 0).withColumn("padded", padded).withColumn("place", F.explode(places))
            .withColumn("gram", F.substring("padded", F.col("place"), F.lit(CONTEXT + 1))).drop("padded", "place"))


def character_models(urls: DataFrame) -> DataFrame:
    """For each ``gram`` of ``urls`` (``address``, ``allowed``, ``blocked`` counts): the difference of the
    two models' log-probabilities of its last character."""
    counts = _grams(urls).groupBy("gram").agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b")).checkpoint()
    levels = [counts]
    for length in range(CONTEXT, 0, -1):
        levels.insert(0, levels[0].groupBy(F.right("gram", F.lit(length)).alias("gram")).agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    shorter = None
    for length, level in enumerate(levels, start=1):
        context = F.substring("gram", 1, length - 1)
        totals = level.groupBy(context.alias("context")).agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
        level = level.withColumn("context", context).join(totals, "context")
        if shorter is None:
            level = level.withColumns({"near_a": F.lit(1 / ALPHABET), "near_b": F.lit(1 / ALPHABET)})
        else:
            near = shorter.select(F.col("gram").alias("end"), F.col("p_a").alias("near_a"), F.col("p_b").alias("near_b"))
            level = level.withColumn("end", F.right("gram", F.lit(length - 1))).join(near, "end")
        smooth = lambda kind: (F.col(kind) + SMOOTHING * F.col(f"near_{kind}")) / (F.col(f"all_{kind}") + SMOOTHING)
        shorter = level.select("gram", smooth("a").alias("p_a"), smooth("b").alias("p_b")).checkpoint()
    return shorter.select("gram", (F.log("p_a") - F.log("p_b")).alias("difference"))


def judge_urls(pages: DataFrame, id: str = "page_id", url: str = "url",
               rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score``, the
    log-likelihood difference per character. Repeated rows are judged alike. Where no page fits an allowing or no
    page a blocking rule, there is nothing to tell them apart by, and the other pages are allowed."""
    rule, verdict = fitting_rule(rules)
    told = (with_parts(pages.select(F.col(id).alias("id"), F.col(url).alias("url")), "url")
            .withColumns({"rule": rule, "ruled": verdict}))
    urls = told.groupBy("address").agg(F.count_if(F.col("ruled") == "allow").alias("allowed"),
                                       F.count_if(F.col("ruled") == "block").alias("blocked")).checkpoint()
    scores = (_grams(urls).join(character_models(urls), "gram")
              .groupBy("address", "allowed", "blocked").agg(F.avg("difference").alias("score")).checkpoint())
    middle = scores.agg(*(F.percentile_approx(F.when(F.col(c) > 0, F.col("score")), 0.5).alias(c) for c in ("allowed", "blocked"))).first()
    threshold = float("-inf") if None in tuple(middle) else (middle.allowed + middle.blocked) / 2
    score = F.coalesce("score", F.lit(0.0))
    return told.join(scores.select("address", "score"), "address", "left").select(
        F.col("id").alias(id), "host", "path", "rule",
        F.coalesce("ruled", F.when(score >= threshold, "allow").otherwise("block")).alias("verdict"), score.alias("score"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each crawled page's URL is allowed, by rule or by language model."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
