"""Judge web addresses by rules and, where none fits, by their words.

Host names run words together ("cheapflights"), so a unigram Viterbi search
first cuts them into the likeliest words; a multinomial naive Bayes model then
scores the words of host and path. The model learns from the addresses that
the rules decide, so the rules are also its training labels; a rule's own words
are left out there, as they say nothing about other addresses.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingframe.llm.columns import ascii_lower, free_names, landed
from pingframe.operators.common import lookup

# Rule and verdict: a host with all its subdomains, and the start of the path.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

# The longest label that a host name can have: no longer word can be part of one.
LONGEST_LABEL = 63
# The naive Bayes model counts words in this many hashed buckets.
BUCKETS = 1 << 16

SPLIT = "[^0-9a-z]+"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without "://"."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null where none fits."""
    rule = verdict = F.lit(None).cast("string")
    for text, outcome in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        rule_host, _, rule_path = text.partition("/")
        fits = (((host == rule_host) | host.endswith("." + rule_host))
                & path.startswith("/" + rule_path))
        rule = F.when(fits, F.lit(text)).otherwise(rule)
        verdict = F.when(fits, F.lit(outcome)).otherwise(verdict)
    return rule, verdict


def cut_name(name: str, frequencies: dict[str, int], total: int) -> list[str]:
    """The likeliest words of a name run together, by how often each piece of
    it is a word of its own among total words."""
    # An unknown piece costs more than known words for each of its letters.
    unknown = math.log(total + 1) + 1.0
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_LABEL), end):
            piece = name[start:end]
            count = frequencies.get(piece)
            options.append((best[start] + (math.log((total + 1) / count) if count else unknown * (len(piece) + 1)), start))
        cost, start = min(options)
        best.append(cost)
        back.append(start)
    words, end = [], len(name)
    while end:
        words.append(name[back[end]:end])
        end = back[end]
    return words[::-1]


def segment_hosts(hosts: DataFrame, texts: DataFrame, text: str) -> DataFrame:
    """host and host_words of every distinct host.

    Each part of a host name gets the frequencies of just those words of the
    texts that occur in it, so no task needs the whole dictionary, and names
    are cut by all words, however rare.
    """
    labels = (hosts.select("host").distinct()
              .select("host", F.posexplode(F.filter(F.split("host", SPLIT), lambda w: w != "")).alias("place", "label")).checkpoint())
    starts = F.sequence(F.lit(1), F.length("label"))
    pieces = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_LABEL), F.length("label") - i + 1)), lambda n: F.substring(F.col("label"), i, n))))
    pieces = labels.select("label").distinct().select("label", F.explode(F.array_distinct(pieces)).alias("word"))
    words = F.regexp_extract_all(F.lower(F.col(text)), F.lit("(?<![a-z])[a-z]++"), F.lit(0))
    counts = (texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    total = counts.agg(F.sum("n")).first()[0] or 0
    known = (pieces.join(counts, "word").groupBy("label")
             .agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known")))

    cut = F.udf(lambda label, frequencies: cut_name(label, frequencies or {}, total), "array<string>")
    parts = (labels.select("label").distinct().join(known, "label", "left").select("label", cut("label", "known").alias("words")))
    return (labels.join(parts, "label").groupBy("host")
            .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("place", "words"))), lambda p: p["words"])).alias("host_words")))


def word_buckets(host_words: Column, path: Column, rule: Column | None = None) -> Column:
    """Hashed words of host and path, without those of a rule."""
    def some(words: Column, kind: str, part: Column | None) -> Column:
        if part is not None:
            words = F.array_except(words, F.split(part, SPLIT))
        return F.transform(F.filter(words, lambda w: w != ""), lambda w: (F.crc32(F.concat(F.lit(kind), w)) % BUCKETS).cast("int"))

    host_part, path_part = (None, None) if rule is None else (F.split_part(rule, F.lit("/"), F.lit(i)) for i in (1, 2))
    return F.concat(some(F.coalesce(host_words, F.array().cast("array<string>")), "h:", host_part),
                    some(F.split(F.lower(path), SPLIT), "p:", path_part))


def train(examples: DataFrame) -> tuple[np.ndarray, float]:
    """Log odds of "block" per word bucket, and the prior's.

    examples: verdict and buckets. Words that no example has count for
    nothing, and so do all without examples of both classes.
    """
    blocked = (F.col("verdict") == "block").cast("int").alias("label")
    urls = np.ones(2)
    for label, n in examples.groupBy(blocked).count().collect():
        urls[label] += n
    counts = np.zeros((2, BUCKETS))
    for label, bucket, n in examples.select(blocked, F.explode("buckets").alias("bucket")).groupBy("label", "bucket").count().collect():
        counts[label, bucket] = n
    if urls.min() == 1:
        return np.zeros(BUCKETS), float(np.log(urls[1] / urls[0]))
    seen = counts.sum(axis=0) > 0
    rates = np.log((counts + 1) / (counts + 1)[:, seen].sum(axis=1, keepdims=True))
    return np.where(seen, rates[1] - rates[0], 0.0), float(np.log(urls[1] / urls[0]))


def judge_urls(pages: DataFrame, url: str = "url", text: str = "html", rules=RULES) -> DataFrame:
    """Add host, path, rule, verdict and block_odds to every row of pages.

    The longest fitting rule decides; elsewhere the sign of the model's log
    odds does. A null address, or one without "://", has an empty host and
    path and falls to the model, which then knows only the prior. Should pages
    have columns of these names, the added ones get a trailing underscore.
    """
    names = free_names(pages, "host", "path", "rule", "verdict", "block_odds")
    host, path, rule, verdict, odds = names
    host_value, path_value = host_and_path(F.col(url))
    rule_value, verdict_value = fitting_rule(F.col(host), F.col(path), rules)
    judged = (pages.withColumn(host, host_value).withColumn(path, path_value)
              .withColumn(rule, rule_value).withColumn(verdict, verdict_value))
    segmented = lookup(segment_hosts(judged.select(F.col(host).alias("host")), pages, text))
    own, words = free_names(judged, "segmented_host", "host_words")
    judged = judged.join(segmented.toDF(own, words), F.col(host) == F.col(own), "left")
    ruled = judged.filter(F.col(verdict).isNotNull())
    weights, prior = train(ruled.select(F.col(verdict).alias("verdict"), word_buckets(F.col(words), F.col(path), F.col(rule)).alias("buckets")))
    model = pages.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def block_odds(buckets: pd.Series) -> pd.Series:
        return buckets.map(lambda found: prior + float(model.value[found].sum())).astype("float64")

    by_model = F.when(F.col(odds) > 0, F.lit("block")).otherwise(F.lit("allow"))
    return (judged.withColumn(odds, block_odds(word_buckets(F.col(words), F.col(path))))
            .withColumn(verdict, F.coalesce(F.col(verdict), by_model)).drop(own, words))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every landed page."""
    pages = landed(spark, folder, "pages").select("page_id", "url", "html")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_odds")
