"""Judge URLs by address rules and by the words run together in them.

The names of a host and its path are split into words by the likeliest
sequence (Viterbi over unigram costs), and a multinomial naive Bayes model
scores the words.  Listed words have costs of their own; any other run of
letters is a possible word whose cost grows with its length.  How a name is
split thus depends on the name alone, not on what else a table holds.  The
odds of the words are counted on the given URLs: those whose words include one
of a short list of unwanted topics are the first examples of what to block.
"""

from __future__ import annotations

import math
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from gustline.llm.scratch import stored
from gustline.operators.joins import join_per_key

#: Topics to block, and ordinary words of web addresses that names are split into.
BLOCKED = ("casino betting poker slots jackpot gamble lotto porn xxx escort viagra pharma spam malware phishing warez "
           "torrent doubleclick popup payday")
#: More topics to block; these words also end or begin ordinary ones, as in alphabet or racetrack.
BLOCKED_APART = "bet bets sex adult nude pills pill crack ads tracker track loan loans"
ORDINARY = ("blog news shop store online free cheap best win farm web site home page info help forum wiki mail cloud "
            "app data school sports travel music photo video game games book books health food city world daily "
            "example www the of and for my your get top new one all day life tech art car jobs love live")
#: Host labels that say nothing about a site.
PLAIN_LABELS = "www m com net org example html php".split()
#: Unigram costs in letters: a listed word is taken if it explains more letters than it costs.
#: Words apart pay only between listed words, or on their own.
COSTS = {w: cost for words, cost in ((ORDINARY, 3.5), (BLOCKED, 2.5), (BLOCKED_APART, 6.0)) for w in words.split()}
#: Cost of starting any other word, beside its letters; it has at least ``SHORTEST`` of them.
OTHER_WORD, SHORTEST = 0.5, 3
LONGEST = max(map(len, COSTS))
#: Log odds of an unwanted URL before its words are read.
PRIOR = -1.0
UNWANTED = (BLOCKED + " " + BLOCKED_APART).split()


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    after = F.when(F.contains(F.col(url), F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.coalesce(F.regexp_extract(after, r"(?s)^([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(rules: list[tuple[str, str]], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does.

    A rule is a host and the start of a path, like ``example.net/en/``; it fits
    that host and its subdomains.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, rule in sorted(rules, key=lambda r: len(r[1])):
        own, slash, start = rule.partition("/")
        fits = (((F.col(host) == own) | F.endswith(F.col(host), F.lit("." + own)))
                & F.startswith(F.col(path), F.lit(slash + start)))
        name, verdict = F.when(fits, F.lit(rule)).otherwise(name), F.when(fits, F.lit(kind)).otherwise(verdict)
    return name, verdict


@lru_cache(maxsize=100_000)
def split_name(name: str) -> tuple[str, ...]:
    """The cheapest sequence of words that make up a name."""
    # For each end: cost and start of the last word, if that is a listed word, and if it is another one.
    listed, other = [(0.0, 0)], [(math.inf, 0)]
    start = (0.0, 0)  # cheapest way to start the other word that now ends, less the letters before it
    best = [0.0]
    for end in range(1, len(name) + 1):
        listed.append(min(((best[at] + COSTS[name[at:end]], at) for at in range(max(0, end - LONGEST), end)
                           if name[at:end] in COSTS), default=(math.inf, 0)))
        if end >= SHORTEST:
            at = end - SHORTEST
            start = min(start, (listed[at][0] - at, at))
        other.append((start[0] + OTHER_WORD + end, start[1]) if end >= SHORTEST or end == len(name) else (math.inf, 0))
        best.append(min(listed[end][0], other[end][0]))
    words, end = [], len(name)
    while end:
        at = min(listed[end], other[end])[1]
        words.append(name[at:end])
        end = at
    return tuple(words[::-1])


@F.pandas_udf(ArrayType(StringType()))
def _url_words(names: pd.Series) -> pd.Series:
    return names.map(lambda own: [w for name in own for w in split_name(name)])


def _word_odds(judged: DataFrame) -> DataFrame:
    """``word``, its log ``odds`` of ``block`` and how many times it is ``seen``,
    for every word of the URLs."""
    unwanted = F.arrays_overlap("words", F.array(*map(F.lit, UNWANTED)))
    seen = judged.select(unwanted.alias("bad"), F.explode("words").alias("word"))
    first = judged.sparkSession.createDataFrame(
        [*((w, 20, 0) for w in UNWANTED), *((w, 0, 1) for w in ORDINARY.split())], "word string, bad long, good long")
    counts = (seen.groupBy("word").agg(F.sum(F.col("bad").cast("long")).alias("bad"),
                                       F.sum((~F.col("bad")).cast("long")).alias("good"))
              .unionByName(first).groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    counts = stored(counts, "word-counts")
    size, bad, good = counts.agg(F.count(F.lit(1)), F.sum("bad"), F.sum("good")).first()
    return counts.select("word", (F.col("bad") + F.col("good")).alias("seen"),
                         (F.log((F.col("bad") + 1) / F.lit(float(bad + size)))
                          - F.log((F.col("good") + 1) / F.lit(float(good + size)))).alias("odds"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], key: str = "page_id", url: str = "url") -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits,
    or null), ``verdict`` (``allow`` or ``block``) and ``score``, the log odds
    of ``block`` by the URL's words.  A null URL, or one without words, is
    scored by ``PRIOR`` alone."""
    host, path = url_parts(url)
    names = F.filter(F.split(F.regexp_replace(F.concat_ws(" ", "host", F.lower("path")), "[^a-z]+", " "), " "),
                     lambda n: (n != "") & ~n.isin(PLAIN_LABELS))
    urls = stored(pages.select(F.col(key).alias("page_id"), host.alias("host"), path.alias("path"))
                  .withColumn("words", _url_words(names)).withColumn("row", F.monotonically_increasing_id()), "urls")
    scores = (join_per_key(urls.select("row", F.explode("words").alias("word")), _word_odds(urls), ("word",), "seen")
              .groupBy("row").agg((F.sum("odds") + PRIOR).alias("score")))

    rule, verdict = matching_rule(rules)
    return urls.join(scores, "row", "left").withColumn("score", F.coalesce("score", F.lit(PRIOR))).select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")
