"""Filtering web pages by their address.

Names in hosts are often written without spaces.  A Viterbi search splits them
into the likeliest words of a fixed public vocabulary, whose merge order gives
the word frequencies.  A multinomial naive Bayes model over the words of host
and path then tells unwanted addresses from others.  Stated rules for hosts
and paths come first.

Every word comes from the vocabulary, so the model's size is bounded by it.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.tables import stored

# Hosts with one of these words are the examples of unwanted pages that the
# model learns from; it extends them to the words that occur beside them.
UNWANTED_WORDS = ["ads", "adult", "bets", "casino", "pills", "porn", "spam", "viagra", "xxx"]
NUMBER = "<number>"
OTHER = "<other>"
SMOOTHING = 1.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null if none fits.

    rules maps a host with a path, like ``example.com/en/``, to a verdict.  It
    fits the host and its subdomains where the path starts with the rule's."""
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def word_costs(vocabulary_file: str) -> dict[str, float]:
    """Negative log-probability of every whole word of a BPE vocabulary.

    Its tokens are numbered in order of frequency; by Zipf's law the n-th word
    has a probability in proportion to 1/n."""
    with open(vocabulary_file, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    ends = "</w>"
    words = sorted((n, t.removesuffix(ends)) for t, n in tokens.items() if t.endswith(ends))
    words = [w for _, w in words if re.fullmatch(r"[a-z]{2,}|[ai]", w)]
    scale = math.log(sum(1 / n for n in range(1, len(words) + 1)))
    costs = {w: scale + math.log(n) for n, w in enumerate(words, 1)}
    return costs | {w: costs.get(w, scale + math.log(len(words))) for w in UNWANTED_WORDS}


def split_name(name: str, costs: dict[str, float]) -> list[str]:
    """The cheapest way to write a run of letters as words.

    A letter outside all words becomes ``<other>`` at a high cost; among equal
    costs the longer last word wins."""
    unknown, longest = 2 * max(costs.values(), default=10.0), max(map(len, costs), default=1)
    best, last = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1] + costs.get(name[end - 1], unknown), end - 1)]
        options += [
            (best[start] + costs[name[start:end]], start)
            for start in range(max(0, end - longest), end - 1)
            if name[start:end] in costs
        ]
        cost, start = min(options)
        best.append(cost)
        last.append(start)
    words, end = [], len(name)
    while end:
        word = name[last[end] : end]
        words.append(word if word in costs else OTHER)
        end = last[end]
    return words[::-1]


def tokens(text: str, costs: dict[str, float], split=None) -> list[str]:
    """Words of a host or path; each number counts as ``<number>``, other signs as ``<other>``."""
    split = split or (lambda name: split_name(name, costs))
    found: list[str] = []
    for run in re.findall(r"[a-z]+|[0-9]+|[^a-z0-9./_\-]+", text.lower()):
        found += split(run) if "a" <= run[0] <= "z" else [NUMBER if run[0].isdigit() else OTHER]
    return found


def with_tokens(urls: DataFrame, costs: dict[str, float]) -> DataFrame:
    """urls with ``tokens``: words of host and path, host words marked with ``@``."""
    schema = urls.select("*", F.array().cast("array<string>").alias("tokens")).schema

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split = lru_cache(100_000)(lambda name: split_name(name, costs))
        for frame in frames:
            words = [
                ["@" + w for w in tokens(host, costs, split)] + tokens(path, costs, split)
                for host, path in zip(frame["host"], frame["path"], strict=True)
            ]
            yield frame.assign(tokens=pd.Series(words, index=frame.index, dtype=object))

    return urls.mapInPandas(run, schema)


def fit_unwanted(examples: DataFrame) -> tuple[dict[str, float], float]:
    """Log-odds of every word, and of an address without words, that a page is unwanted.

    examples has tokens and unwanted (boolean).  Word counts are added up in
    Spark over all examples; the result has a row for each vocabulary word at
    most."""
    wanted = lambda flag: F.count_if(F.col("unwanted") == flag)
    pages = examples.agg(wanted(True), wanted(False)).first()
    words = examples.select("unwanted", F.explode("tokens").alias("word"))
    counts = words.groupBy("word").agg(wanted(True).alias("bad"), wanted(False).alias("good")).collect()
    size = len(counts) + 1
    bad, good = (math.log(sum(r[k] for r in counts) + SMOOTHING * size) for k in ("bad", "good"))
    odds = {r.word: math.log(r.bad + SMOOTHING) - bad - math.log(r.good + SMOOTHING) + good for r in counts}
    return odds, math.log(pages[0] + SMOOTHING) - math.log(pages[1] + SMOOTHING)


def judge_urls(pages: DataFrame, rules: dict[str, str], vocabulary_file: str) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and score of every page.

    pages needs page_id and url; other columns are ignored.  A null url or one
    without ``://`` has an empty host and path; no rule fits it and the model
    judges it by the share of unwanted pages.  score is the model's probability
    that the page is unwanted.  Repeated rows are judged alike; an empty table
    gives an empty result."""
    costs = word_costs(vocabulary_file)
    url = F.col("url").cast("string")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    read = stored(with_tokens(parts, costs), "url-tokens")
    unwanted = F.arrays_overlap("tokens", F.lit(["@" + w for w in UNWANTED_WORDS]))
    odds, prior = fit_unwanted(read.select("tokens", unwanted.alias("unwanted")))

    @F.pandas_udf("double")
    def score(words: pd.Series) -> pd.Series:
        margin = np.array([prior + sum(odds.get(w, 0.0) for w in row) for row in words], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    judged = read.withColumn("score", score("tokens"))
    by_model = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, by_model).alias("verdict"), "score"
    )
