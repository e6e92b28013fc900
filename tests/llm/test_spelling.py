"""Spelling variants against a comparison of all pairs; words are made up for the test."""

import random
import re
from collections import Counter

import pytest

from salesflow.llm import spelling


def brute(texts, shortest, least):
    counts = Counter(
        w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= shortest
    )
    words = {w: n for w, n in counts.items() if n >= least}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    rows = {}
    for w, n in words.items():
        around = [(-words[x], x) for x in words if near(w, x)]
        best = min(around, default=None)
        form = best[1] if best and -best[0] >= 10 * n else None
        rows[w] = (n, len(around), form, words[form] if form else None)
    for w in rows:
        root = w
        while rows[root][2]:
            root = rows[root][2]
        yield (w, *rows[w], root)


@pytest.mark.parametrize("shortest", [7, 3])
def test_variants_match_all_pairs(spark, monkeypatch, shortest):
    rng = random.Random(shortest)
    bases = ["".join(rng.choices("abéÿ", k=rng.randint(shortest, shortest + 6))) for _ in range(60)]
    bases += ["l" * 200, "l" * 199, "l" * 198 + "ab", "aaaaaaa", "aaaaaaaa", "baaaaaaa", "aaaaaaab"]
    texts = [None, "", "12 34", "ONE word"]
    for base in bases:
        for _ in range(6):
            at = rng.randrange(len(base))
            changed = base[:at] + rng.choice(["", "a", "xy", base[at] * 2]) + base[at + 1 :]
            texts.append(f"{changed.upper()}, " * rng.choice([1, 2, 3, 30, 400]) + f"{base}_{base}")
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(5)
    found = spelling.spelling_variants(docs, shortest).select("word", "n", "n_near", "form", "form_n", "root").collect()
    # Upper-case letters beyond A-Z stay as they are, in the texts and in the comparison.
    assert sorted(map(tuple, found), key=str) == sorted(brute(texts, shortest, 2), key=str)
    assert spelling.spelling_variants(docs.limit(0)).collect() == []

    # Groups larger than a block, and batches that end inside them.
    words = spelling.word_counts(docs, shortest)
    rows = spelling.gaps(words, shortest).coalesce(1).sortWithinPartitions("rest").toArrow()

    def near_counts():
        counts = Counter()
        for part in spelling._match_groups(rows.to_batches(max_chunksize=50)):
            counts.update(dict.fromkeys(part["word"].to_pylist(), 0))
            for word, near in zip(part["word"].to_pylist(), part["near"].to_pylist(), strict=True):
                counts[word] += near
        return counts

    whole = near_counts()
    monkeypatch.setattr(spelling, "READ", 40)
    monkeypatch.setattr(spelling, "BLOCK", 64)
    assert near_counts() == whole
