"""Token counts against the tokenizer's own library; texts are made up for the test."""

import os
import random

from tokenizers import Tokenizer

from salesflow.llm import token_counts


def test_counts_equal_the_library(spark, monkeypatch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    signs = ["a", "Ab", "é", "ß", " ", "  ", "\n", "\t", " ", " ", "'s", "'", "7", "٣", "²", "漢字", "😀", "!", "՘", "\U000323b0", "\x1c", "\x85", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(300)]
    texts += [None, "", "<|endoftext|>", "a<|endoftext|><|endoftext|> b", "x" * 30_000, "word " * 5_000, "same", "same"]
    rows = [(i if i % 7 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    monkeypatch.setattr(token_counts, "LISTED_TEXT", 1000)
    got = [tuple(r) for r in token_counts.count_tokens(docs, file).collect()]
    encoder = Tokenizer.from_file(file)
    want = [(i, len(encoder.encode(t or "", add_special_tokens=False))) for i, t, _ in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(docs.limit(0), file).collect() == []


def test_a_full_cache_starts_again_from_the_frequent_tier(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHED", 3)
    text = token_counts.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths = token_counts.TokenLengths(text, token_counts.expand(token_counts.compact({"the": 1})))
    assert lengths.count("the qqq www eee rrr the") == len(lengths.encoder.encode("the qqq www eee rrr the"))
    assert len(lengths) <= 3 and lengths["the"] == 1
