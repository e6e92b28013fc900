"""Text operators against brute force, round trips and held-out accuracy.

All texts, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import tokenizers
import xxhash
from pyspark.sql import functions as F

from salesflow.llm import boosting, divergence, language, nearest, packing, pieces, pseudonyms, quality, queries, simhash, urls

TEXTS = [
    None, "", " \t\n", "one", "one two three", "a b c d e f g " * 30, "a b c d e f g " * 30, "Zwölf Boxkämpfer\x85jagen ▁ Viktor 😀",
    "x" * 5000, "a<|endoftext|> b", "the of and\nthe of and\n\n \nthe of and\n# * $ %", " ".join(f"w{i % 90}" for i in range(7000)),
]
ROWS = [(i, t, "en" if i % 2 else None, "clash") for i, t in enumerate(TEXTS)] + [(3, "one", "en", "clash"), (None, "no id", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, fingerprint string").repartition(3)


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


def as_key(value):
    return (value is None, value)


def test_fingerprints_match_the_definition(docs):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = Counter((r.doc_id, r.fingerprint % 2**64) for r in simhash.fingerprints(docs, 4).collect())
    assert got == Counter((i, brute(t)) for i, t, _, _ in ROWS)


@pytest.mark.parametrize("crowded", [1, 64])
def test_linked_fingerprints_form_the_true_groups(spark, crowded):
    rng = np.random.default_rng(5)
    prints = {int(x) for x in rng.integers(0, 2**63, 40)}
    for base in list(prints)[:8]:
        for _ in range(12):
            base ^= sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False))
            prints.add(base)
    groups = {x: x for x in prints}

    def root(x):
        while groups[x] != x:
            x = groups[x]
        return x

    def partition(pairs):
        groups.update({x: x for x in prints})
        for a, b in pairs:
            a, b = sorted((root(a), root(b)))
            groups[b] = a
        return {x: root(x) for x in prints}

    want = partition((a, b) for a, b in product(prints, prints) if a < b and (a ^ b).bit_count() <= 4)
    points = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(points, 4, crowded).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert partition(links) == want


def test_near_duplicates_of_odd_rows(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == len(ROWS)
    group = {r.doc_id: r.component_id for r in rows}
    assert group[0] == group[1] == group[2] == 0 and group[6] == 5 and group[3] == 3
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_broadcast_no_table(docs):
    points = simhash.fingerprints(docs, 4).select("fingerprint").distinct()
    for found in (simhash.fingerprint_links(points, 4), simhash.fingerprint_links(points, 4, crowded=1), simhash.near_duplicates(docs)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_counts_match_the_definition(docs):
    def brute(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
        symbols = sum(c in "#*$%&|<>" for c in text)
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)

    rows = divergence.judge_distribution(docs).collect()
    got = sorted(((r.doc_id, *r[1:6]) for r in rows), key=lambda r: as_key(r[0]))
    assert got == sorted(((i, *brute(t)) for i, t, _, _ in ROWS), key=lambda r: as_key(r[0]))
    assert all(not r.kept for r in rows if r.base_failed)
    assert divergence.judge_distribution(docs.limit(0)).count() == 0


def test_divergence_and_quality_tell_bad_documents(spark, corpus):
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))
    truth = dict(labels.select("doc_id", "quality").collect())
    judged = [(truth[r.doc_id], r.kept) for r in divergence.judge_distribution(corpus).collect() if r.doc_id in truth]
    assert np.mean([kept for good, kept in judged if good and kept is not None]) > 0.8
    assert np.mean([kept for good, kept in judged if not good]) < 0.1
    model = quality.fit_quality(corpus, labels)
    scored = quality.score_quality(corpus, model).withColumn("held", queries.held_out("doc_id")).where("held").collect()
    right = [(r.quality_score >= 0.7) == truth[r.doc_id] for r in scored if r.doc_id in truth]
    assert np.mean(right) > 0.93


def test_texts_without_common_words_are_rejected(corpus):
    usual = F.filter(F.split("text", r"\s+"), lambda w: ~w.isin(divergence.COMMON_WORDS))
    good = divergence.judge_distribution(corpus).where("kept and n_words > 150").select("doc_id").limit(40)
    # Keyword lists made for the test: real texts without their common words, whole and cut short.
    lists = corpus.join(good, "doc_id").withColumn("words", usual).select(
        F.explode(F.array(F.array_join("words", " "), F.array_join(F.slice("words", 1, 75), " "))).alias("text")
    )
    made = lists.select((-1 - F.monotonically_increasing_id()).alias("doc_id"), "text", F.lit(None).cast("string").alias("lang"))
    judged = divergence.judge_distribution(corpus.select("doc_id", "text", "lang").union(made)).where("doc_id < 0 and not base_failed").collect()
    assert len(judged) > 40 and np.mean([r.kept for r in judged]) < 0.1


def test_quality_without_labels_is_even(spark, docs):
    model = quality.fit_quality(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert {r.quality_score for r in quality.score_quality(docs, model).collect()} == {0.5}


def test_trees_learn_a_rule():
    rows = np.random.default_rng(1).random((2000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.3)).astype(float)
    model = boosting.fit(rows[:1500], labels[:1500])
    assert np.mean((model.probability(rows[1500:]) > 0.5) == labels[1500:]) > 0.95
    assert model.probability(rows[:0]).shape == (0,)


def test_forward_sum_counts_every_segmentation():
    names = ["", "▁", "a", "b", "ab", "▁a", "ba"]
    probability = np.random.default_rng(2).random((len(names), 2))
    lattice = language.Lattice(names, probability)

    def brute(word):
        if not word:
            return np.ones(2)
        cuts = [(names.index(word[:n]) if word[:n] in names else 0 if n == 1 else None, word[n:]) for n in range(1, len(word) + 1)]
        return sum(probability[i] * brute(rest) for i, rest in cuts if i is not None)

    for word in ("▁ab", "▁abab", "▁zab"):
        assert np.allclose(lattice.forward(lattice.edges([word]))[0, -1], brute(word))


def test_language_of_held_out_documents(corpus, docs):
    model = language.fit_languages(corpus, queries.tokenizer_file("piece_bpe_32k.model"))
    found = language.identify_language(corpus, model).where(queries.held_out("doc_id") & F.col("lang").isNotNull())
    assert np.mean([r.lang == r.lang_pred for r in found.collect()]) > 0.97
    odd = {r.doc_id: (r.lang_pred, r.lang_score) for r in language.identify_language(docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == ("und", 0.0)


def test_pseudonyms_keep_format_and_links(spark):
    text = (
        "bob.s@mail.example.com +1 (017) 555-7713 4111111111111111 4111 1111 1111 1111 10.0.0.1 1999-02-28 28.02.1999 "
        "123-45-6789 GB82WEST12345698765432"
    )
    same = "4111111111111112 300.1.1.1 1999-02-30 666-12-1234 version 2.0 token a1b2"
    frame = spark.createDataFrame([(1, text), (2, "x " + text), (3, same), (4, None), (5, ""), (1, text)], "doc_id long, text string")
    rows = pseudonyms.pseudonymise(frame, "key").collect()
    got = {r.doc_id: r.text for r in rows}
    assert len(rows) == 6 and got[3] == same and got[4] is None and got[5] == ""
    assert got[2] == "x " + got[1]
    shape = lambda t: re.sub(r"[a-z]", "a", re.sub("[A-Z]", "A", t))
    old, new = text.split(), got[1].split()
    assert not {x for x in old if re.search(r"\d{3}|@", x)} & set(new)
    assert re.sub(r"\d+", "9", shape(text)) == re.sub(r"\d+", "9", shape(got[1]))
    card = new[4]
    assert card == "".join(new[5:9]) and sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(card)) % 10 == 0
    assert new[10].split("-") == new[11].split(".")[::-1]
    account = new[13]
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_pseudonyms_of_other_common_formats(spark):
    # Made-up values, each followed by text that is not part of it.
    values = [
        "+44 7911 123456", "+49 30 1234567", "+33 1 23 45 67 89", "+44 (0)20 7946 0958", "12/31/1999", "31/12/1999", "1999-12-31",
        "BE68539007547034", "BE68 5390 0754 7034", "AT611904300234573201", "ES9121000418450200051332",
    ]
    rows = [(i, f"{v}{after}") for i, v in enumerate(values) for after in ("", " 12/31/1999", " ABCD")]
    rows += [(i, f"{v} 2024") for i, v in enumerate(values) if i not in (2, 3)]
    got = pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    new = {r.doc_id: r.text for r in got if len(r.text) == len(values[r.doc_id])}
    assert all(new[i] != v and re.sub(r"\d", "9", new[i]) == re.sub(r"\d", "9", v) for i, v in enumerate(values))
    assert {r.text[len(new[r.doc_id]) :] for r in got} == {"", " " + new[4], " ABCD", " 2024"}
    assert all(r.text.startswith(new[r.doc_id]) for r in got)
    month, day, year = new[4].split("/")
    assert int(day) > 12 and new[5] == f"{day}/{month}/{year}" and new[6] == f"{year}-{month}-{day}"


def test_digit_permutation_is_one_to_one(spark):
    moved = spark.range(1000).select(pseudonyms.permute_digits("k", "t", F.lpad(F.col("id").cast("string"), 3, "0")).alias("d"))
    assert {r.d for r in moved.collect()} == {f"{i:03}" for i in range(1000)}


def test_packed_sequences_hold_all_tokens(docs):
    cut = packing.tokenise(docs, queries.tokenizer_file("byte_bpe_50k.json"), 256)
    packed = packing.pack(cut, 256)
    rows = packed.collect()
    reference = tokenizers.Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    ids = lambda t: [*reference.encode(t or "", add_special_tokens=False).ids, 0]
    want = Counter((i, tuple(ids(t))) for i, t, _, _ in ROWS if i != 3)
    whole: dict = {}
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.length == len(r.ids) // 4 <= 256 and (r.piece == 0 or r.length == 256)
        if r.doc_id != 3:
            assert r.start == len(whole.setdefault(r.doc_id, []))
            whole[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert Counter((i, tuple(x)) for i, x in whole.items()) == want
    total = sum(r.length for r in rows)
    full = packing.sequences(packed).collect()
    assert len(full) == -(-total // 256) and sum(len(r.ids) for r in full) == 4 * total
    for r in rows:
        place = next(s.ids for s in full if s.sequence_id == r.sequence_id)
        assert place[4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    assert packing.pack(cut.limit(0), 256).count() == 0


def test_plan_uses_every_piece_once():
    histogram = np.random.default_rng(3).integers(0, 400, 129)
    histogram[0], used = 0, np.zeros(129, int)
    plan = packing.plan_sequences(histogram, 128)
    for pattern, count in plan:
        assert sum(length * copies for length, copies in pattern) <= 128
        for length, copies in pattern:
            used[length] += copies * count
    assert (used == histogram).all()
    # pieces over half a sequence never share one
    least = max((histogram * np.arange(129)).sum() / 128, histogram[65:].sum())
    assert sum(count for _, count in plan) <= 1.01 * least + 1


def test_sentencepiece_round_trip_and_best_path(docs):
    vocabulary = pieces.load_vocabulary(queries.tokenizer_file("piece_bpe_32k.model"))
    rows = pieces.decode(pieces.encode(docs, vocabulary), vocabulary).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((i, t or "") for i, t, _, _ in ROWS)
    small = pieces.Vocabulary([("▁a", 1, -2.0), ("b", 2, -3.0), ("▁", 3, -2.5), ("ab", 4, -1.0), ("▁ab", 5, -4.0)], list(range(100, 356)))
    frame = docs.sparkSession.createDataFrame([(1, "ab"), (2, "b é")], "doc_id long, text string")
    assert dict(pieces.encode(frame, small).collect()) == {1: [3, 4], 2: [3, 2, 3, 100 + 0xC3, 100 + 0xA9]}
    assert pieces.encode(docs.limit(0), vocabulary).count() == 0


def test_long_words_follow_the_best_path(spark):
    vocabulary = pieces.load_vocabulary(queries.tokenizer_file("piece_bpe_32k.model"))
    words = ["internationalization" * 50, "ab1" * 90, "q" * 500, "z" * 5000, "thequickbrownfox" * 9 + "漢字" * 40]
    frame = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    got = dict(pieces.encode(frame, vocabulary).collect())
    for i, word in enumerate(words):
        whole = pieces.spell(pieces.long_path(pieces.SPACE + word, vocabulary), vocabulary)
        score = {n: s for _, n, s in vocabulary.pieces}
        total = lambda ids: sum(score.get(x, pieces.FALLBACK_SCORE / 3) for x in ids)
        # Sums of 32-bit scores may tie differently; the path found is as good.
        assert got[i] == whole or abs(total(got[i]) - total(whole)) < 1e-2


def test_texts_are_encoded_where_they_are_read(corpus):
    vocabulary = pieces.load_vocabulary(queries.tokenizer_file("piece_bpe_32k.model"))
    found = pieces.decode(pieces.encode(corpus, vocabulary), vocabulary)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_ids_follow_the_best_of_all_segmentations(monkeypatch):
    monkeypatch.setattr(pieces, "WORDS_AT_ONCE", 5)
    monkeypatch.setattr(pieces, "CACHED_WORDS", 3)
    known = {"▁": -2.5, "a": -3.0, "b": -3.5, "ab": -5.0, "▁a": -4.25, "bab": -7.75, "abba": -9.0}
    names = list(known)
    vocabulary = pieces.Vocabulary([(p, i, s) for i, (p, s) in enumerate(known.items())], list(range(100, 356)))

    def by_hand(text):
        """The highest score over all ways to write the text."""
        return max((s + by_hand(text[len(p) :]) for p, s in known.items() if text.startswith(p)), default=-1e9 if text else 0.0)

    texts = ["".join(x) for n in range(1, 7) for x in product("ab ", repeat=n)]
    encoder = pieces.Encoder(vocabulary)
    for at in range(0, len(texts), 50):
        for text, ids in zip(texts[at : at + 50], encoder([t.encode() for t in texts[at : at + 50]]).to_pylist(), strict=True):
            marked = "▁" + text.replace(" ", "▁")
            assert "".join(names[i] for i in ids) == marked and sum(known[names[i]] for i in ids) == by_hand(marked)
    assert encoder([None, b"", "a\0é".encode()]).to_pylist() == [[], [], [4, 100, 100 + 0xC3, 100 + 0xA9]]


def test_url_rules_and_words(spark):
    file = queries.tokenizer_file("word_bpe_49k.json")
    costs = urls.word_costs(file)
    assert urls.split_name("freebetsonline", costs) == ["free", "bets", "online"]
    given = {
        1: "https://Shop.Example.com/en/1?x", 2: "http://www.example.com/en/", 3: "a://b.net/es/", 4: "a://b.net/de/", 5: None,
        6: "no host", 7: "x://casinowin.org/en/1", 8: "https://x.com", 9: "x://quietgarden.org/en/2",
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in given.items()], "page_id long, url string, host string")
    got = {r.page_id: r for r in urls.judge_urls(pages, queries.URL_RULES, file).collect()}
    assert [got[i].rule for i in range(1, 5)] == ["example.com/en/", "www.example.com/en/", "net/es/", None]
    assert got[1].host == "shop.example.com" and got[1].path == "/en/1" and got[5].host == got[6].path == ""
    assert got[8].rule is None and got[8].path == ""
    assert got[7].verdict == "block" and got[9].verdict == "allow"
    assert urls.judge_urls(pages.limit(0), queries.URL_RULES, file).count() == 0


def test_names_are_split_at_the_cheapest_places():
    costs = {"a": 2.0, "ab": 3.0, "ba": 3.5, "abab": 5.5, "b": 4.0, "internationalizations": 9.0}

    def by_hand(name):
        """The lowest cost over all ways to write the name."""
        return min((costs[name[:n]] + by_hand(name[n:]) for n in range(1, len(name) + 1) if name[:n] in costs), default=0.0 if not name else 1e9)

    for name in ["ab", "aab", "ababa", "bbabab", "baabab", "abababab", "ainternationalizationsb"]:
        words = urls.split_name(name, costs)
        assert "".join(words) == name and sum(map(costs.get, words)) == by_hand(name)


def test_unwanted_hosts_without_a_listed_word_are_found(spark):
    # addresses made up for the test; the last two share only unlisted words with unwanted ones
    unwanted = [f"x://{a}{b}.org/{i}" for i in range(4) for a in ("cheap", "free", "discount") for b in ("pills", "casino", "bets")]
    wanted = [f"x://{a}{b}.org/{i}" for i in range(12) for a in ("quiet", "green", "local") for b in ("garden", "library", "weather")]
    given = [*unwanted, *wanted, "x://cheapdiscount.org/1", "x://greenweather.org/shop"]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(pages, {}, queries.tokenizer_file("word_bpe_49k.json")).collect()}
    assert [got[i] for i in range(len(given))] == ["block"] * len(unwanted) + ["allow"] * len(wanted) + ["block", "allow"]


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.integers(-3, 4, 5).astype(float).tolist()) for i in range(300)]
    vectors += [(300, None), (301, [1.0, None, 1.0, 1.0, 1.0]), (302, [float("nan")] * 5), (303, [0.0] * 5), (5, vectors[5][1])]
    frame = nearest.scaled(spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3))
    queries_ = frame.where("vec_id % 50 = 0 or vec_id = 303")
    monkeypatch.setattr(nearest, "QUERIES_AT_ONCE", 3)
    usable = {i: np.array(v) * 256 for i, v in vectors if v and None not in v and not np.isnan(v).any()}
    got = sorted(tuple(r) for r in nearest.nearest(frame, queries_, 5).collect())
    want = []
    for q in [*range(0, 300, 50), 303]:
        best = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(want)


def test_all_segmentations_of_long_words_are_summed():
    names = ["", "▁", "a", "b", "ab", "▁ab", "abababababab"]
    model = language.LanguageModel(["x", "y"], names, np.array([[0.1, 0.2]] * len(names)) * np.arange(1, 8)[:, None] / 7)
    lattice = language.Lattice(model.pieces, model.probability)
    for word in ("▁abab", "▁" + "ab" * 15, "▁cab" + "ab" * 9):
        whole = lattice.forward(lattice.edges([word]))[0, -1]
        assert np.allclose(lattice.log_sum(word), np.log(whole))
    scorer = language.Scorer(model)
    assert np.isfinite(lattice.log_sum("▁" + "abc" * 2000)).all()
    assert scorer(["½ ²".encode(), ("ab" * 400).encode()])[0] == ["und", "y"]
