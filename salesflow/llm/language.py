"""Language identification with unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum, over all ways to cut it into pieces, of
the product of their probabilities; the forward algorithm adds them up in one
pass over the word's positions.  A text takes the language under which its
words are likeliest.  Piece probabilities are learnt by expectation
maximisation from the words of a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.tables import held_out, stored, text_slices, with_text_results

SAMPLE_DOCS = 1_500
ROUNDS = 2
UNDETERMINED = "und"
WORD_START = "▁"
# Longer words are summed one by one, with scaled numbers, and teach nothing.
MAX_WORD = 48
# Expected uses added to each piece, so that none is impossible.
SMOOTHING = 0.1
CACHED_WORDS = 200_000
LETTERS = re.compile(r"[^\W\d_]+")


def words_of(text: bytes | None) -> list[str]:
    """Lower-cased runs of letters; signs such as ² and ½ are none."""
    words = LETTERS.findall(text.decode("utf-8", "replace").lower()) if text else []
    if all(map(str.isalpha, words)):
        return words
    return [x for w in words for x in "".join(c if c.isalpha() else " " for c in w).split()]


def load_pieces(model_file: str) -> list[str]:
    """Letter pieces of a SentencePiece vocabulary, lower-cased, with the mark
    that starts a word kept; the first place is for letters it lacks."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    plain = {p for p in pieces if (p.removeprefix(WORD_START) or "a").isalpha()}
    return ["", *sorted(plain | {WORD_START})]


@dataclass(frozen=True)
class LanguageModel:
    """probability: (pieces, languages)."""

    languages: list[str]
    pieces: list[str]
    probability: np.ndarray


class Lattice:
    """Forward and backward sums over the segmentations of many words at once."""

    def __init__(self, pieces: list[str], probability: np.ndarray):
        self.index = {p: i for i, p in enumerate(pieces)}
        self.longest = max(1, *map(len, pieces))
        # One more row, of zeros, for substrings that are no piece.
        self.none = len(pieces)
        self.probability = np.vstack([probability, np.zeros(probability.shape[1])])

    def edges(self, words: list[str]) -> np.ndarray:
        """Piece index of every substring, (words, end - 1, length - 1), for words of one length."""
        n, find = len(words[0]), self.index.get
        spans = [(end - size, end, size) for end in range(1, n + 1) for size in range(1, min(end, self.longest) + 1)]
        # A letter without a piece of its own uses place 0.
        missing = [0 if size == 1 else self.none for _, _, size in spans]
        found = [find(w[a:b], other) for w in words for (a, b, _), other in zip(spans, missing, strict=True)]
        edges = np.full((len(words), n, self.longest), self.none)
        edges[:, [b - 1 for _, b, _ in spans], [size - 1 for _, _, size in spans]] = np.reshape(found, (len(words), -1))
        return edges

    def forward(self, edges: np.ndarray) -> np.ndarray:
        """(words, positions, languages): probability of each word's beginning."""
        count, n, _ = edges.shape
        sums = np.zeros((count, n + 1, self.probability.shape[1]))
        sums[:, 0] = 1
        for end in range(1, n + 1):
            for size in range(1, min(end, self.longest) + 1):
                sums[:, end] += sums[:, end - size] * self.probability[edges[:, end - 1, size - 1]]
        return sums

    def log_sum(self, word: str) -> np.ndarray:
        """Log-probability of a word of any length under each language."""
        scale = np.zeros(self.probability.shape[1])
        recent = [np.ones_like(scale)]
        for end in range(1, len(word) + 1):
            total = np.zeros_like(scale)
            for size, before in enumerate(reversed(recent), 1):
                piece = self.index.get(word[end - size : end], 0 if size == 1 else self.none)
                if piece != self.none:
                    total = total + before * self.probability[piece]
            recent = [*recent[-self.longest + 1 :], total] if self.longest > 1 else [total]
            if total.min() < 1e-100:
                scale += np.log(total)
                recent = [x / total for x in recent]
        return scale + np.log(recent[-1])

    def expected(self, edges: np.ndarray, uses: np.ndarray) -> np.ndarray:
        """Expected uses of every piece, given how often each language uses each word."""
        count, n, _ = edges.shape
        ahead = self.forward(edges)
        back = np.zeros_like(ahead)
        back[:, n] = uses / np.maximum(ahead[:, n], 1e-300)
        total = np.zeros_like(self.probability)
        for end in range(n, 0, -1):
            for size in range(1, min(end, self.longest) + 1):
                at = edges[:, end - 1, size - 1]
                through = self.probability[at] * back[:, end]
                back[:, end - size] += through
                np.add.at(total, at, through * ahead[:, end - size])
        return total[:-1]


def _by_length(words: Iterable[str], most: int = 4096) -> Iterator[list[str]]:
    groups: dict[int, list[str]] = {}
    for word in words:
        group = groups.setdefault(len(word), [])
        group.append(word)
        if len(group) == most:
            yield groups.pop(len(word))
    yield from groups.values()


def _word_uses(sample: DataFrame) -> DataFrame:
    """lang, word and uses over the sample, words marked as the lattice reads them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                uses: Counter = Counter()
                for lang, text in zip(part.column(0).to_pylist(), texts, strict=True):
                    uses.update((lang, WORD_START + word) for word in words_of(text) if len(word) < MAX_WORD)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k[0] for k in uses], pa.string()), pa.array([k[1] for k in uses], pa.string()), pa.array(list(uses.values()), pa.int64())],
                    names=["lang", "word", "uses"],
                )

    words = sample.select("lang", "text").mapInArrow(run, "lang string, word string, uses long")
    return words.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))


def _expected_uses(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """One expectation step, run where the words are; only piece totals come back."""
    column = {lang: i for i, lang in enumerate(model.languages)}
    n_languages = len(column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model.pieces, model.probability)
        total = np.zeros_like(model.probability)
        for batch in batches:
            uses: dict[str, np.ndarray] = {}
            for lang, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                uses.setdefault(word, np.zeros(n_languages))[column[lang]] += n
            for group in _by_length(uses):
                total += lattice.expected(lattice.edges(group), np.array([uses[w] for w in group]))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], names=["place", "uses"])

    sums = words.mapInArrow(run, "place long, uses double").groupBy("place").agg(F.sum("uses")).collect()
    total = np.zeros(model.probability.size)
    for place, uses in sums:
        total[place] = uses
    return total.reshape(model.probability.shape)


def fit_languages(docs: DataFrame, model_file: str, sample_docs: int = SAMPLE_DOCS, rounds: int = ROUNDS) -> LanguageModel:
    """Learn piece probabilities from docs (doc_id, text, lang) outside the held-out quarter.

    Null languages are ignored.  About ``sample_docs`` documents of each
    language are used, chosen by a hash of their id, whatever the size of the
    table; the result is one row per vocabulary piece and language."""
    pieces = load_pieces(model_file)
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id"))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    model = LanguageModel(languages, pieces, np.full((len(pieces), len(languages)), 1 / len(pieces)))
    if not languages:
        return model
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, sample_docs / n))).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    words = stored(_word_uses(known.where(place < share)), "language-words")
    for _ in range(rounds):
        uses = _expected_uses(words, model) + SMOOTHING
        model = LanguageModel(languages, pieces, uses / uses.sum(axis=0))
    return model


class Scorer:
    """Log-probabilities of words under each language, remembered between batches."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.lattice = Lattice(model.pieces, model.probability)
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.rows = np.zeros((0, len(self.model.languages)))

    def learn(self, words: Iterable[str]) -> None:
        new = [w for w in dict.fromkeys(words) if w not in self.place]
        logs: dict[str, np.ndarray] = {}
        for group in _by_length(WORD_START + w for w in new if len(w) < MAX_WORD):
            logs.update(zip(group, np.log(np.maximum(self.lattice.forward(self.lattice.edges(group))[:, -1], 1e-300)), strict=True))
        rows = [logs[WORD_START + w] if len(w) < MAX_WORD else self.lattice.log_sum(WORD_START + w) for w in new]
        if rows:
            self.place.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.rows = np.vstack([self.rows, rows])

    def __call__(self, texts: list[bytes | None]) -> tuple[list[str], list[float]]:
        names, scores = [], []
        found = [words_of(t) for t in texts]
        if len(self.place) > CACHED_WORDS:
            self.clear()
        self.learn(w for words in found for w in words)
        for words in found:
            if not words or not self.model.languages:
                names.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total = self.rows[list(map(self.place.__getitem__, words))].sum(axis=0)
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            names.append(self.model.languages[best])
            scores.append(float(odds[best] / odds.sum()))
        return names, scores


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of docs (all by default), ``lang_pred`` and
    ``lang_score``, the probability of that language given the text.

    A null text, one without letters, or a model without languages gives
    ``und`` and score 0.  Equal scores take the first language by name.
    Repeated rows are scored alike; an empty table gives an empty result."""
    scorer: list[Scorer] = []

    def compute(texts: list) -> tuple[list[str], list[float]]:
        if not scorer:
            scorer.append(Scorer(model))
        return scorer[0](texts)

    return with_text_results(docs, keep, {"lang_pred": "string", "lang_score": "double"}, compute)
