"""SentencePiece encoding by the likeliest path through each word's lattice.

A text, with spaces written as ``▁``, falls into words that no piece crosses.
The pieces found in a word are the edges of a lattice over its positions, and
the best path through it gives the word's ids (Viterbi).

Documents are encoded where they are read, so neither texts nor words are
shuffled.  A task finds the paths of its new words many at a time, and keeps the
ids of a bounded number of words for the texts that follow.

Long words are cut where no piece can span the cut, which leaves the best path
as it is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.tables import text_slices

SPACE = "▁"
# Stands for a ▁ of the text itself, which is spelt in bytes; no text holds this noncharacter.
LITERAL_MARK = "\uffff"
WORDS = re.compile(rf"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
# Words are cut once a part has this many characters.
PART = 64
# Longer parts are encoded one by one.
TOGETHER = 2 * PART
# Words whose paths are found at once, and words whose ids a task remembers.
WORDS_AT_ONCE = 4096
CACHED_WORDS = 200_000
# Text in bytes that is split into words at once, unless one document is longer.
BLOCK_TEXT = 8 << 20
# Below every sum of pieces that spells the same characters.
FALLBACK_SCORE = -100.0
CODE_POINTS = 0x110000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and log-probabilities, and the ids of the 256 bytes."""

    pieces: list[tuple[str, int, float]]
    byte_ids: list[int]

    @cached_property
    def longest(self) -> int:
        return max(len(p) for p, _, _ in self.pieces)

    @cached_property
    def by_piece(self) -> dict[str, tuple[int, float]]:
        return {p: (i, s) for p, i, s in self.pieces}


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model that can fall back to bytes.

    A unigram model's scores are log-probabilities.  A BPE model's scores are
    merge ranks 0, -1, -2, ...; by Zipf's law the n-th piece gets a
    probability in proportion to 1/n, as a 32-bit number like the stored ones."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in plain]
    if all(s == int(s) for s in scores):
        scale = math.log(sum(1 / (1 - s) for s in scores))
        scores = [float(np.float32(-math.log(1 - s) - scale)) for s in scores]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    return Vocabulary([(model.id_to_piece(i), i, s) for i, s in zip(plain, scores, strict=True)], byte_ids)


def parts_of(word: str, vocabulary: Vocabulary) -> Iterator[str]:
    """A long word in parts, cut where no piece spans the cut."""
    start = reach = 0
    for at in range(len(word)):
        if at >= reach and at - start >= PART:
            yield word[start:at]
            start = at
        sizes = range(min(vocabulary.longest, len(word) - at), 1, -1)
        reach = max(reach, at + next((n for n in sizes if word[at : at + n] in vocabulary.by_piece), 1))
    yield word[start:]


def words_of(text: bytes | None, vocabulary: Vocabulary) -> list[str]:
    """The text's words, the first with a space before it, and long ones in parts."""
    if not text:
        return []
    marked = text.decode("utf-8", "replace").replace(SPACE, LITERAL_MARK).replace(" ", SPACE)
    words = WORDS.findall(SPACE + marked)
    if max(map(len, words)) <= PART:
        return words
    return [part for word in words for part in (parts_of(word, vocabulary) if len(word) > PART else (word,))]


def long_path(word: str, vocabulary: Vocabulary) -> list[int]:
    """Ids along the best path through a word of any length.

    Of equal scores the longer last piece wins.  A character without a piece
    has its inverted code point for an id, which ``spell`` turns into bytes."""
    scores, ways = [0.0], [(0, 0)]
    for stop in range(1, len(word) + 1):
        best = None
        for start in range(max(0, stop - vocabulary.longest), stop):
            known = vocabulary.by_piece.get(word[start:stop])
            if known is None and stop - start == 1:
                known = (~ord(word[start]), FALLBACK_SCORE)
            if known and (best is None or scores[start] + known[1] > best[0]):
                best = (scores[start] + known[1], start, known[0])
        scores.append(best[0])
        ways.append(best[1:])
    ids, at = [], len(word)
    while at:
        at, piece = ways[at]
        ids.append(piece)
    return ids[::-1]


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about BLOCK_TEXT bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
    block = (np.cumsum(sizes) - 1) // BLOCK_TEXT
    starts = np.flatnonzero(np.diff(block, prepend=-2)).tolist()
    for start, stop in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, stop - start)


def spell(ids: list[int], vocabulary: Vocabulary) -> list[int]:
    """ids with the inverted code points of characters without a piece replaced by the ids of their bytes."""
    if all(i >= 0 for i in ids):
        return ids
    text = lambda i: chr(~i).replace(LITERAL_MARK, SPACE).encode()
    return [x for i in ids for x in ([i] if i >= 0 else [vocabulary.byte_ids[b] for b in text(i)])]


class Lattices:
    """Best paths through many words at once.

    Beginnings of pieces are numbered by length and then by code points, from 1;
    0 is the empty one, and stands for none where one was looked for.  So the
    pairs of a beginning and its next character are in order too."""

    def __init__(self, vocabulary: Vocabulary):
        starts = {p[:n] for p in vocabulary.by_piece for n in range(1, len(p) + 1)}
        number = {"": 0} | {p: i for i, p in enumerate(sorted(starts, key=lambda p: (len(p), p)), 1)}
        self.longer = np.array([number[p[:-1]] * CODE_POINTS + ord(p[-1]) for p in number if p])
        self.goes_on = np.isin(np.arange(len(number)), self.longer // CODE_POINTS)
        self.goes_on[0] = False
        found = [vocabulary.by_piece.get(p, (0, -np.inf)) for p in number]
        self.ids = np.array([i for i, _ in found])
        self.scores = np.array([s for _, s in found])

    def extend(self, start: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Numbers of the beginnings that are one character longer."""
        wanted = start * CODE_POINTS + letter
        at = np.minimum(np.searchsorted(self.longer, wanted), len(self.longer) - 1)
        return np.where(self.longer[at] == wanted, at + 1, 0)

    def best_paths(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids along the words' best paths, as ``long_path`` finds them, and where each word's end."""
        sizes = np.array([len(w) for w in words])
        letters = np.array(words).view(np.uint32).reshape(len(words), -1).T.astype(np.int64)
        length = len(letters)
        best = np.full((length + 1, len(words)), -np.inf)
        best[0] = 0
        origin = np.zeros(best.shape, np.int64)
        ids = np.zeros(best.shape, np.int64)
        for start in range(length):
            word = np.flatnonzero(sizes > start)
            found = np.zeros(len(word), np.int64)
            for stop in range(start + 1, length + 1):
                letter = letters[stop - 1, word]
                found = self.extend(found, letter)
                score, piece = self.scores[found], self.ids[found]
                if stop == start + 1:
                    unknown = np.isinf(score)
                    score, piece = np.where(unknown, FALLBACK_SCORE, score), np.where(unknown, ~letter, piece)
                total = best[start, word] + score
                better = total > best[stop, word]
                to = word[better]
                best[stop, to], origin[stop, to], ids[stop, to] = total[better], start, piece[better]
                more = self.goes_on[found]
                word, found = word[more], found[more]
                if not len(word):
                    break
        # Walk back from the words' ends, marking where pieces start.
        path = np.zeros((len(words), length), np.int64)
        used = np.zeros(path.shape, bool)
        word, stop = np.arange(len(words)), sizes
        while len(word):
            start = origin[stop, word]
            path[word, start], used[word, start] = ids[stop, word], True
            word, stop = word[start > 0], start[start > 0]
        return path[used], np.cumsum(used.sum(axis=1))


class Encoder:
    """Ids of texts; those of words are remembered between calls."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.lattices = Lattices(vocabulary)
        self.known: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        together = sorted((w for w in words if len(w) <= TOGETHER), key=len)
        for at in range(0, len(together), WORDS_AT_ONCE):
            group = together[at : at + WORDS_AT_ONCE]
            ids, ends = self.lattices.best_paths(group)
            stored, stops = ids.astype(np.int32).tobytes(), (4 * ends).tolist()
            self.known.update((w, stored[a:b]) for w, a, b in zip(group, [0, *stops[:-1]], stops, strict=True))
            for i in set(np.searchsorted(ends, np.flatnonzero(ids < 0), "right").tolist()):
                self.keep(group[i], ids[ends[i - 1] if i else 0 : ends[i]].tolist())
        for word in words:
            if len(word) > TOGETHER:
                self.keep(word, long_path(word, self.vocabulary))

    def keep(self, word: str, path: list[int]) -> None:
        self.known[word] = np.array(spell(path, self.vocabulary), np.int32).tobytes()

    def __call__(self, texts: list[bytes | None]) -> pa.Array:
        found = [words_of(t, self.vocabulary) for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.learn(set().union(*found).difference(self.known))
        rows = [b"".join(map(self.known.__getitem__, words)) for words in found]
        ends = np.cumsum([0, *(len(row) // 4 for row in rows)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and ids (array of int) of every document.

    docs needs doc_id and text; other columns are ignored.  Null and empty texts
    have no ids; repeated rows are encoded alike."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for part, texts in (x for batch in batches for block in _blocks(batch) for x in text_slices(block)):
            yield pa.RecordBatch.from_arrays([part.column(0), encoder(texts)], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """encoded with ``text``, spelt from its ids."""
    spelling = {i: p.replace(SPACE, " ").encode() for p, i, _ in vocabulary.pieces}
    spelling |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelt = pa.array([spelling.get(i) for i in range(max(spelling) + 1)], pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = part.column(1)
                found = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), spelt.take(ids.flatten()))
                texts = [t[1:].decode("utf-8", "replace") for t in pc.binary_join(found, b"").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
