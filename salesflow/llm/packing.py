"""Packing tokenised documents into training sequences of one length.

Only the histogram of piece lengths reaches the driver: at most ``limit``
counts, however many documents there are.  There,

* patterns of two or three pieces that fill a sequence exactly are listed,
* non-negative least squares finds how often to repeat each so that together
  they use the histogram up, and the repeats are rounded,
* what remains is packed best fit, longest first, many equal pieces at a time.

Each piece is numbered among those of its length, and that number decides its
place in the plan, so the pieces find their sequences in parallel.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.tables import stored, text_slices
from salesflow.llm.token_counts import PRE_TOKEN, TokenLengths, read_tokenizer

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
FIT_ROUNDS = 150

# A pattern is a tuple of (piece length, copies).
Pattern = tuple[tuple[int, int], ...]


def byte_names() -> dict[str, int]:
    """The characters that stand for the 256 bytes in byte-level vocabularies:
    a printable Latin-1 byte its own, the others in order from U+0100."""
    own = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    other = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}


class Encoder:
    """Token ids of a byte-level BPE tokenizer, as its own library gives them.

    The ids come from a faster encoder over the same vocabulary, in which ids
    follow the order of the merges.  Texts with characters that the two may
    class differently go to the library itself."""

    def __init__(self, tokenizer: str):
        parts = json.loads(tokenizer)
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        names = byte_names()
        ranks = {bytes(map(names.__getitem__, t)): i for t, i in parts["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("fast", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens=special)
        self.lengths = TokenLengths(tokenizer, {})

    def ids(self, text: str) -> np.ndarray:
        if self.lengths.is_assigned(text):
            return self.fast.encode_to_numpy(text, allowed_special="all")
        return np.array(self.lengths.encoder.encode(text, add_special_tokens=False).ids, np.uint32)


def tokenise(docs: DataFrame, tokenizer_file: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut documents into pieces of at most ``limit`` tokens.

    Returns doc_id, piece (from 0), start (tokens before it), length and ids
    (little-endian unsigned 32-bit numbers).  Each document ends with id 0; a
    null text is an empty one.  Of a longer document every piece but the first
    is full.  A special token written in a text is that token.  Repeated rows
    are cut alike; an empty table gives an empty result.  The tokenizer is read
    once, here, and travels with the task."""
    tokenizer = read_tokenizer(tokenizer_file)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for part, texts in text_slices(batch):
                rows: list[tuple] = []
                for doc_id, text in zip(part.column(0).to_pylist(), texts, strict=True):
                    ids = encoder.ids((text or b"").decode("utf-8", "replace"))
                    ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                    first = (len(ids) - 1) % limit + 1
                    for piece, stop in enumerate(range(first, len(ids) + 1, limit)):
                        start = max(0, stop - limit)
                        rows.append((doc_id, piece, start, stop - start, ids[start:stop].tobytes()))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary"
    )


def exact_patterns(present: np.ndarray, limit: int) -> np.ndarray:
    """All (a, b, c) with a >= b >= c, a + b + c = limit and every length present; c may be 0."""
    there = np.zeros(limit + 1, bool)
    there[present] = True
    there[0] = True
    found = []
    for a in present[present < limit]:
        b = np.arange((limit - a + 1) // 2, min(a, limit - a) + 1)
        b = b[there[b] & there[limit - a - b]]
        found.append(np.stack([np.full(len(b), a), b, limit - a - b], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 3), int)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = FIT_ROUNDS) -> np.ndarray:
    """Non-negative repeats whose pieces come closest to the histogram.

    Multiplicative steps for least squares: they never leave the non-negative
    numbers and never increase the squared error."""
    wanted = histogram.astype(float).copy()
    wanted[0] = 0
    real = (patterns > 0).astype(float)
    gather = lambda v: (v[patterns] * real).sum(axis=1)
    target = gather(wanted)
    repeats = np.full(len(patterns), wanted.sum() / max(1, 3 * len(patterns)))
    for _ in range(rounds):
        used = np.bincount(patterns.ravel(), (real * repeats[:, None]).ravel(), len(histogram))
        repeats *= target / np.maximum(gather(used), 1e-12)
    return repeats


def _best_fit(rest: np.ndarray, limit: int) -> list[tuple[Pattern, int]]:
    """Best fit, longest first; sequences filled alike are handled as one group."""
    open_at: list[list[tuple[Pattern, int]]] = [[] for _ in range(limit + 1)]
    has_room = np.zeros(limit + 1, bool)

    def put(free: int, pattern: Pattern, count: int) -> None:
        if count:
            open_at[free].append((pattern, count))
            has_room[free] = True

    for length in range(limit, 0, -1):
        left = int(rest[length])
        while left:
            room = int(has_room[length:].argmax()) + length
            if not has_room[room]:
                copies = min(limit // length, left)
                put(limit - copies * length, ((length, copies),), left // copies)
                left %= copies
                continue
            pattern, count = open_at[room].pop()
            has_room[room] = bool(open_at[room])
            copies = min(room // length, left)
            used = min(count, left // copies)
            put(room, pattern, count - used)
            put(room - copies * length, (*pattern, (length, copies)), used)
            left -= used * copies
    return [group for groups in open_at for group in groups]


def plan_sequences(histogram: np.ndarray, limit: int) -> list[tuple[Pattern, int]]:
    """Patterns and repeats that use every piece of the histogram once.

    Where exact patterns use up the short pieces that long ones would need
    beside them, best fit over the whole histogram takes fewer sequences; the
    shorter plan is returned."""
    rest = histogram.astype(np.int64).copy()
    rest[0] = 0
    simple = _best_fit(rest.copy(), limit)
    plan: list[tuple[Pattern, int]] = []
    patterns = exact_patterns(np.flatnonzero(rest), limit)
    if len(patterns):
        repeats = fit_repeats(patterns, rest)
        # Rounding the running total keeps the sum of many small repeats.
        whole = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(int)
        for at in np.flatnonzero(whole):
            lengths, copies = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
            count = min(int(whole[at]), int((rest[lengths] // copies).min()))
            if count > 0:
                rest[lengths] -= count * copies
                plan.append((tuple(zip(lengths.tolist(), copies.tolist(), strict=True)), count))
    plan += _best_fit(rest, limit)
    return min(plan, simple, key=lambda groups: sum(count for _, count in groups))


def _slots(plan: list[tuple[Pattern, int]], limit: int) -> np.ndarray:
    """Rows of length, first number, copies, first sequence and offset, sorted by the first two."""
    taken, sequence, rows = np.zeros(limit + 1, np.int64), 0, []
    for pattern, count in plan:
        offset = 0
        for length, copies in pattern:
            rows.append((length, taken[length], copies, sequence, offset))
            taken[length] += copies * count
            offset += length * copies
        sequence += count
    table = np.array(rows, np.int64).reshape(-1, 5)
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def _number(limit: int) -> Callable[[Column], Column]:
    """A function that numbers a task's pieces of each length, from 0."""

    def number(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = np.zeros(limit + 1, np.int64)
        for batch in batches:
            lengths = batch.to_numpy(zero_copy_only=False)
            order = np.argsort(lengths, kind="stable")
            starts = np.searchsorted(lengths[order], lengths[order], "left")
            numbers = np.empty(len(lengths), np.int64)
            numbers[order] = np.arange(len(lengths)) - starts + seen[lengths[order]]
            seen += np.bincount(lengths, minlength=limit + 1)
            yield pa.array(numbers)

    return F.arrow_udf(number, "long").asNondeterministic()


def _place(slots: np.ndarray) -> Callable[[Column, Column], Column]:
    """A function from a piece's length and number to its sequence and offset."""
    length, first, copies, sequence, offset = slots.T
    starts = (length << 48) + first

    def place(size: pa.Array, number: pa.Array) -> pa.Array:
        size, number = size.to_numpy(zero_copy_only=False), number.to_numpy(zero_copy_only=False)
        at = np.searchsorted(starts, (size << 48) + number, "right") - 1
        along = number - first[at]
        places = [sequence[at] + along // copies[at], offset[at] + along % copies[at] * size]
        return pa.StructArray.from_arrays(list(map(pa.array, places)), names=["sequence_id", "offset"])

    return F.arrow_udf(place, "sequence_id long, offset long")


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """pieces with sequence_id and offset, in as few sequences of ``limit`` tokens as the plan finds.

    pieces needs length (1 to limit, long); its other columns are carried
    along, except sequence_id and offset, which are replaced, and task and
    number, which are reserved.  Only lengths and numbers pass through Python.
    Repeated rows get a place each.  Without pieces the result is empty."""
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "task", "number")]
    numbered = stored(
        pieces.select(*columns, F.spark_partition_id().alias("task"), _number(limit)(F.col("length")).alias("number")), "pieces"
    )
    by_task = numbered.groupBy("length", "task").count()
    # One row for each task at most in a length's window.
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(by_task.withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0))), "piece-counts")
    histogram = np.zeros(limit + 1, np.int64)
    for length, count in firsts.groupBy("length").agg(F.sum("count")).collect():
        histogram[length] = count
    place = _place(_slots(plan_sequences(histogram, limit), limit))
    ranked = numbered.join(firsts.select("length", "task", "first"), ["length", "task"])
    placed = ranked.select(*columns, place(F.col("length"), F.col("first") + F.col("number")).alias("place"))
    return placed.select(*columns, "place.sequence_id", "place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids: sequence_id and ids, joined in order of offset."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part.ids))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
