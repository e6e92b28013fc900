"""Grouping spelling variants: words one letter apart, and the form they stand for.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words are searched with bitsets: for each position and letter,
one bit per word tells whether it has that letter there.  A word is matched
against thousands of others at once by walking its letters and keeping the set
of words without an error so far beside the sets with one error, a replaced
letter or (with positions shifted by one) an extra one.

So that no word meets the whole vocabulary, words are grouped by all their
letters but a short gap.  One error falls into one gap, so near words share a
group; which gap it is follows from where the two words first differ, so they
are matched in one group only.  A group's words differ in a few adjacent letters
alone, which bounds its size by the alphabet, not by the data.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.tables import stored, text_slices

LETTERS = "A-Za-zÀ-ÿ"
# Letters in a gap, and gaps in a word at most: very long words get wider gaps.
GAP = 3
MOST_GAPS = 16
# Rows that a task reads at a time, and words that one pass over the bitsets
# matches with each other.
READ = 32_768
BLOCK = 4096
# Distinct words that a task counts before it hands them on.
COUNTED = 200_000
# A word is a variant of a near word that occurs this many times as often.
DOMINANCE = 10


def word_counts(docs: DataFrame, shortest: int) -> DataFrame:
    """word and n, its occurrences in all texts, for words of at least ``shortest`` letters.

    A word is a whole run of letters up to U+00FF, with A-Z lower-cased."""
    words = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for _, texts in text_slices(batch):
                for text in texts:
                    seen.update(words.findall((text or b"").lower().decode("utf-8", "replace")))
                if len(seen) > COUNTED:
                    yield rows(seen)
                    seen.clear()
        yield rows(seen)

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def gaps(words: DataFrame, shortest: int) -> DataFrame:
    """A row for every group that a word belongs to.

    ``rest`` names the group: the word's letters outside the gap.  ``part`` has
    those inside.  In groups of words with m letters, words of m + 1 letters
    take part with one letter more in the gap (``longer``).  ``last`` marks the
    gap at the end of the words."""
    length = F.length("word") - F.col("longer").cast("int")
    count = F.least(F.lit(MOST_GAPS), F.ceil(length / GAP)).cast("int")
    start = F.floor(F.col("gap") * F.col("m") / F.col("count")).cast("int")
    stop = F.floor((F.col("gap") + 1) * F.col("m") / F.col("count")).cast("int")
    cut = (
        words.withColumn("longer", F.explode(F.array(F.lit(False), F.lit(True))))
        .select("*", length.alias("m"), count.alias("count"))
        .where(F.col("m") >= shortest)
        .select("*", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("gap"))
        .select("*", start.alias("start"), (stop + F.col("longer").cast("int")).alias("stop"))
    )
    before = F.substring("word", F.lit(1), F.col("start"))
    after = F.substring("word", F.col("stop") + 1, F.length("word"))
    rest = F.concat_ws("-", "m", "gap", before, after)
    return cut.select(
        F.when(F.col("m") > GAP * MOST_GAPS, F.sha2(rest, 256)).otherwise(rest).alias("rest"),
        F.substring("word", F.col("start") + 1, F.col("stop") - F.col("start")).alias("part"),
        "longer",
        (F.col("gap") == F.col("count") - 1).alias("last"),
        "word",
        "n",
    )


def bitsets(values: np.ndarray, kinds: int) -> np.ndarray:
    """For each number below ``kinds`` the set of places in values that hold it,
    as a row of 64-bit words."""
    held = np.zeros((kinds, -(-len(values) // 64) * 64), bool)
    held[values, np.arange(len(values))] = True
    return np.packbits(held, axis=1, bitorder="little").view(np.uint64)


def one_error(queries: np.ndarray, longer: np.ndarray, allowed: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (query, word) of all pairs one error apart.

    queries and words hold letters as numbers, a row for each, padded with 0.
    A ``longer`` query has one letter more than the words it is near to, any
    other differs in one letter.  ``allowed`` has the bits of the words that
    each query may match."""
    exact = allowed.copy()
    replaced = np.zeros_like(exact)
    extra = np.zeros_like(exact)
    previous = None
    for at in range(queries.shape[1]):
        kinds, numbers = np.unique(np.concatenate([words[:, at], queries[:, at]]), return_inverse=True)
        has_letter = bitsets(numbers[: len(words)], len(kinds))
        here = has_letter[numbers[len(words) :]]
        if previous is None:
            extra |= exact
        else:
            # The word's letter one place earlier; letters that no word has there match none.
            known, table = previous
            where = np.minimum(np.searchsorted(known, queries[:, at]), len(known) - 1)
            shifted = np.where((known[where] == queries[:, at])[:, None], table[where], np.uint64(0))
            extra = (extra & shifted) | exact
        replaced = (replaced & here) | (exact & ~here)
        exact &= here
        previous = kinds, has_letter
    near = np.where(longer[:, None], extra, replaced)
    query, place = np.nonzero(near)
    bits = np.unpackbits(near[query, place].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    found, bit = np.nonzero(bits)
    return query[found], place[found] * 64 + bit


def near_words(rest: np.ndarray, part: list[str], longer: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of near words among rows of ``gaps`` sorted by rest, each pair both ways."""
    width = max(map(len, part))
    letters = np.frombuffer(b"".join(p.encode("latin-1").ljust(width, b"\0") for p in part), np.uint8).reshape(-1, width)
    group = np.cumsum(np.concatenate([[0], rest[1:] != rest[:-1]]))
    # Most groups hold one word, or only longer ones.
    useful = (np.bincount(group) > 1) & (np.bincount(group, ~longer) > 0)
    rows = np.flatnonzero(useful[group])
    letters, longer, last = letters[rows], longer[rows], last[rows]
    group = np.unique(group[rows], return_inverse=True)[1]
    first, second = [], []
    words = np.flatnonzero(~longer)
    for at in range(0, len(words), BLOCK):
        block = words[at : at + BLOCK]
        groups = group[block]
        inside = np.arange(np.searchsorted(group, groups[0]), np.searchsorted(group, groups[-1], "right"))
        members = bitsets(groups - groups[0], groups[-1] - groups[0] + 1)
        for start in range(0, len(inside), BLOCK):
            asked = inside[start : start + BLOCK]
            a, b = one_error(letters[asked], longer[asked], members[group[asked] - groups[0]], letters[block])
            a, b = asked[a], block[b]
            # A letter added behind the gap's own belongs to the next gap.
            appended = longer[a] & ~last[a] & ((letters[a] != letters[b]).sum(axis=1) == 1)
            a, b = a[~appended], b[~appended]
            back = longer[a]
            first += [rows[a], rows[b[back]]]
            second += [rows[b], rows[a[back]]]
    if not first:
        return np.zeros(0, int), np.zeros(0, int)
    return np.concatenate(first), np.concatenate(second)


def _summaries(rows: pa.Table) -> pa.RecordBatch:
    """For every word with near words in these groups: how many, and the commonest."""
    word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    flags = [rows[name].to_numpy() for name in ("longer", "last")]
    a, b = near_words(rows["rest"].to_numpy(), rows["part"].to_pylist(), *flags)
    _, spelling = np.unique(word[b], return_inverse=True) if len(b) else (None, b)
    order = np.lexsort((spelling, -n[b], a))
    a, b = a[order], b[order]
    starts = np.flatnonzero(np.diff(a, prepend=-1))
    best = b[starts]
    columns = [
        pa.array(word[a[starts]], pa.string()),
        pa.array(n[a[starts]]),
        pa.array(np.diff(np.append(starts, len(a)))),
        pa.array(n[best]),
        pa.array(word[best], pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["word", "n", "near", "best_n", "best"])


def _match_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summaries of rows sorted by rest, taken some whole groups at a time."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        rest = batch.column(0)
        if batch.num_rows and count >= READ:
            open_group = held[-1].column(0)[-1].as_py()
            other = np.flatnonzero(rest.to_numpy(zero_copy_only=False) != open_group)
            if len(other):
                yield _summaries(pa.Table.from_batches([*held, batch.slice(0, other[0])]))
                batch, held, count = batch.slice(other[0]), [], 0
        if batch.num_rows:
            held.append(batch)
            count += batch.num_rows
    if held:
        yield _summaries(pa.Table.from_batches(held))


def _roots(forms: DataFrame, largest: int) -> DataFrame:
    """word and root: where following forms from a word ends.

    Every step leads to a word at least DOMINANCE times as common, so the
    largest count bounds the steps.  Each round doubles those taken."""
    steps = max(1, math.ceil(math.log(max(largest, DOMINANCE), DOMINANCE)))
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return roots


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """Every word with the word it is a spelling variant of.

    docs needs text; other columns are ignored.  Words have at least
    ``shortest`` letters and ``least`` occurrences (n).  Returns

    * word and n,
    * n_near, how many words are near it,
    * form, its near word of largest n (of several, the first in code point
      order) if that occurs at least ten times as often, and form_n; else null,
    * root, the word that following forms leads to; the word itself without one.

    Null and empty texts have no words; repeated rows count each time; tables
    without words give an empty result."""
    words = stored(word_counts(docs, shortest).where(F.col("n") >= least), "words")
    by_group = gaps(words, shortest).repartition("rest").sortWithinPartitions("rest")
    found = by_group.mapInArrow(_match_groups, "word string, n long, near long, best_n long, best string")
    alone = words.select("word", "n", F.lit(0).alias("near"), F.lit(None).cast("long").alias("best_n"), F.lit(None).cast("string").alias("best"))
    best: Column = F.min(F.when(F.col("best").isNotNull(), F.struct((-F.col("best_n")).alias("rank"), "best")))
    grouped = alone.unionByName(found).groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), best.alias("best"))
    common = -F.col("best.rank") >= DOMINANCE * F.col("n")
    judged = stored(
        grouped.select(
            "word", "n", "n_near", F.when(common, F.col("best.best")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n")
        ),
        "variants",
    )
    largest = judged.agg(F.max("n")).first()[0] or 0
    roots = _roots(judged.where(F.col("form").isNotNull()), largest)
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
