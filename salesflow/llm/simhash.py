"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it.  Documents are linked when their fingerprints differ in few
bits, and every group of linked documents gets the smallest id in it.

Finding the links never compares all pairs:

* Copies share a fingerprint, so the search runs on distinct fingerprints.
* A fingerprint becomes a point: the number of set bits in each of its 32
  two-bit segments.  The Manhattan distance of two points never exceeds the
  number of differing bits.  The coordinates are dealt to a few bands; points
  within distance d disagree in at most d bands, so they share a grid cell
  formed by the remaining ones.  An equi-join on cells gives the candidates,
  the Manhattan distance discards most, and the fingerprints decide.
* A crowded cell (thousands of slightly different copies) is not paired up.
  Two fingerprints differ in at most 2r bits exactly when some 64-bit value
  lies within r bits of both, so each fingerprint of a crowded cell lists the
  values around it and links to the smallest fingerprint listing the same one.
  That work grows with the number of fingerprints, not its square.

Stored numbers take a fraction of their size in memory, and a fingerprint has
dozens of cells, so Spark's size estimates are far too low here.  The joins are
therefore merge joins by hint: no table of the corpus is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesflow.llm.components import components
from salesflow.llm.tables import TEXT, stored, text_slices, with_fields

HASH_SEED = 42
BITS = 64
SEGMENTS = 32
# The lower bit of every two-bit segment.
LOW_BITS = 0x5555555555555555
# Two unrelated fingerprints agree in a segment's count with this chance.
SAME_COUNT = 3 / 8
# Unrelated fingerprints in a cell, on average, that the grid is made fine enough for.
STRANGERS = 4
CROWDED_CELL = 64
_HASH_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles as an unsigned 64-bit number.

    Words are split at ASCII white space and A-Z lower-cased.  A text with
    fewer words than a shingle counts as one shingle; one without words, or
    null, has fingerprint zero."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    stops = ends[size - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _HASH_BLOCK):
        spans = zip(starts[at : at + _HASH_BLOCK], stops[at : at + _HASH_BLOCK], strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    majority = (2 * counts > len(starts)).astype(np.uint8)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, fingerprint (signed 64-bit) and the columns ``keep`` of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, TEXT):
                prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(prints.view(np.int64)), *part.columns[2:]], names=["doc_id", "fingerprint", *keep]
                )

    read = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias(TEXT), *keep)
    schema = with_fields(read.select("doc_id").schema, {"fingerprint": "long"})
    return read.mapInArrow(run, StructType([*schema.fields, *read.schema.fields[2:]]))


def segment_counts(bits: Column) -> Column:
    """Set bits in each two-bit segment, packed in place in unary code: 00, 01 or 11."""
    any_set = bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(LOW_BITS))
    both_set = bits.bitwiseAND(F.shiftleft(bits, 1)).bitwiseAND(F.lit(~LOW_BITS))
    return any_set.bitwiseOR(both_set)


def manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two points; in unary code it is the number of differing bits."""
    return F.bit_count(a.bitwiseXOR(b))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def spare_bands(n_fingerprints: int, max_bits: int) -> int:
    """Bands beyond the allowed distance, all of which must agree in a cell: the
    more fingerprints there are, the more bands, so that cells stay small."""
    spare = 3
    while n_fingerprints * SAME_COUNT ** (SEGMENTS * spare / (max_bits + spare)) > STRANGERS and spare < SEGMENTS - max_bits:
        spare += 1
    return spare


def cell_masks(max_bits: int, spare_bands: int) -> list[int]:
    """Masks over packed segment counts: one per choice of bands that agree."""
    n_bands = max_bits + spare_bands
    bands = [0] * n_bands
    for segment in range(SEGMENTS):
        bands[segment * n_bands // SEGMENTS] |= 0b11 << (2 * segment)
    return [_signed(sum(chosen)) for chosen in combinations(bands, spare_bands)]


def _cells(points: DataFrame, masks: list[int]) -> DataFrame:
    counts = segment_counts(F.col("fingerprint"))
    cells = F.array(*[F.struct(F.lit(i).alias("grid"), counts.bitwiseAND(F.lit(m)).alias("cell")) for i, m in enumerate(masks)])
    return points.select("fingerprint", F.inline(cells))


def _links_by_midpoint(dense: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints of crowded cells: each with the smallest
    fingerprint within half the distance of the same 64-bit value."""
    radius = max_bits // 2
    flips = [0]
    for size in range(1, radius + 1):
        flips += [_signed(sum(1 << b for b in chosen)) for chosen in combinations(range(BITS), size)]
    around = dense.select(
        "fingerprint", F.explode(F.transform(F.lit(flips), lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("middle")
    )
    # At most one fingerprint for each way to flip bits shares a value.
    hub = F.min("fingerprint").over(Window.partitionBy("middle"))
    return (
        around.select("fingerprint", hub.alias("hub"))
        .where(F.col("hub") < F.col("fingerprint"))
        .select(F.col("hub").alias("a"), F.col("fingerprint").alias("b"))
        .distinct()
    )


def fingerprint_links(points: DataFrame, max_bits: int, crowded: int = CROWDED_CELL) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that join all fingerprints which
    differ in at most ``max_bits`` bits (an even number) into the same groups.

    Outside crowded cells every such pair is returned; inside them enough
    pairs to keep the groups whole."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: crowded cells link through values half way between")
    if max_bits == 0:
        return points.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    cells = _cells(points, cell_masks(max_bits, spare_bands(points.count(), max_bits)))
    full = stored(cells.groupBy("grid", "cell").count().where(F.col("count") > crowded).drop("count"), "crowded-cells")
    any_full = not full.isEmpty()
    sparse = cells.hint("merge").join(full, ["grid", "cell"], "left_anti") if any_full else cells
    left = sparse.withColumnRenamed("fingerprint", "a")
    right = sparse.withColumnRenamed("fingerprint", "b")
    near = (
        left.hint("merge").join(right, ["grid", "cell"])
        .where(F.col("a") < F.col("b"))
        .where(manhattan(segment_counts(F.col("a")), segment_counts(F.col("b"))) <= max_bits)
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
        .select("a", "b")
        .distinct()
    )
    if not any_full:
        return near
    dense = stored(cells.hint("merge").join(full, ["grid", "cell"], "left_semi").select("fingerprint").distinct(), "crowded-points")
    return near.unionByName(_links_by_midpoint(dense, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, keep: Sequence[str] = ()) -> DataFrame:
    """Group documents whose fingerprints are linked.

    docs needs doc_id (long) and text.  Returns doc_id, fingerprint (signed
    64-bit), component_id, the smallest doc_id reachable over links, and the
    columns ``keep``, named otherwise; others are ignored.  Repeated rows are returned as often as they occur;
    null or blank texts have fingerprint zero and are linked like any other;
    a null doc_id takes part but never names a group unless all its members
    are null.  An empty table gives an empty result."""
    prints = stored(fingerprints(docs, shingle_words, keep), "fingerprints")
    points = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "points")
    roots = components(fingerprint_links(points.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = points.hint("merge").join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.hint("merge").join(smallest, "root").select("fingerprint", "component_id")
    return prints.hint("merge").join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", *keep)
