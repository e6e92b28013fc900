"""Document quality scores from gradient-boosted trees over text statistics.

The model is fitted on the driver to a bounded sample of labelled documents
(``sample_rows``).  Scoring reads every whole text once, in Arrow batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm import boosting
from salesflow.llm.tables import held_out, stored, text_slices, with_text_results

SAMPLE_ROWS = 20_000
ACCEPT_SCORE = 0.7


def _byte_class(members: bytes) -> np.ndarray:
    chosen = np.zeros(256)
    chosen[list(members)] = 1
    return chosen


# Shares of these byte classes describe how a text is written.
BYTE_CLASSES = np.stack(
    [
        _byte_class(b"abcdefghijklmnopqrstuvwxyz"),
        _byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        _byte_class(b"0123456789"),
        _byte_class(b" \t\r\x0b\x0c"),
        _byte_class(b"\n"),
        _byte_class(b".,;:'\"()-"),
        _byte_class(b"!?"),
        _byte_class(b"|"),
        _byte_class(b"#*$%&<>@=+/\\^_`{}[]~"),
        _byte_class(bytes(range(128, 256))),
    ],
    axis=1,
)
N_FEATURES = BYTE_CLASSES.shape[1] + 11


def text_statistics(text: bytes | None) -> np.ndarray:
    """Length, byte class, word and line statistics of a text; null counts as empty."""
    text = text or b""
    size = max(1, len(text))
    classes = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ BYTE_CLASSES / size
    words = text.split()
    n = max(1, len(words))
    counts = Counter(words)
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    n_lines = max(1, len(lines))
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    pairs = len(set(zip(words, words[1:], strict=False)))
    last = text.rstrip()[-1:]
    rest = [
        np.log1p(len(text)),
        np.log1p(len(words)),
        sum(map(len, words)) / n,
        len(counts) / n,
        max(counts.values(), default=0) / n,
        repeated / n,
        pairs / max(1, len(words) - 1),
        1 - len(set(lines)) / n_lines if lines else 0.0,
        np.log1p(n / n_lines),
        sum(map(bytes.istitle, words)) / n,
        float(last in (b".", b"!", b"?", b'"')),
    ]
    return np.concatenate([classes, rest])


def _statistics_table(docs: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch):
                rows = np.array([text_statistics(t) for t in texts])
                values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), N_FEATURES)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), values.cast(pa.list_(pa.float64()))], names=["doc_id", "statistics"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, statistics array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> boosting.Trees:
    """Fit the classifier to labelled documents outside the held-out quarter.

    labels has doc_id and quality (0 or 1).  Null labels and documents with
    contradicting labels are not used; a label repeated counts once.  At most
    ``sample_rows`` labels are used, those with the smallest hash of their id,
    so the sample does not depend on file order."""
    marked = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where(F.col("quality") == F.col("other"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
        .select("doc_id", "quality")
    )
    marked = stored(marked, "labelled-ids")
    # Bounded by sample_rows, 12 bytes each.
    chosen = docs.select("doc_id", "text").join(F.broadcast(marked.select("doc_id")), "doc_id", "left_semi")
    known = dict(marked.collect())
    rows = sorted((r.doc_id, r.statistics) for r in _statistics_table(chosen).dropDuplicates(["doc_id"]).collect())
    features = np.array([s for _, s in rows], float).reshape(-1, N_FEATURES)
    return boosting.fit(features, np.array([known[i] for i, _ in rows], float))


def score_quality(docs: DataFrame, model: boosting.Trees, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of docs (all by default) and ``quality_score``, which
    replaces a column of that name: 0 to 1, higher where label 1 is likelier.
    Null and empty texts are scored as texts of length zero."""
    return with_text_results(docs, keep, {"quality_score": "double"}, lambda texts: [
        model.probability(np.array([text_statistics(t) for t in texts]))
    ])
