"""Number of tokens in each document, without building the tokens.

Byte-level BPE first cuts a text into pre-tokens (a word with the space before
it, a run of digits, of signs or of white space) and merges inside each alone,
so a text's token count is the sum over its pre-tokens.  Two tiers know these
counts:

* a table of the most frequent pre-tokens with their counts, learned from a
  bounded sample of documents and broadcast once in a compact form;
* a cache in each Python worker for all others, which are encoded on first
  sight.  A full cache starts again from the frequent ones.

Every document is counted where it was read: no pre-token is shuffled.  The
sample decides how often the encoder runs, never a result.
"""

from __future__ import annotations

import json
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesflow.llm.tables import TEXT, text_slices, with_fields

PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Bounds of the frequent tier.  The sample is dealt to SAMPLE_TASKS tasks, each
# of which sends its FREQUENT commonest pre-tokens to the driver.
SAMPLE_DOCUMENTS = 4_000
SAMPLE_TASKS = 8
FREQUENT = 32_768

# Bounds of a worker's cache: entries in both tiers, and characters of an entry.
CACHED = 400_000
CACHED_LENGTH = 64
# Pre-tokens of longer texts are taken one by one instead of as a list.
LISTED_TEXT = 1 << 20


def read_tokenizer(file: str) -> str:
    """The JSON text of a byte-level BPE tokenizer without text normalisation."""
    with open(file, encoding="utf-8") as stream:
        text = stream.read()
    parts = json.loads(text)
    step = parts["pre_tokenizer"] or {}
    plain = step.get("type") == "ByteLevel" and step.get("use_regex", True) and not step.get("add_prefix_space")
    special = parts["added_tokens"]
    if parts["normalizer"] or not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special):
        raise ValueError(f"{file} is no byte-level BPE tokenizer that takes texts as they are")
    return text


class TokenLengths(dict):
    """Tokens in each pre-token: the frequent ones, and those met since."""

    def __init__(self, tokenizer: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.encoder = Tokenizer.from_str(tokenizer)
        self.encoder.no_truncation()
        self.encoder.no_padding()
        special = [t["content"] for t in json.loads(tokenizer)["added_tokens"]]
        special.sort(key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.assigned: set[str] = set()

    def encoded(self, text: str) -> int:
        return len(self.encoder.encode(text, add_special_tokens=False))

    def __missing__(self, piece: str) -> int:
        count = self.encoded(piece)
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED:
                self.clear()
                self.update(self.frequent)
            self[piece] = count
        return count

    def is_assigned(self, text: str) -> bool:
        """False if the text has characters without a category, which libraries
        of another Unicode version may know as letters or digits."""
        if text.isascii():
            return True
        new = set(text) - self.assigned
        if any(unicodedata.category(c) == "Cn" for c in new):
            return False
        self.assigned |= new
        return True

    def count(self, text: str) -> int:
        """Tokens of a text; a special token written in it is one token."""
        if not self.is_assigned(text):
            return self.encoded(text)
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count, parts))
        if len(text) <= LISTED_TEXT:
            return sum(map(self.__getitem__, PRE_TOKEN.findall(text)))
        return sum(self[found[0]] for found in PRE_TOKEN.finditer(text))


def frequent_pre_tokens(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> list[str]:
    """The commonest pre-tokens of a random sample of about sample_documents texts."""
    texts = docs.select(F.col("text").cast("string")).where(F.col("text").isNotNull())
    share = min(1.0, sample_documents / max(1, docs.count()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for _, found in text_slices(batch):
                for text in found:
                    seen.update(m[0] for m in PRE_TOKEN.finditer(text.decode("utf-8", "replace")) if len(m[0]) <= CACHED_LENGTH)
        top = seen.most_common(FREQUENT)
        yield pa.RecordBatch.from_pydict(
            {"piece": pa.array([p for p, _ in top], pa.string()), "n": pa.array([n for _, n in top], pa.int64())}
        )

    merged: Counter[str] = Counter()
    for piece, n in texts.sample(share, seed=1).repartition(SAMPLE_TASKS).mapInArrow(run, "piece string, n long").collect():
        merged[piece] += n
    return [piece for piece, _ in merged.most_common(FREQUENT)]


def compact(frequent: dict[str, int]) -> bytes:
    """A table of counts as one compressed Arrow stream."""
    table = pa.table({"piece": pa.array(frequent.keys(), pa.string()), "tokens": pa.array(frequent.values(), pa.uint16())})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def expand(packed: bytes) -> dict[str, int]:
    table = pa.ipc.open_stream(packed).read_all()
    return dict(zip(table["piece"].to_pylist(), table["tokens"].to_pylist(), strict=True))


@lru_cache(maxsize=1)
def worker_lengths(tokenizer: str, packed: bytes) -> TokenLengths:
    """The lengths that this Python worker knows, kept from task to task."""
    return TokenLengths(tokenizer, expand(packed))


def count_tokens(docs: DataFrame, tokenizer_file: str, keep: list[str] | None = None) -> DataFrame:
    """Columns ``keep`` of docs (doc_id by default) and n_tokens of every document.

    docs needs text; a column n_tokens of its own is replaced.  The count is that
    of the tokenizer's own library without begin, end or padding tokens.  A
    null or empty text has no tokens.  Every row is counted, repeated rows and
    rows without an id too; an empty table gives an empty result."""
    tokenizer = read_tokenizer(tokenizer_file)
    lengths = TokenLengths(tokenizer, {})
    frequent = {piece: lengths[piece] for piece in frequent_pre_tokens(docs)}
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, compact(frequent)))
    keep = [c for c in keep or ["doc_id"] if c != "n_tokens"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = worker_lengths(*shared.value)
        for batch in batches:
            for part, texts in text_slices(batch, TEXT):
                counts = [known.count(t.decode("utf-8", "replace")) if t else 0 for t in texts]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(counts, pa.int64())], names=[*keep, "n_tokens"])

    kept = docs.select(F.col("text").cast("string").alias(TEXT), *keep)
    return kept.mapInArrow(run, with_fields(kept.select(*keep).schema, {"n_tokens": "long"}))
