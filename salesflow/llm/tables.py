"""Reading tables, writing intermediate ones, and reading text in Arrow tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesflow.session import new_run_folder

# Rows of text turned into Python objects at a time inside a task.
SLICE_ROWS = 256
# Names the text beside kept columns; tables don't use such a name themselves.
TEXT = "text to read in tasks"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the session's shared checkpoint folder and read
    it back, so later steps neither repeat the work nor depend on executors
    that may be lost.  The folder goes when the session's process ends."""
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def held_out(id_column: str) -> Column:
    """True for the quarter of ids that models never learn from."""
    checksum = F.crc32(F.col(id_column).cast("string"))
    return F.coalesce(checksum % 4 == 2, F.lit(False))


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list]]:
    """Cut a batch into small slices, each with its texts as UTF-8 bytes (None if null)."""
    for start in range(0, batch.num_rows, SLICE_ROWS):
        part = batch.slice(start, SLICE_ROWS)
        texts = part.column(part.schema.get_field_index(column))
        kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
        yield part, texts.cast(kind).to_pylist()


def with_fields(schema: StructType, new: dict[str, str]) -> StructType:
    """A copy of schema with further fields, given as names and types."""
    copy = StructType(list(schema.fields))
    for name, kind in new.items():
        copy.add(name, kind)
    return copy


def with_text_results(
    docs: DataFrame, keep: list[str] | None, results: dict[str, str], compute: Callable[[list], list]
) -> DataFrame:
    """Columns ``keep`` of docs (all by default) beside new ones computed from ``text``.

    results maps new column names to types, double or string; compute takes a
    list of texts as UTF-8 bytes (None if null) and returns a sequence for each
    new column.  A new column replaces one of the same name."""
    keep = [c for c in (docs.columns if keep is None else keep) if c not in results]
    kept = docs.select(F.col("text").alias(TEXT), *keep)
    schema = with_fields(docs.select(*keep).schema, results)
    types = [{"double": pa.float64(), "string": pa.string()}[kind] for kind in results.values()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, TEXT):
                new = [pa.array(x, t) for x, t in zip(compute(texts), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *new], names=[*keep, *results])

    return kept.mapInArrow(run, schema)
