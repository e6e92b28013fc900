"""Prepares a text corpus for training: filter, deduplicate, pseudonymise, pack.

Each stage takes the session, the documents its predecessor kept and the data
folder, and returns the documents it keeps; the last returns packed pieces.
Stages are written to the shared folder and read again, so a lost executor
repeats one stage at most.

All but the last stage return whole rows of the given documents, with all their
columns, whatever these are named.  An empty table passes through every stage;
the last one then returns no pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import language, packing, pseudonyms, quality, simhash
from salesflow.llm.queries import EXAMPLE_KEY, tokenizer_file
from salesflow.llm.tables import read, stored

# The share of the predicted language among those learnt; below even odds a
# document is rejected.
LEAST_LANGUAGE_SCORE = 0.5


ROW = "whole row"


def _row(docs: DataFrame) -> Column:
    """All columns of a document as one, so that none is mistaken for a result."""
    return F.struct(*docs.columns).alias(ROW)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null and empty texts are scored like any other; repeated rows stay or go
    together."""
    model = quality.fit_quality(docs, read(spark, data_dir, "labels"))
    scored = quality.score_quality(docs.select("text", _row(docs)), model)
    return scored.where(F.col("quality_score") >= quality.ACCEPT_SCORE).select(f"{ROW}.*")


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in a language that the model recognises.

    Texts without a letter, null ones too, go; repeated rows stay or go together."""
    model = language.fit_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    found = language.identify_language(docs.select("text", _row(docs)), model)
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(f"{ROW}.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id.

    A document without an id is known by its text.  Of several texts with the
    smallest id one stays, of repeated rows one.  Null and empty texts are near
    duplicates of each other."""
    key, checksum = "document key", "text checksum"
    keys = {checksum: F.coalesce(F.xxhash64("text"), F.lit(0)), key: F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))}
    named = docs.select(keys[key].alias("doc_id"), "text", keys[checksum].alias(checksum))
    groups = simhash.near_duplicates(named, shingle_words=4, max_bits=4, keep=[checksum])
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").alias(key), checksum)).alias("first")).select("first.*")
    # a merge join shares its shuffle with the step after it, and never broadcasts the keys of a corpus
    return docs.withColumns(keys).hint("merge").join(first, [key, checksum], "left_semi").dropDuplicates([key, checksum]).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms of the same format.

    Every row stays; null and empty texts stay as they are."""
    return pseudonyms.pseudonymise(docs, EXAMPLE_KEY)


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece and its place in the training sequences.

    A null text is an empty one, which still has its end mark; repeated rows
    are packed as often as they occur."""
    return packing.pack(packing.tokenise(docs, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", good_documents),
    ("language identification", known_languages),
    ("near duplicates", distinct_documents),
    ("personal data", without_personal_data),
    ("packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
