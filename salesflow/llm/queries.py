"""The text operators applied to the tables of a data folder.

Each function takes a session and a folder holding documents, labels, pages
and embeddings as ``<table>.parquet`` and returns its full result.  Tokenizer
vocabularies are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import divergence, language, nearest, packing, pieces, pseudonyms, quality, simhash, token_counts, urls
from salesflow.llm.tables import held_out, read

# Stands for the secret key that a deployment would pass.
EXAMPLE_KEY = "example key"

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether to keep it."""
    return divergence.judge_distribution(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document and whether it reaches the acceptance score."""
    docs = read(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read(spark, data_dir, "labels"))
    scored = quality.score_quality(docs, model, ["doc_id"])
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= quality.ACCEPT_SCORE).cast("int").alias("predicted"),
    )


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document with its probability."""
    docs = read(spark, data_dir, "documents")
    model = language.fit_languages(docs, tokenizer_file("piece_bpe_32k.model"))
    found = language.identify_language(docs, model, ["doc_id"])
    return found.select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its group."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", text.alias("fingerprint"), "component_id")


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise(read(spark, data_dir, "documents"), EXAMPLE_KEY)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2,048 tokens."""
    pieces = packing.tokenise(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text that they spell."""
    vocabulary = pieces.load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return pieces.decode(pieces.encode(read(spark, data_dir, "documents"), vocabulary), vocabulary)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the words in it."""
    return urls.judge_urls(read(spark, data_dir, "pages"), URL_RULES, tokenizer_file("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth vector."""
    vectors = nearest.scaled(read(spark, data_dir, "embeddings"))
    return nearest.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = read(spark, data_dir, "documents")
    sizes = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = token_counts.count_tokens(sizes, tokenizer_file("byte_bpe_50k.json"), ["doc_id", "n_bytes"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)
