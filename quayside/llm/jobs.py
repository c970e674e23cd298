"""Corpus jobs that run each operator on a full table with production settings.

Each job takes a Spark session and a data directory with tables stored as ``<name>.parquet``.
Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import warc
from quayside.llm.embedding_dedup import embedding_components
from quayside.llm.exact_dedup import mark_exact_duplicates
from quayside.llm.html_extraction import extract_main_text
from quayside.llm.licenses import license_labels, scan_licenses
from quayside.llm.lm_scoring import cross_entropy_difference
from quayside.llm.packing import pack_documents
from quayside.llm.sentencepiece_codec import SentencePieceModel
from quayside.llm.simhash import simhash_components
from quayside.llm.toxicity import ToxicityModel, fit_toxicity
from quayside.sources.storage import make_shared_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# About one in N documents is held out, and its label is never used for training.
HOLDOUT_MODULUS = 5


def load(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from every web page, using the content paths selected for its host."""
    return extract_main_text(load(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "path",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, keeping the largest id in each group."""
    marked = mark_exact_duplicates(load(spark, data_dir))
    return marked.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def find_simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes over three-word shingles are within Hamming distance 3."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash_components(load(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def encode_with_sentencepiece(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and check that they round-trip to its text."""
    model = SentencePieceModel.load(_resolve_tokenizer_path(tokenizer_dir, PIECE_MODEL))
    text = F.coalesce("text", F.lit(""))
    encoded = load(spark, data_dir).select(
        "doc_id", "text", model.encode(spark, text).alias("ids")
    )
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (model.decode(F.col("ids")) == text).alias("round_trip"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    score = train_toxicity_model(spark, data_dir).score(F.col("text")).alias("score")
    scored = load(spark, data_dir).select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def score_target_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between benchmark and corpus language models."""
    return cross_entropy_difference(
        load(spark, data_dir), load(spark, data_dir, "benchmark")
    )


def build_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    return pack_corpus(load(spark, data_dir), tokenizer_dir).drop("ids")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files with duplicates as revisit records, then read back and index them."""
    warc_dir = f"{output_dir or make_shared_path(spark, 'archive')}/warc"
    warc.write_archives(
        warc.pages_to_chunks(load(spark, data_dir, "pages")), warc_dir, in_order=True
    )
    return warc.build_record_index(warc.read_chunks(spark, warc_dir)).select(
        F.col("page_id").cast("bigint"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint"),
        "is_intact",
    )


def detect_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses it mentions or whose notices it contains.

    ``score`` is 1 if a license is mentioned by name, otherwise the highest notice containment, or 0
    if nothing matches.
    """
    mentions = F.col("mentions")
    notices = F.col("notices")
    max_containment = F.coalesce(F.array_max(notices["containment"]), F.lit(0.0))
    return scan_licenses(load(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("bigint").alias("n_base"),
        F.array_min(mentions["first_word"]).alias("first_word"),
        F.array_max(mentions["first_word"]).alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(mentions["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join(license_labels(mentions, notices), ",").alias("labels"),
        F.when(F.size(mentions) > 0, 1.0).otherwise(max_containment).alias("score"),
    )


def find_embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings at cosine similarity 0.98, keeping the smallest id per group."""
    return embedding_components(
        load(spark, data_dir, "embeddings"), scope_column="label"
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``folder``, excluding the holdout set."""
    train_labels = load(spark, folder, "labels").where(~_is_held_out())
    return fit_toxicity(load(spark, folder), train_labels)


def pack_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and add an ``ids_crc32`` checksum of each piece's token ids."""
    tokenizer_file = _resolve_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    pieces = pack_documents(docs, tokenizer_file, EOS_TOKEN_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _is_held_out() -> Column:
    hash_bucket = F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS
    return hash_bucket.eqNullSafe(0)


def _resolve_tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
