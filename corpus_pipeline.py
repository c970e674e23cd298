"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, exact deduplication, near deduplication and packing. Each stage
reads the previous stage's persisted output, so executor loss never recomputes an earlier stage.
All stages but the last filter rows and preserve the input schema. See the operators in
``quayside.llm`` for how null, empty and duplicate values are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.exact_dedup import drop_exact_duplicates
from quayside.llm.jobs import load, pack_corpus, train_toxicity_model
from quayside.llm.simhash import drop_simhash_duplicates
from quayside.llm.toxicity import drop_toxic
from quayside.sources.storage import write_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on labels in ``sf_dir``. No-op without labels."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each SimHash cluster. Texts with no words share one cluster."""
    return drop_simhash_duplicates(docs, shingle_words=3, max_distance=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences and return the segments with their ids."""
    return pack_corpus(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments."""
    docs = load(spark, sf_dir)
    for _, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir))
    return docs
