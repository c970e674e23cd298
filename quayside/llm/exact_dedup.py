"""Exact deduplication with heavy-hitter skew handling, using only DataFrame functions.

A Misra-Gries summary identifies hot digests that would overload a task. These are counted exactly
and the IDs to keep are broadcast, so their duplicates are flagged without a shuffle. Only the
remaining digests are shuffled, and each of their groups is a fraction of one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.removal import filter_by_keep_flags
from quayside.operators.sketches import frequent_values
from quayside.session import get_shuffle_partitions
from quayside.sources.storage import materialize, make_unique_name, write_scratch


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    heavy_share: float | None = None,
) -> DataFrame:
    """Return each row's ID, ``keep_id``, ``group_size``, ``kept`` flag and SHA-256 ``digest``.

    Texts of any length are duplicates if their bytes match, and null is treated as an empty string.
    The largest ID in each group is kept, with null IDs ranked last. All rows that share the kept ID
    and text are marked as kept. Empty input returns no rows.

    Digests covering more than ``heavy_share`` of the rows (by default, a quarter of one shuffle
    partition) are treated as hot keys. This threshold affects the query plan but never the result.
    """
    digests_df = _materialize_digests(docs, id_column, text_column)
    hot_df, cold_df = _mark_duplicates(
        digests_df, _aggregate_hot_digests(digests_df, heavy_share)
    )
    return hot_df.union(cold_df).withColumnRenamed("id", id_column)


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    heavy_share: float | None = None,
) -> DataFrame:
    """Return exactly one row per distinct text, from those ``mark_exact_duplicates`` keeps."""
    digests_df = _materialize_digests(docs, id_column, text_column)
    hot_digests_df = _aggregate_hot_digests(digests_df, heavy_share)
    hot_df, cold_df = _mark_duplicates(digests_df, hot_digests_df)

    digest_column = make_unique_name("digest")
    hashed_df = docs.withColumn(digest_column, _digest(docs[text_column]))
    is_hot_duplicate = (
        hashed_df[digest_column] == hot_digests_df["digest"]
    ) & ~hashed_df[id_column].eqNullSafe(hot_digests_df["keep_id"])
    prefiltered_df = hashed_df.join(
        F.broadcast(hot_digests_df), is_hot_duplicate, "left_anti"
    )
    keep_flags_df = cold_df.union(hot_df.where("kept")).select("id", "digest", "kept")
    return filter_by_keep_flags(
        prefiltered_df, [id_column, digest_column], keep_flags_df
    ).drop(digest_column)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _materialize_digests(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    digests_df = docs.select(
        docs[id_column].alias("id"), _digest(docs[text_column]).alias("digest")
    )
    return write_scratch(digests_df)


def _aggregate_hot_digests(digests: DataFrame, heavy_share: float | None) -> DataFrame:
    """Return exact ``keep_id`` and ``group_size`` values for up to 1 / ``heavy_share`` hot digests.

    Spark's frequent-items aggregate is the mergeable Misra-Gries summary (Anderson et al., 2017): a
    task holds a fixed number of counters and decrements them all when it runs out. Only summaries
    are shuffled. Their counts are estimates, so a second pass counts the candidates exactly.
    """
    heavy_share = heavy_share or 1 / (4 * get_shuffle_partitions(digests.sparkSession))
    summary_df = frequent_values(
        digests, F.hex("digest"), heavy_share, error=heavy_share / 2
    )
    candidates_df = summary_df.select(F.unhex("value").alias("digest"))
    return materialize(
        digests.join(F.broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where(F.col("group_size") > 1)
    )


def _mark_duplicates(
    digests: DataFrame, hot_digests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return keep flags for hot digests (computed without a shuffle) and for all other digests."""
    digest_window = Window.partitionBy("digest")
    hot_df = digests.join(F.broadcast(hot_digests), "digest")
    cold_df = digests.join(F.broadcast(hot_digests), "digest", "left_anti").withColumns(
        {
            "keep_id": F.max("id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    is_kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    columns = ["id", "keep_id", "group_size", is_kept, "digest"]
    return hot_df.select(columns), cold_df.select(columns)
