"""Distributed global row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.sources.storage import write_scratch

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_ROW_BITS = 33


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add a consecutive, 1-based row number ordered by ``order_by``.

    An unpartitioned window would run in a single task. Instead, each range partition is numbered
    independently and offset by the row counts of the preceding partitions. The sorted rows are
    materialized first, since re-sorting would sample different range boundaries. End ``order_by``
    with a unique column to make the numbering deterministic and let a hot value span partitions.
    """
    monotonic_id = F.col("_serial")
    sorted_df = write_scratch(
        df.orderBy(*order_by).withColumn("_serial", F.monotonically_increasing_id())
    ).withColumn("_range", F.shiftright(monotonic_id, _ROW_BITS))
    # One row per partition, so both the window and the broadcast are small.
    offsets_df = (
        sorted_df.groupBy("_range")
        .count()
        .select(
            "_range",
            (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias(
                "_offset"
            ),
        )
    )
    row_number = F.col("_offset") + monotonic_id.bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, row_number.alias(output_column)
    )
