"""Jobs that ingest, validate and upsert passenger data."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.frequencies import find_duplicate_keys
from quayside.operators.upsert import UpsertTable
from quayside.plans.tables import (
    KEY,
    LABEL,
    LABELLED_SCHEMA,
    PASSENGERS,
    POSITIONAL_LABELLED,
    POSITIONAL_UNLABELLED,
    SCHEMAS,
    UNLABELLED_SCHEMA,
    UPDATES,
    UPLOADED_LINES,
    load,
    load_table,
    table_path,
    read_uploaded_lines,
)
from quayside.session import run_concurrently
from quayside.sources.catalog import (
    publish_table,
    read_table,
    register_table,
    store_table,
)
from quayside.sources.csv import (
    LINE,
    find_invalid_lines,
    infer_schemas,
    ingest_csv,
    parse_lines,
    read_text_columns,
)
from quayside.sources.positional import apply_schema
from quayside.sources.storage import make_shared_path, make_unique_name

logger = logging.getLogger(__name__)

HEADER_LINE = 1

# The latest change takes precedence, with ties broken by the highest update ID.
UPDATE_ORDER = ("changed_at", "update_id")
MERGE_BATCHES = 3


def ingest_lines(lines: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Parse CSV lines, write the records to a typed catalog table and read it back by name.

    The files are laid out so that ``output_dir`` can serve as the ``data_dir`` of other jobs.
    """
    location = table_path(output_dir, PASSENGERS) if output_dir else None
    records = parse_lines(lines, LABELLED_SCHEMA)
    table = store_table(records, make_unique_name("loaded_passengers"), location)
    passengers = read_table(lines.sparkSession, table)
    if passengers.isEmpty():
        logger.warning("No line holds the fields %s", ",".join(LABELLED_SCHEMA.names))
    return passengers


def csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_files: str | None = None,
) -> DataFrame:
    """Load uploaded CSV files into a typed catalog table, without deduplicating lines or IDs."""
    return ingest_lines(read_uploaded_lines(spark, data_dir, csv_files), output_dir)


def csv_inferred_ingest(
    spark: SparkSession,
    data_dir: str,
    csv_files: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load CSV files with arbitrary columns into a catalog table, inferring the schema.

    The input defaults to ``passengers.csv`` in ``data_dir``. The table is read back by name and
    returned with its column types in ``stored_types`` on every row.
    """
    input_path = csv_files or f"{data_dir}/{PASSENGERS}.csv"
    ingested = ingest_csv(
        spark, input_path, table or make_unique_name("inferred_upload")
    )
    return ingested.withColumn(
        "stored_types", F.lit(",".join(dtype for _, dtype in ingested.dtypes))
    )


def register_passengers(spark: SparkSession, folder: str) -> str:
    """Register the passenger files under ``folder`` as a new catalog table and return its name."""
    location = table_path(folder, PASSENGERS)
    return register_table(
        spark, make_unique_name(PASSENGERS), location, LABELLED_SCHEMA
    )


def table_scan(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Read passengers from the catalog, registering their files first if ``table`` is not given."""
    return load_table(spark, table or register_passengers(spark, data_dir))


def csv_line_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each invalid uploaded line with its upload ID, line number and reject reason."""
    lines = load(spark, data_dir, UPLOADED_LINES).where(F.col("line_no") != HEADER_LINE)
    invalid_lines = find_invalid_lines(lines, LABELLED_SCHEMA).select(
        "upload_id", "line_no", "fault", "column_name", LINE
    )
    return publish_table(invalid_lines, "quarantined_lines", output_dir)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's schema, to show which columns would not load as numeric types."""
    lines = load(spark, data_dir, UPLOADED_LINES)
    is_header = F.col("line_no") == HEADER_LINE
    return infer_schemas(lines, "upload_id", is_header, len(LABELLED_SCHEMA))


def repeated_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate passenger IDs, which would cause fan-out when used as a join key."""
    records = parse_lines(
        load(spark, data_dir, UPLOADED_LINES), LABELLED_SCHEMA, keep=["upload_id"]
    )
    return find_duplicate_keys(records, KEY, "upload_id", LABEL).withColumnRenamed(
        "sources", "uploads"
    )


def positional_load_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the twelve-column labelled schema by position to data imported as raw strings."""
    return apply_schema(load(spark, data_dir, POSITIONAL_LABELLED), LABELLED_SCHEMA)


def positional_load_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the eleven-column unlabelled schema by position to data imported as raw strings."""
    return apply_schema(load(spark, data_dir, POSITIONAL_UNLABELLED), UNLABELLED_SCHEMA)


def read_unlabelled_upload(
    spark: SparkSession, folder: str, csv_files: str | None
) -> DataFrame:
    """Read all rows of eleven-column ``csv_files``, or else the headerless table in ``folder``."""
    if csv_files:
        return apply_schema(read_text_columns(spark, csv_files), UNLABELLED_SCHEMA)
    return positional_load_unlabelled(spark, folder)


def csv_positional_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply schemas to both headerless tables and union them, tagging each row's ``layout``."""
    labelled = positional_load_labelled(spark, data_dir).withColumn(
        "layout", F.lit("labelled")
    )
    unlabelled = positional_load_unlabelled(spark, data_dir)
    return labelled.unionByName(
        unlabelled.withColumn("layout", F.lit("unlabelled")), allowMissingColumns=True
    )


def create_passenger_store(
    spark: SparkSession, folder: str, columns: list[str], for_lookups: bool = False
) -> UpsertTable:
    """Return an upsert table with the given passenger columns, as a target for the update feed."""
    schema = StructType(
        [SCHEMAS[UPDATES][column] for column in (*columns, *UPDATE_ORDER)]
    )
    return UpsertTable(spark, folder, schema, KEY, UPDATE_ORDER, for_lookups)


def merge_passenger_updates(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Upsert corrections and late-arriving records into the stored passenger table.

    Updates are applied in batches that cover equal arrival-time windows. A late, duplicate or
    replayed update never overwrites a newer one, so an interrupted run can be safely restarted
    with the same ``state_dir``. Subsequent runs write only the updates that are new to the feed.
    """
    state_path = state_dir or make_shared_path(spark, "merged_passengers")
    store = create_passenger_store(spark, state_path, LABELLED_SCHEMA.names)
    updates = store.not_yet_applied(load(spark, data_dir, UPDATES))
    create_base_table = partial(store.create, load(spark, data_dir))
    run_concurrently(
        spark, [create_base_table, partial(_apply_updates_by_arrival, store, updates)]
    )
    store.fold()
    return store.read().select(*LABELLED_SCHEMA.names, "update_id")


def _apply_updates_by_arrival(store: UpsertTable, updates: DataFrame) -> None:
    arrival = F.unix_micros("received_at")
    min_arrival, max_arrival = updates.agg(F.min(arrival), F.max(arrival)).first()
    if min_arrival is None:
        return
    window_size = (max_arrival - min_arrival) // MERGE_BATCHES + 1
    window_starts = (
        updates.select(arrival - (arrival - min_arrival) % window_size)
        .distinct()
        .collect()
    )
    for (start,) in sorted(window_starts):
        bounds = (
            F.timestamp_micros(F.lit(micros))
            for micros in (start, start + window_size - 1)
        )
        store.apply(updates.where(F.col("received_at").between(*bounds)))
