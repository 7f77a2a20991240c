"""Streaming ingestion and validation of export files and registry entries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortforge.functions.dates import utc_month
from cohortforge.operators.cleaning import Vocabulary, clean
from cohortforge.operators.quality import EXCLUSION_FIELDS, EXCLUSION_RULES
from cohortforge.operators.rules import first_violated_rule
from cohortforge.sources.exports import parse_exports
from cohortforge.sources.store import Store
from cohortforge.streaming.sinks import append_rows, read_appended, replace_totals
from cohortforge.streaming.state import deduplicate_stream


def take_in_exports(
    files: DataFrame,
    column_map: Mapping[str, str],
    vocabulary: Vocabulary,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse, clean and validate incoming exports in a stateless query with no shuffle.

    All records go to one table, partitioned by ``status``, so that a file's kept, excluded and quarantined
    records are committed atomically. A file with no records produces one row with status ``empty``.
    """
    records = clean(
        parse_exports(files.select("file_id", "centre_id", "csv_text"), column_map),
        vocabulary,
    )
    reason = F.when(F.col("quarantined"), "wrong_cell_count").otherwise(
        first_violated_rule(EXCLUSION_RULES)
    )
    status = F.expr(
        "CASE WHEN record_no IS NULL THEN 'empty' WHEN quarantined THEN 'quarantined' "
        "WHEN reason IS NOT NULL THEN 'excluded' ELSE 'kept' END"
    )
    with_status = (
        records.withColumn("reason", reason)
        .withColumn("status", status)
        .drop("quarantined")
    )
    return append_rows(with_status, store, "streamed_records", interval, ["status"])


def read_export_counts(store: Store) -> DataFrame:
    """Return the total, quarantined, excluded and kept record counts for each file ingested so far."""
    records = read_appended(
        store,
        "streamed_records",
        "file_id bigint, centre_id bigint, record_no int, status string",
    )
    return records.groupBy("file_id", "centre_id").agg(
        F.count("record_no").alias("n_records"),
        *(
            F.expr(f"count_if(status = '{status}') AS n_{status}")
            for status in ("quarantined", "excluded", "kept")
        ),
    )


def count_exclusions(
    entries: DataFrame,
    vocabulary: Vocabulary,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``exclusion_counts``: distinct entries per centre, month and first violated rule (or ``kept``).

    Late entries always count towards their event-time month. The state store holds only ids and counts.
    """
    projected = entries.select(
        "entry_id", "centre_id", "edited_at", "received_at", *EXCLUSION_FIELDS
    )
    rule_results = clean(projected, vocabulary).select(
        "entry_id",
        "centre_id",
        utc_month(F.coalesce("edited_at", "received_at")).alias("entry_month"),
        F.coalesce(first_violated_rule(EXCLUSION_RULES), F.lit("kept")).alias(
            "verdict"
        ),
    )
    grouped = deduplicate_stream(rule_results, "entry_id").groupBy(
        "centre_id", "entry_month", "verdict"
    )
    return replace_totals(
        grouped.agg(F.count("*").alias("n_entries")),
        store,
        "exclusion_counts",
        interval,
    )
