"""Ingestion steps. Bronze is an append-only audit trail: rows are stored as received and never updated or deleted."""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_ntz_literal, utc_now
from tillhouse.operators.constraints import require_counts_reconcile
from tillhouse.operators.joins import absent_from
from tillhouse.operators.screening import narrow_to_batch
from tillhouse.plans.runs import Counts
from tillhouse.schema import (
    BRONZE,
    EVIDENCE,
    FEED_COLUMNS,
    LANDING_FILES,
    LANDING_LINES,
    SKIPPED_FILES,
    UNREADABLE_LINES,
    Table,
)
from tillhouse.scratch import CountedFrame
from tillhouse.session import run_in_parallel
from tillhouse.sources import api, erp, landing
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.warehouse import Transaction

# Starting value for row ids generated for sources without their own, far above the ids that stores assign.
FIRST_GENERATED_ROW_ID = 10**15
_LAST_GENERATED_ROW_ID = "last issued row id"


def load_files(
    tx: Transaction, folder: LandingFolder, only_new: bool = False
) -> Counts:
    """Append a folder's CSV files to Bronze, recording malformed lines and skipped files in separate tables.

    With ``only_new``, a line is skipped if its exact row id string already exists in Bronze.
    """
    return load_text(tx, folder.read(tx.spark.read), folder, only_new)


def load_text(
    tx: Transaction, text: DataFrame, folder: LandingFolder, only_new: bool = False
) -> Counts:
    """Like ``load_files``, but for the output of ``folder.read``, such as a streaming micro-batch."""
    tx.origins.add(folder.path)
    if skipped := folder.skipped_files(tx.spark):
        tx.append(
            SKIPPED_FILES,
            _create_names_df(tx, skipped)
            .toDF("_source_file")
            .withColumns(_build_load_metadata(tx, BRONZE)),
        )
    with folder.records(text) as lines:
        counts = _load_parsed(
            tx, CountedFrame(landing.parse_lines(lines.frame), lines.rows), only_new
        )
    return counts | {"files_skipped": len(skipped)}


def load_documents(
    tx: Transaction, folder: str, layout: Mapping[str, str] = api.SALE_DOCUMENT_PATHS
) -> Counts:
    """Append a folder's JSON Lines files to Bronze, recording malformed lines in a separate table."""
    tx.origins.add(folder)
    landing_folder = LandingFolder(folder)
    with landing_folder.numbered_lines(landing_folder.read(tx.spark.read)) as lines:
        return load_document_lines(tx, lines, layout)


def load_document_lines(
    tx: Transaction,
    lines: CountedFrame,
    layout: Mapping[str, str] = api.SALE_DOCUMENT_PATHS,
) -> Counts:
    """Like ``load_documents``, but for API responses saved in a table as ``source_file, line_no, line``."""
    return _load_parsed(
        tx,
        CountedFrame(api.parse_documents(lines.frame, layout), lines.rows),
        only_new=False,
    )


def load_rows(tx: Transaction, rows: DataFrame, origin: str) -> Counts:
    """Append rows from any Spark source, such as a database table, to Bronze. All feed columns must be strings."""
    if invalid_columns := [
        name for name in FEED_COLUMNS if (name, "string") not in rows.dtypes
    ]:
        raise ValueError(f"missing or not text: {', '.join(invalid_columns)}")
    inserted_count = _append_feed(tx, rows, origin).rows
    return {"rows_read": inserted_count, "rows_rejected": 0, "inserted": inserted_count}


def load_order_system(
    tx: Transaction, system: erp.OrderSystem, origin: str = "erp"
) -> Counts:
    """Append an order system's line items to Bronze, generating row ids that are unique across extracts."""
    feed_df = erp.flatten(
        system,
        first_row_id=max(FIRST_GENERATED_ROW_ID, tx.mark(_LAST_GENERATED_ROW_ID) + 1),
    )
    written, source_count = run_in_parallel(
        tx.spark, lambda: _append_feed(tx, feed_df, origin), system.lineitem.count
    )
    require_counts_reconcile("line items", source_count, appended=written.rows)
    if written.rows:
        tx.set_mark(
            _LAST_GENERATED_ROW_ID,
            written.frame.agg(F.max(F.col("row_id").cast("bigint"))).first()[0],
        )
    return {"rows_read": source_count, "rows_rejected": 0, "inserted": written.rows}


def archive_files(
    tx: Transaction,
    folder: LandingFolder,
    source_system: str | None = None,
    source_version: str | None = None,
    sent_by: str | None = None,
) -> Counts:
    """Overwrite the landing tables with a folder's files, for validation, audit retention or trial loads."""
    tx.origins.add(folder.path)
    with folder.numbered_lines(folder.read(tx.spark.read)) as lines:
        written = tx.replace(LANDING_LINES, lines.frame)
    source_metadata = {
        "source_system": source_system,
        "source_version": source_version,
        "sent_by": sent_by,
    }
    # List skipped files even though they have no lines, so that the file integrity check reports them.
    files_df = (
        written.frame.select("source_file")
        .distinct()
        .union(_create_names_df(tx, folder.skipped_files(tx.spark)))
    )
    files_df = files_df.withColumn("arrived_at", timestamp_ntz_literal(utc_now()))
    listing = files_df.withColumns(
        {name: F.lit(value).cast("string") for name, value in source_metadata.items()}
    )
    return {"rows_read": written.rows, "files": tx.replace(LANDING_FILES, listing).rows}


def preserve_lines(tx: Transaction, lines: DataFrame, listing: DataFrame) -> Counts:
    """Append all non-header lines, including malformed ones, to the evidence table with their file's source metadata."""
    records_df = lines.filter(F.col("line_no") > 1).withColumnRenamed(
        "line", "original_content"
    )
    evidence_df = records_df.join(listing, "source_file", "left").withColumns(
        _build_load_metadata(tx, EVIDENCE)
    )
    written, source_count = run_in_parallel(
        tx.spark, lambda: tx.append(EVIDENCE, evidence_df), records_df.count
    )
    require_counts_reconcile("lines", source_count, stored=written.rows)
    return {"rows_read": source_count, "inserted": written.rows}


def _create_names_df(tx: Transaction, names: list[str]) -> DataFrame:
    return tx.spark.createDataFrame(pa.table({"name": pa.array(names, pa.string())}))


def _append_feed(tx: Transaction, feed_df: DataFrame, origin: str) -> CountedFrame:
    tx.origins.add(origin)
    return tx.append(
        BRONZE,
        feed_df.withColumns(
            {**_build_load_metadata(tx, BRONZE), "_source_file": F.lit(origin)}
        ),
    )


def _load_parsed(tx: Transaction, lines: CountedFrame, only_new: bool) -> Counts:
    enriched_df = lines.frame.withColumnRenamed(
        "source_file", "_source_file"
    ).withColumns(_build_load_metadata(tx, BRONZE))
    insert_df = enriched_df.filter("readable")
    if only_new:
        existing_df = narrow_to_batch(
            tx.counted(BRONZE).select("row_id"),
            CountedFrame(insert_df, lines.rows),
            ["row_id"],
        )
        insert_df = absent_from(insert_df, existing_df, ["row_id"])
    inserted_count = tx.append(BRONZE, insert_df).rows
    malformed_count = (
        tx.append(UNREADABLE_LINES, enriched_df.filter("NOT readable")).rows
        if inserted_count < lines.rows
        else 0
    )
    skipped_count = lines.rows - inserted_count - malformed_count if only_new else 0
    require_counts_reconcile(
        "lines",
        lines.rows,
        inserted=inserted_count,
        unreadable=malformed_count,
        skipped=skipped_count,
    )
    return {
        "rows_read": lines.rows,
        "rows_rejected": malformed_count,
        "inserted": inserted_count,
        "skipped": skipped_count,
    }


def _build_load_metadata(tx: Transaction, table: Table) -> dict[str, Column]:
    return {
        "_ingested_at": timestamp_ntz_literal(tx.next_time(table)),
        "_load_id": F.lit(tx.load_id),
    }
