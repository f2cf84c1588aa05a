"""Bronze ingestion reports: file integrity, load audits, and changes between deliveries of a row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.digests import content_digest
from tillhouse.operators.dedup import ID, with_valid_ids
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.sequences import (
    max_preceding,
    with_running_aggregates,
    sum_preceding,
)
from tillhouse.schema import BRONZE, FEED_COLUMNS
from tillhouse.scratch import materialize
from tillhouse.sources.landing import is_feed_header, is_readable


def file_integrity(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Return line counts, header validity and a ``status`` for each file in ``listing`` or ``lines``."""
    line_no, line = F.col("line_no"), F.col("line")
    line_checks = lines.select(
        "source_file",
        line_no,
        ((line_no == 1) & is_feed_header(line)).alias("header"),
        F.when(line_no > 1, is_readable(line)).alias("readable"),
    )
    status = (
        F.when(F.col("total_lines") == 0, "missing")
        .when(~F.col("listed"), "unlisted")
        .when(~F.col("header_ok"), "bad_header")
        .when(F.col("readable_lines") + F.col("unreadable_lines") == 0, "no_data")
        .when(F.col("unreadable_lines") > 0, "damaged")
        .otherwise("ok")
    )
    return (
        union_by_name(
            [line_checks, listing.select("source_file", F.lit(True).alias("listed"))]
        )
        .groupBy("source_file")
        .agg(
            F.count(line_no).alias("total_lines"),
            (F.count_if("header") > 0).alias("header_ok"),
            F.count_if("readable").alias("readable_lines"),
            F.count_if(~F.col("readable")).alias("unreadable_lines"),
            (F.count("listed") > 0).alias("listed"),
        )
        .withColumn("status", status)
        .drop("listed")
    )


def damaged_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header lines that a load would reject as malformed."""
    return lines.filter((F.col("line_no") > 1) & ~is_readable(F.col("line")))


def audit_loads(bronze: DataFrame) -> DataFrame:
    """Return each load's ingestion time range, volume, and counts of new and resent raw row ids."""
    volumes = bronze.groupBy("_load_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("_source_file").alias("files"),
        F.min("_ingested_at").alias("started_at"),
        F.max("_ingested_at").alias("ended_at"),
        F.count_if(F.isnull("row_id")).alias("null_ids"),
    )
    rows_with_id = bronze.filter(F.isnotnull("row_id"))
    distinct_id_counts = rows_with_id.groupBy("_load_id").agg(
        F.count_distinct("row_id").alias("distinct_ids")
    )
    new_id_counts = (
        rows_with_id.groupBy("row_id")
        .agg(F.min(F.struct("_ingested_at", "_load_id")).alias("first"))
        .groupBy("first._load_id")
        .agg(F.count("*").alias("new_ids"))
    )
    return (
        volumes.join(distinct_id_counts, "_load_id", "left")
        .join(new_id_counts, "_load_id", "left")
        .fillna(0, ["distinct_ids", "new_ids"])
        .withColumn("resent_ids", F.col("distinct_ids") - F.col("new_ids"))
    )


def compute_daily_volumes(bronze: DataFrame) -> DataFrame:
    """Return Bronze's row, distinct row and load counts, and first and last ingestion time, per ``ingest_date``.

    A row with a unique hash cannot be a duplicate, so only rows sharing a hash are shuffled and compared in full.
    """
    hashed = bronze.withColumn("_hash", F.xxhash64(*BRONZE.columns))
    shared_hashes = materialize(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    ).frame
    candidates = (
        join_skewed(hashed, shared_hashes, ["_hash"], "left_semi")
        .groupBy("ingest_date", *BRONZE.columns)
        .count()
    )
    duplicate_counts = candidates.select(
        "ingest_date", (F.col("count") - 1).alias("repeats")
    )
    row_count = F.count_if(F.isnull("repeats"))
    return (
        union_by_name(
            [bronze.select("ingest_date", "_load_id", "_ingested_at"), duplicate_counts]
        )
        .groupBy("ingest_date")
        .agg(
            row_count.alias("row_count"),
            (row_count - F.coalesce(F.sum("repeats"), F.lit(0))).alias("distinct_rows"),
            F.count_distinct("_load_id").alias("loads"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
    )


def find_duplicate_loads(bronze: DataFrame, digest: Column | None = None) -> DataFrame:
    """Return the loads that exactly duplicate an earlier load, with the original load id and a copy number.

    An order-independent ``digest`` of each load identifies candidates. Each is compared row by row with the earliest
    load in its group, and mismatches are regrouped for another pass, so a hash collision cannot cause a false match.
    """
    digest = content_digest(FEED_COLUMNS) if digest is None else digest
    remaining = bronze.groupBy("_load_id").agg(
        F.min("_ingested_at").alias("started_at"),
        F.count("*").alias("row_count"),
        digest.alias("digest"),
    )
    remaining = materialize(remaining).frame
    duplicates = []
    while not duplicates or not remaining.isEmpty():
        compared = materialize(
            _verify_duplicate_candidates(
                bronze, materialize(_find_duplicate_candidates(remaining)).frame
            )
        ).frame
        duplicates.append(compared.filter("is_copy"))
        remaining = compared.filter("NOT is_copy").select(*remaining.columns)
    numbered = with_running_aggregates(
        union_by_name(duplicates),
        ["original_load_id"],
        ["started_at", "_load_id"],
        {"earlier_copies": sum_preceding(F.lit(1))},
    )
    copy_number = (F.col("earlier_copies") + 2).cast("int").alias("copy_number")
    return numbered.select("_load_id", "original_load_id", "row_count", copy_number)


def build_change_feed(bronze: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive deliveries of a row id."""
    order_by = ["_ingested_at", *FEED_COLUMNS]
    rows = with_valid_ids(bronze)
    resent_ids = materialize(
        rows.groupBy(ID).count().filter(F.col("count") > 1).select(ID)
    ).frame
    deliveries = (
        join_skewed(rows, resent_ids, [ID], "left_semi")
        .groupBy(ID, *order_by)
        .agg(F.count("*").alias("copies"))
    )
    running_aggs = {
        "earlier": sum_preceding("copies"),
        "previous": max_preceding(F.struct(*order_by)),
    }
    fields = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"previous.{name}").alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in FEED_COLUMNS
        if name != "row_id"
    )
    return (
        with_running_aggregates(deliveries, [ID], order_by, running_aggs)
        .filter(F.col("earlier") > 0)
        .select(
            F.col(ID).alias("row_id"),
            (F.col("earlier") + 1).cast("int").alias("delivery"),
            F.inline(F.array(*fields)),
            F.col("_ingested_at").alias("changed_at"),
        )
        .filter(~F.equal_null("old_value", "new_value"))
    )


def _find_duplicate_candidates(loads: DataFrame) -> DataFrame:
    """Return loads whose row count and digest match an earlier load, with the earliest as ``original_load_id``."""
    group_keys = ["row_count", "digest"]
    earliest = F.min(F.struct("started_at", "_load_id"))["_load_id"].alias(
        "original_load_id"
    )
    originals = (
        loads.groupBy(*group_keys)
        .agg(earliest, F.count("*").alias("loads"))
        .filter(F.col("loads") > 1)
    )
    return join_skewed(loads, originals.drop("loads"), group_keys).filter(
        "_load_id != original_load_id"
    )


def _verify_duplicate_candidates(bronze: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``is_copy``. Loads of equal size are duplicates if each row occurs the same number of times in both."""
    load_ids = candidates.select(
        F.explode(F.array("_load_id", "original_load_id")).alias("_load_id")
    )
    content_counts = (
        join_skewed(bronze, load_ids, ["_load_id"], "left_semi")
        .groupBy("_load_id", F.struct(*FEED_COLUMNS).alias("content"))
        .count()
    )
    original_counts = content_counts.withColumnRenamed("_load_id", "original_load_id")
    mismatched = (
        content_counts.join(
            candidates.select("_load_id", "original_load_id"), "_load_id"
        )
        .join(original_counts, ["original_load_id", "content", "count"], "left_anti")
        .select("_load_id", F.lit(True).alias("differs"))
        .distinct()
    )
    return candidates.join(mismatched, "_load_id", "left").withColumn(
        "is_copy", F.isnull("differs")
    )
