"""Pipeline health reports built from the run log. Duplicate log rows are counted once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import hour_start, seconds_between
from tillhouse.functions.measures import count_or_zero, safe_divide
from tillhouse.functions.text import clean_text
from tillhouse.operators.joins import join_skewed
from tillhouse.operators.sequences import (
    max_preceding,
    with_running_aggregates,
    sum_preceding,
)

# Maps each step to the upstream step that must succeed before it starts.
DEPENDS_ON = {"silver": "bronze", "gold": "silver"}


def get_attempts(run_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per attempt, with its ``run_id`` and the given columns."""
    return run_log.select("run_id", *columns).distinct()


def duration_seconds() -> Column:
    """Return an attempt's duration in seconds, or null if it has not ended."""
    return seconds_between(F.col("started_at"), F.col("ended_at")).cast("double")


def summarize_daily_health(run_log: DataFrame) -> DataFrame:
    """Count loads and attempts per day, feed and step, with durations and row counts for successful attempts."""
    group_keys = ["run_date", "feed", "step"]
    succeeded = F.col("status") == "ok"
    counts = {
        "attempts": F.count("*"),
        "failed_attempts": F.count_if(F.col("status") == "failed"),
        "unfinished_attempts": F.count_if(F.isnull("seconds")),
    }
    volume_columns = ("rows_read", "rows_rejected")
    seconds = F.when(succeeded, F.col("seconds"))
    timed_runs = run_log.withColumns(
        {"run_date": F.col("scheduled_at").cast("date"), "seconds": duration_seconds()}
    )
    per_load = (
        get_attempts(
            timed_runs, *group_keys, "load_id", "status", "seconds", *volume_columns
        )
        .groupBy(*group_keys, "load_id")
        .agg(
            F.bool_or(succeeded).alias("ok"),
            *(count.alias(name) for name, count in counts.items()),
            F.sum(seconds).alias("seconds"),
            F.count(seconds).alias("timed"),
            F.max(seconds).alias("longest"),
            *(
                F.sum(F.when(succeeded, F.col(name))).alias(name)
                for name in volume_columns
            ),
        )
    )
    return per_load.groupBy(*group_keys).agg(
        F.count("*").alias("loads"),
        F.count_if("ok").alias("loads_ok"),
        *(F.sum(name).alias(name) for name in counts),
        safe_divide(F.sum("seconds"), F.sum("timed")).alias("avg_seconds"),
        F.max("longest").alias("max_seconds"),
        *(count_or_zero(F.sum(name)).alias(name) for name in volume_columns),
    )


def compute_turnaround(run_log: DataFrame, deadline_minutes: int = 60) -> DataFrame:
    """Compute load latency from scheduled time to Gold completion per day and feed, including retries and waits."""
    loads = run_log.groupBy("feed", "load_id").agg(
        F.min("scheduled_at").alias("due"),
        F.min(F.when(_has_step_status("gold", "ok"), F.col("ended_at"))).alias("done"),
    )
    seconds = seconds_between(F.col("due"), F.col("done"))
    return loads.groupBy(F.col("due").cast("date").alias("run_date"), "feed").agg(
        F.count("*").alias("loads"),
        F.count_if(F.isnull("done")).alias("unfinished_loads"),
        F.count_if(seconds > 60 * deadline_minutes).alias("late_loads"),
        safe_divide(F.sum(seconds), F.count("done")).alias("avg_seconds"),
        F.max(seconds).cast("double").alias("max_seconds"),
    )


def find_ingestion_gaps(run_log: DataFrame) -> DataFrame:
    """Find ranges of consecutive hours with no successful Bronze load, within each feed's logged time range."""
    hour = F.col("hour")
    one_hour = F.expr("INTERVAL 1 HOUR")
    failed_run_id = F.when(_has_step_status("bronze", "failed"), F.col("run_id"))
    hourly_status = run_log.groupBy(
        "feed", hour_start(F.col("scheduled_at")).alias("hour")
    ).agg(
        F.bool_or(_has_step_status("bronze", "ok")).alias("served"),
        F.count_distinct(failed_run_id).alias("failures"),
    )
    # Each window partition has at most one row per calendar hour. An hour with a successful load starts a span
    # that runs until the next such hour; the remaining hours in the span form a gap.
    feed_window = Window.partitionBy("feed")
    spans = (
        hourly_status.withColumn(
            "opened",
            F.max(F.when(F.col("served"), hour)).over(feed_window.orderBy(hour)),
        )
        .groupBy("feed", "opened")
        .agg(
            F.min(hour).alias("first_logged"),
            F.max(hour).alias("last_logged"),
            F.sum(F.when(F.col("served"), 0).otherwise(F.col("failures"))).alias(
                "failed_attempts"
            ),
        )
    )
    first_hour = F.coalesce(F.col("opened") + one_hour, "first_logged")
    last_hour = F.coalesce(
        F.lead("opened").over(feed_window.orderBy("opened")) - one_hour, "last_logged"
    )
    gap_hours = (
        seconds_between(F.col("first_hour"), F.col("last_hour")) / 3600 + 1
    ).cast("bigint")
    return (
        spans.withColumns({"first_hour": first_hour, "last_hour": last_hour})
        .filter("first_hour <= last_hour")
        .select(
            "feed",
            "first_hour",
            "last_hour",
            gap_hours.alias("missed_hours"),
            "failed_attempts",
        )
    )


def detect_volume_drift(run_log: DataFrame, factor: float = 2) -> DataFrame:
    """Compare each Bronze load's row count with its feed's previous load; ``alert`` flags changes beyond ``factor``."""
    loads = (
        run_log.filter(_has_step_status("bronze", "ok") & F.isnotnull("rows_read"))
        .groupBy("feed", "load_id")
        .agg(
            F.max("run_id").alias("last_run"),
            F.max_by("scheduled_at", "run_id").alias("scheduled_at"),
            F.max_by("rows_read", "run_id").alias("rows_read"),
        )
    )
    order_by = ["scheduled_at", "last_run"]
    rows_read = F.col("rows_read")
    previous_rows = F.col("previous.rows_read")
    alert = (
        F.when(previous_rows.isNull(), "first")
        .when(rows_read > previous_rows.cast("decimal(20,0)") * factor, "grew")
        .when(rows_read.cast("decimal(20,0)") * factor < previous_rows, "shrank")
        .otherwise("normal")
    )
    return with_running_aggregates(
        loads,
        ["feed"],
        order_by,
        {"previous": max_preceding(F.struct(*order_by, rows_read))},
    ).select(
        "feed",
        "load_id",
        "scheduled_at",
        rows_read,
        previous_rows.alias("previous_rows"),
        safe_divide(rows_read, previous_rows).alias("ratio"),
        alert.alias("alert"),
    )


def repeated_errors(run_log: DataFrame) -> DataFrame:
    """Find errors that occurred at least twice in a step, grouped by their first line with numbers masked."""
    signature = clean_text(
        F.regexp_replace(F.substring_index("error_text", "\n", 1), "[0-9]+", "#")
    ).alias("signature")
    failures = (
        get_attempts(
            run_log.filter("status = 'failed'"),
            "step",
            "feed",
            "load_id",
            "started_at",
            signature,
        )
        .groupBy("step", "signature", "feed", "load_id")
        .agg(
            F.count("*").alias("failures"),
            F.min("started_at").alias("first"),
            F.max("started_at").alias("last"),
        )
    )
    resolved = (
        run_log.filter("status = 'ok'")
        .select("load_id", "step", F.lit(True).alias("resolved"))
        .distinct()
    )
    return (
        join_skewed(failures, resolved, ["load_id", "step"], "left")
        .groupBy("step", "signature")
        .agg(
            F.sum("failures").alias("failures"),
            F.count_distinct("feed").alias("feeds"),
            F.count_distinct("load_id").alias("loads"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            F.count_distinct(F.when(F.isnull("resolved"), F.col("load_id"))).alias(
                "unresolved_loads"
            ),
        )
        .filter(F.col("failures") > 1)
    )


def find_run_order_violations(run_log: DataFrame) -> DataFrame:
    """Find runs that started before their dependency succeeded, or during the same step of another load of the feed."""
    runs = _with_overlap_flag(
        get_attempts(run_log, "load_id", "feed", "step", "started_at", "ended_at")
    )
    next_step = F.create_map(
        *(
            F.lit(name)
            for step, upstream in DEPENDS_ON.items()
            for name in (upstream, step)
        )
    )
    ready_steps = (
        run_log.filter(
            (F.col("status") == "ok") & F.col("step").isin(*DEPENDS_ON.values())
        )
        .groupBy("load_id", next_step[F.col("step")].alias("step"))
        .agg(F.min("ended_at").alias("cleared_at"))
    )
    too_early = F.col("step").isin(*DEPENDS_ON) & F.expr(
        "cleared_at IS NULL OR cleared_at > started_at"
    )
    return (
        join_skewed(runs, ready_steps, ["load_id", "step"], "left")
        .select(
            "run_id",
            "load_id",
            "feed",
            "step",
            "started_at",
            too_early.alias("too_early"),
            "overlapping",
        )
        .filter("too_early OR overlapping")
    )


def pending_loads(bronze: DataFrame, run_log: DataFrame) -> DataFrame:
    """Find Bronze loads that have not completed Silver or Gold, with the attempt count for their next step."""
    loads = bronze.groupBy("_load_id").agg(
        F.count("*").alias("bronze_rows"), F.min("_ingested_at").alias("ingested_at")
    )

    def summarize_step(step: str) -> Column:
        is_step = F.col("step") == step
        return F.struct(
            F.bool_or(_has_step_status(step, "ok")).alias("done"),
            F.count_if(is_step).alias("attempts"),
            F.max(F.when(is_step, F.struct("started_at", "run_id", "status")))[
                "status"
            ].alias("last_status"),
        ).alias(step)

    step_progress = (
        get_attempts(
            run_log.filter(F.col("step").isin(*DEPENDS_ON)),
            "load_id",
            "step",
            "status",
            "started_at",
        )
        .groupBy(F.col("load_id").alias("_load_id"))
        .agg(summarize_step("silver"), summarize_step("gold"))
    )
    silver_done, gold_done = (
        F.col(f"{step}.done").eqNullSafe(True) for step in ("silver", "gold")
    )
    next_step_progress = F.when(silver_done, F.col("gold")).otherwise(F.col("silver"))
    return (
        loads.join(step_progress, "_load_id", "left")
        .filter(~(silver_done & gold_done))
        .select(
            "_load_id",
            F.when(silver_done, "gold").otherwise("silver").alias("next_step"),
            "bronze_rows",
            "ingested_at",
            count_or_zero(next_step_progress["attempts"]).alias("attempts"),
            next_step_progress["last_status"].alias("last_status"),
        )
    )


def reconcile_row_counts(bronze: DataFrame, run_log: DataFrame) -> DataFrame:
    """Compare each load's stored row count with the count logged by its latest successful Bronze attempt."""
    latest_count = F.max_by(
        F.col("rows_read") - F.zeroifnull("rows_rejected"), "run_id"
    )
    logged_counts = (
        run_log.filter(_has_step_status("bronze", "ok"))
        .groupBy("load_id")
        .agg(latest_count.alias("logged_rows"))
    )
    stored_counts = bronze.groupBy(F.col("_load_id").alias("load_id")).agg(
        F.count("*").alias("stored_rows")
    )
    logged = F.col("logged_rows")
    stored = F.col("stored_rows")
    status = (
        F.when(logged.isNull(), "unlogged")
        .when(stored == logged, "match")
        .when(stored < logged, "short")
        .otherwise("surplus")
    )
    return (
        logged_counts.join(stored_counts, "load_id", "full")
        .fillna(0, ["stored_rows"])
        .withColumn("status", status)
    )


def _has_step_status(step: str, status: str) -> Column:
    return (F.col("step") == step) & (F.col("status") == status)


def _with_overlap_flag(runs: DataFrame) -> DataFrame:
    """Add ``overlapping`` without a self-join by comparing total and same-load active runs at each run's start."""
    start = F.col("started_at")
    end = F.col("ended_at")
    active_delta = F.when(end > start, 1).otherwise(0)

    def build_event(timestamp: Column, delta: Column, is_probe: bool) -> Column:
        return F.struct(
            timestamp.alias("at"),
            delta.alias("change"),
            F.lit(is_probe).alias("is_probe"),
        )

    # A run is active strictly between its start and end. Probes sort after all changes with the same timestamp.
    start_event = build_event(
        start + F.expr("INTERVAL 1 MICROSECOND"), active_delta, False
    )
    end_event = build_event(end, -active_delta, False)
    probe_event = build_event(start, F.lit(0), True)
    events = runs.select(
        "*", F.inline(F.array(start_event, end_event, probe_event))
    ).filter("is_probe OR change != 0")
    for name, keys in {
        "open_runs": ["feed", "step"],
        "own_open_runs": ["feed", "step", "load_id"],
    }.items():
        events = with_running_aggregates(
            events, keys, ["at", "is_probe", "run_id"], {name: sum_preceding("change")}
        )
    return events.filter("is_probe").withColumn(
        "overlapping", F.col("open_runs") > F.col("own_open_runs")
    )
