"""Gap filling for daily and monthly time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_date_gaps(series: DataFrame, date_column: str, step: str = "DAY") -> DataFrame:
    """Insert a row for each ``DAY`` or ``MONTH`` missing between existing dates, with all other columns null.

    ``series`` must already be aggregated to one row per date, so the unpartitioned window is bounded by the number
    of calendar days. Rows with a null date are dropped.
    """
    date = F.col(date_column)
    interval = F.expr(f"INTERVAL 1 {step}")
    gap_end = F.coalesce(F.lead(date).over(Window.orderBy(date)) - interval, date)
    values = (
        F.when(F.col("_day") == date, F.col(name)).alias(name)
        for name in series.columns
        if name != date_column
    )
    return (
        series.filter(date.isNotNull())
        .withColumn("_last_day", gap_end)
        .withColumn("_day", F.explode(F.sequence(date, "_last_day", interval)))
        .select(F.col("_day").alias(date_column), *values)
    )
