"""Fill holes of the candle store with bars that arrived since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith import SERIES_KEY
from barsmith.functions import intervals as IV
from barsmith.operators.windows import series_window

HOLE_KEY = [*SERIES_KEY, "after_open_time"]


def filling_bars(holes: DataFrame, bars: DataFrame) -> DataFrame:
    """The ``bars`` that open exactly where a bar is missing, with their hole's ``after_open_time``.

    ``holes`` are rows of ``missing_bars``. Holes and bars of a series are merged by time
    and each bar looks back to the hole that started last, so no range join is needed.
    """
    starts = holes.select(*SERIES_KEY, F.col("after_open_time").alias("open_time"),
                          F.struct("after_open_time", "next_open_time").alias("_start"))
    merged = bars.unionByName(starts, allowMissingColumns=True)
    placed = (merged.select("*", F.last("_start", ignorenulls=True).over(series_window()).alias("_hole"))
              .where(F.col("_start").isNull() & (F.col("open_time") > F.col("_hole.after_open_time"))
                     & (F.col("open_time") < F.col("_hole.next_open_time"))))
    after, opened, code = F.col("_hole.after_open_time"), F.col("open_time"), F.col("interval_type")

    def month(ms):
        day = F.date_from_unix_date(F.floor(ms / F.lit(IV.DAY_MS)).cast("int"))
        return F.year(day) * 12 + F.month(day)

    on_grid = F.when(code == F.lit(IV.MONTH_CODE), opened == IV.add_months_ms(after, month(opened) - month(after))) \
        .otherwise((opened - after) % IV.width_ms(code, month_as_30_days=False) == 0)
    return placed.where(on_grid).select(*bars.columns, after.alias("after_open_time"))


def hole_report(holes: DataFrame, filled: DataFrame) -> DataFrame:
    """Per hole, how many of its missing bars were filled, how many of those by a backfill
    request (``by_backfill`` of ``filled``), and how many remain."""
    counts = filled.groupBy(*HOLE_KEY).agg(F.count(F.lit(1)).alias("filled"), F.count_if("by_backfill").alias("by_backfill"))
    none = F.lit(0).cast("long")
    return (holes.join(counts, HOLE_KEY, "left")
            .withColumns({"filled": F.coalesce("filled", none), "by_backfill": F.coalesce("by_backfill", none)})
            .withColumn("remaining", F.col("missing") - F.col("filled")))
