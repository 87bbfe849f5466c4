"""Collection from recorded answers instead of a live exchange.

``exchange_responses`` holds the answers that an exchange gave to one sweep's requests. A
recorded sweep resumes every active series from its cursor and takes the answers from there
on: it appends their new closed bars, moves the cursors, logs each answer and quarantines
what it rejects. Running it again over the same answers changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import SERIES_KEY
from barsmith.functions.joins import broadcast_if_small
from barsmith.operators import collection as L
from barsmith.operators import ingest as G
from barsmith.plans import sweep_jobs as SW
from barsmith.plans.catalog_jobs import active_trading_tokens, current_tokens
from barsmith.session import new_run_dir
from barsmith.sources.tables import candle_keys, collection_control, read_table, read_written_candles, write_candles


def answers_since_cursor(responses: DataFrame, control: DataFrame, as_of: int) -> DataFrame:
    """The ``responses`` to requests that start at or after the resume point of their series in ``control``."""
    starts = L.resume_points(control, as_of).select(*SERIES_KEY, "next_start").dropDuplicates(SERIES_KEY)
    return responses.join(starts, SERIES_KEY).where("start_time >= next_start").select(responses.columns)


def newest_arrival(responses: DataFrame) -> int:
    """The instant of the recorded sweep."""
    return responses.agg(F.max("arrival")).first()[0] or L.DEFAULT_AS_OF


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class RecordedSweep:
    """The answers of one sweep, and the store, cursors and log as its runs leave them.

    The tables under ``data_dir`` are read, never rewritten. The quarantine goes to ``out``,
    and each run writes its appended bars, its log rows and a new control version below it. Cursors
    of pairs that are not collected now stay in it as they are.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out: str):
        self.spark, self.out = spark, out
        responses = read_table(spark, data_dir, "exchange_responses")
        self.as_of = newest_arrival(responses)
        tokens = broadcast_if_small(active_trading_tokens(current_tokens(spark, data_dir)).select("symbol"))
        cursors = collection_control(spark, data_dir).select(SW.CONTROL_COLUMNS).dropDuplicates(SERIES_KEY)
        self.control = cursors.join(tokens, "symbol", "left_semi").select(SW.CONTROL_COLUMNS)
        self.resting = cursors.join(tokens, "symbol", "left_anti").select(SW.CONTROL_COLUMNS)
        pages = answers_since_cursor(responses, self.control, self.as_of).withColumn("fetch_seconds", F.lit(0.0))
        elements = _written(G.classify_elements(pages), f"{out}/elements")
        G.quarantine(pages, tokens, elements).write.mode("errorifexists").parquet(f"{out}/quarantine")
        self.outcomes = _written(SW.page_outcomes(pages, self.as_of, elements), f"{out}/outcomes")
        self.winners = _written(G.first_writes(G.valid_bars(elements).where("closed")), f"{out}/first_writes")
        self.stores = [candle_keys(spark, data_dir)]
        self.logs: list[DataFrame] = []

    def run(self) -> DataFrame:
        """Collect once; returns per series ``run``, the bars it ``appended`` and the state after it."""
        number = len(self.stores)
        folder = f"{self.out}/run-{number}"
        bounds = G.open_time_bounds(self.winners)
        new = G.append_new(self.winners, reduce(DataFrame.union, [G.keys_within(s, bounds) for s in self.stores]))
        write_candles(new, f"{folder}/candles_appended")
        appended = read_written_candles(self.spark, f"{folder}/candles_appended", new.schema)
        self.stores.append(appended)
        log = SW.sweep_log(self.outcomes, appended, self.as_of)
        for earlier in self.logs:
            log = log.join(earlier.select("log_id"), "log_id", "left_anti")
        self.logs.append(_written(log.select(SW.LOG_COLUMNS), f"{folder}/collection_logs"))

        answered = self.outcomes.groupBy(*SERIES_KEY).agg(
            F.max("newest_closed").alias("newest"), F.bool_or(F.col("outcome") == "error").alias("failed"),
            F.max("message").alias("message"))
        written = _written(self._advanced(answered).unionByName(self.resting), f"{folder}/collection_control")
        self.control = written.join(self.resting.select(*SERIES_KEY), SERIES_KEY, "left_anti").select(SW.CONTROL_COLUMNS)
        won = appended.groupBy(*SERIES_KEY).agg(F.count("*").alias("appended"))
        logged = reduce(DataFrame.union, self.logs).groupBy(*SERIES_KEY).agg(F.count("*").alias("log_rows"))
        return (self.control.join(won, SERIES_KEY, "left").join(logged, SERIES_KEY, "left")
                .join(answered, SERIES_KEY, "left")
                .select(*SERIES_KEY, F.lit(number).alias("run"), F.coalesce("appended", F.lit(0)).alias("appended"),
                        "last_collected_time", F.coalesce("log_rows", F.lit(0)).alias("log_rows"),
                        F.coalesce("failed", F.lit(False)).alias("failed")))

    def _advanced(self, answered: DataFrame) -> DataFrame:
        """Cursors at each series' newest closed bar, or at its newest stored one if an answer
        failed. Status, error streak and times change only with newly logged answers."""
        failed = answered.where("failed").select(*SERIES_KEY)
        stored = (reduce(DataFrame.union, [s.select(*G.BAR_KEY) for s in self.stores]).join(failed, SERIES_KEY, "left_semi")
                  .groupBy(*SERIES_KEY).agg(F.max("open_time").alias("stored")))
        fresh = self.logs[-1].select(*SERIES_KEY).distinct().withColumn("fresh", F.lit(True))
        rows = (self.control.join(answered, SERIES_KEY, "left").join(stored, SERIES_KEY, "left")
                .join(fresh, SERIES_KEY, "left"))
        error, moved = F.col("fresh") & F.col("failed"), F.col("fresh") & F.col("newest").isNotNull()
        return rows.select(
            *SERIES_KEY,
            F.when(F.col("failed"), F.coalesce("stored", F.lit(0)))
             .otherwise(F.coalesce("newest", "last_collected_time")).alias("last_collected_time"),
            F.when(error, "error").when(moved, "active").otherwise(F.col("status")).alias("status"),
            F.when(error, F.col("error_count") + 1).when(moved, 0).otherwise(F.col("error_count")).alias("error_count"),
            F.when(error, F.col("message")).when(~moved | moved.isNull(), F.col("last_error")).alias("last_error"),
            "created_at",
            F.when(error | moved, F.timestamp_millis(F.lit(self.as_of))).otherwise(F.col("updated_at")).alias("updated_at"))


def recorded_bars_job(spark: SparkSession, data_dir: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """Every valid bar that the exchange answered for the series with a cursor, from their
    resume points on, optionally only those that open between ``start`` and ``end``."""
    responses = read_table(spark, data_dir, "exchange_responses")
    answers = answers_since_cursor(responses, collection_control(spark, data_dir), newest_arrival(responses))
    bars = G.parse_klines(answers).select(*G.PARSED_COLUMNS)
    bars = bars if start is None else bars.where(F.col("open_time") >= start)
    return bars if end is None else bars.where(F.col("open_time") <= end)


def recorded_sweep_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One collection pass over the active series, answered from the recording; returns its log rows."""
    sweep = RecordedSweep(spark, data_dir, out_dir or new_run_dir(spark, "recorded-sweep"))
    sweep.run()
    return sweep.logs[0]


def sweep_replay_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the recorded sweep twice over the same answers; the second run appends and changes nothing."""
    sweep = RecordedSweep(spark, data_dir, out_dir or new_run_dir(spark, "sweep-replay"))
    return sweep.run().union(sweep.run())
