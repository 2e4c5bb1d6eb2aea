"""Exact distinct players per casino game over any days, from stored daily player sets.

A set is kept as bitmaps, one per day, game and block of 32,768 player ids. Sets
of several days are joined with OR, so a count over a month needs neither the raw
rows nor the players of each day one by one. New rows are joined into the stored
sets in the same way; taking rows in twice changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.functions.dates import as_date, day_range
from regulus.operators.upsert import read_current, upsert
from regulus.plans import defaults
from regulus.session import run_folder
from regulus.sources.tables import read_table

WINDOWS = (1, 7, 30)


def merge_player_sets(spark: SparkSession, table: str, casino_kpi: DataFrame) -> None:
    """Take casino rows into the sets of their day and game. Rows without a player still list the game."""
    rows = casino_kpi.where(F.col("summary_date").isNotNull())
    sets = rows.groupBy("summary_date", "game_name", F.bitmap_bucket_number("profile_id").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("profile_id")).alias("players"),
        F.max("loaded_at").alias("loaded_to"),
    )
    joined = [F.bitmap_or_agg("players").alias("players"), F.max("loaded_to").alias("loaded_to")]
    upsert(spark, table, sets, ["summary_date", "game_name", "block"], "summary_date", joined)


def rolling_players(sets: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per day of a range and game: distinct players of the last 1, 7 and 30 days, the day included."""
    longest = max(WINDOWS)
    reached = F.sequence(F.greatest("summary_date", F.lit(first)), F.least(F.date_add("summary_date", longest - 1), F.lit(last)))
    within = F.col("summary_date").between(F.lit(first - dt.timedelta(days=longest - 1)), F.lit(last))
    spread = sets.where(within).select("*", F.explode(reached).alias("day"))
    age = F.date_diff("day", "summary_date")
    # A game's players are spread over blocks, so that busy games are counted by many tasks.
    blocks = spread.groupBy("day", "game_name", "block").agg(
        *[F.bitmap_count(F.bitmap_or_agg(F.when(age < days, F.col("players")))).alias(f"players_{days}d") for days in WINDOWS]
    )
    return blocks.groupBy("day", "game_name").agg(*[F.sum(f"players_{days}d").alias(f"players_{days}d") for days in WINDOWS])


def rolling_game_players(
    spark: SparkSession,
    source: str,
    first: dt.date | str = defaults.MONTH_START,
    last: dt.date | str = defaults.MONTH_END,
    table: str | None = None,
) -> DataFrame:
    """Exact distinct players per game over the last 1, 7 and 30 days, for every day of a range.

    ``table`` keeps the daily sets. Only rows loaded since its last call are
    read, late rows of earlier days included.
    """
    start, end = as_date(first), as_date(last)
    table = table or f"{run_folder(spark, 'player_sets')}/sets"
    rows, stored = read_table(spark, source, "casino_kpi"), read_current(spark, table)
    if stored is not None:
        # The newest load is read again, in case it wasn't complete.
        newest = stored.agg(F.max("loaded_to")).first()[0]
        rows = rows.where(F.col("loaded_at") >= F.lit(newest)) if newest else rows
    merge_player_sets(spark, table, rows)
    return rolling_players(read_current(spark, table, day_range(start - dt.timedelta(days=max(WINDOWS) - 1), end)), start, end)
