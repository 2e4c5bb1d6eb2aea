"""Streaming summaries over arriving source rows, late rows included.

Each stream reads newly landed Parquet files of a source table and merges every
micro-batch into tables under ``root``:

- sums, per day (and game) or per player and payment method. Each table names
  the last batch it holds, in the same step that makes the batch visible;
- the players of each day (and game), because distinct counts cannot be summed.
  Adding a player twice changes nothing.

The summary rows of the touched days are then computed from both. So a replayed
batch is a no-op, and the checkpoint makes a restarted query continue where it
stopped, counting no row twice. No row is dropped for lateness: a late row
updates its day. The days each batch changed are recorded so their reports can
be reissued.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regulus.functions.dates import calendar_day
from regulus.functions.money import zero_if_null
from regulus.operators.upsert import add_totals, read_current, upsert
from regulus.plans.casino import SUMMARY_COLUMNS, _SUMS as CASINO_SUMS, casino_game_totals
from regulus.plans.fixed_odds import _SUMS as SPORTS_SUMS, kpi_day_totals
from regulus.plans.ledger import PAIR
from regulus.schemas import BALANCE, CASHIER, CASINO_KPI, MONEY_SUM, PLAYER_DIM, SPORTSBOOK_KPI

FIXED_ODDS_STREAM_COLUMNS = ("summary_date", "player_cnt", "bets_placed_cnt", *[n for n, _ in SPORTS_SUMS[1:]])


def read_landing(spark: SparkSession, landing: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files landing in ``landing`` (oldest first)."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _start(rows: DataFrame, sink, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    """Hand every micro-batch to ``sink``, with the stream's id (the same after a restart) and the batch's number."""
    stream: Future[str] = Future()
    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(lambda batch, number: sink(batch, (stream.result(), number)))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    stream.set_result(query.id)
    return query


def _summed(sums: DataFrame, names: list[str]) -> list[Column]:
    """Sums of sums, in the types they have."""
    return [F.sum(name).cast(sums.schema[name].dataType).alias(name) for name in names]


def _merge_days(batch: DataFrame, number: tuple[str, int], root: str, name: str, keys: list[str], sums, played: list[Column], totals) -> None:
    """Merge a batch into the players and sums per ``keys``, then recompute the summary rows of its days."""
    spark = batch.sparkSession
    added = batch.groupBy(*keys).agg(*[F.sum(src).alias(measure) for measure, src in sums]).persist()
    # One value per calendar day touched by the batch: bounded by the calendar.
    days = [r[0] for r in added.select("summary_date").distinct().collect()]
    if days:
        players = batch.groupBy(*keys, "profile_id").agg(*played)
        flags = [F.max(flag).alias(flag) for flag in players.columns[len(keys) + 1 :]]
        upsert(spark, f"{root}/{name}_players", players, [*keys, "profile_id"], "summary_date", flags)
        upsert(spark, f"{root}/{name}_sums", added, keys, "summary_date", _summed(added, [measure for measure, _ in sums]), number)
        # Rows of players have no sums, and rows of sums no player, so together they total as players with sums do.
        both = read_current(spark, f"{root}/{name}_players", days).unionByName(
            read_current(spark, f"{root}/{name}_sums", days), allowMissingColumns=True
        )
        upsert(spark, f"{root}/{name}_summary", totals(both), keys, "summary_date")
        _record_changes(spark, root, number[1], days)
    added.unpersist()


def _record_changes(spark: SparkSession, root: str, batch_id: int, days: list) -> None:
    frame = spark.createDataFrame([(batch_id, d) for d in days], "batch_id long, summary_date date")
    frame.write.mode("overwrite").parquet(f"{root}/changed_days/batch_id={batch_id}")


def casino_summary_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Keep ``<root>/casino_summary`` (per day and game) current from casino rows landing."""
    rows = read_landing(spark, landing, CASINO_KPI, files_per_batch).where(F.col("summary_date").isNotNull())
    rows = rows.select("summary_date", "game_name", "profile_id", "free_bet_qty", *[src for _, src in CASINO_SUMS])
    free = F.max(F.col("free_bet_qty") > 0).alias("_free")

    def sink(batch: DataFrame, number: tuple[str, int]) -> None:
        _merge_days(batch, number, root, "casino", ["summary_date", "game_name"], CASINO_SUMS, [free], casino_game_totals)

    return _start(rows, sink, checkpoint, "casino_summary", available_now)


def fixed_odds_summary_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Keep ``<root>/fixed_odds_summary`` (per day) current from sportsbook rows landing."""
    rows = read_landing(spark, landing, SPORTSBOOK_KPI, files_per_batch).where(F.col("summary_date").isNotNull())
    rows = rows.select(calendar_day("summary_date").alias("summary_date"), "profile_id", *[src for _, src in SPORTS_SUMS])
    played = F.lit(True).alias("_played")

    def sink(batch: DataFrame, number: tuple[str, int]) -> None:
        _merge_days(batch, number, root, "fixed_odds", ["summary_date"], SPORTS_SUMS, [played], kpi_day_totals)

    return _start(rows, sink, checkpoint, "fixed_odds_summary", available_now)


def ledger_balance_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Keep ``<root>/ledger_balances`` (per player and method) current from cashier rows landing."""
    rows = read_landing(spark, landing, CASHIER, files_per_batch).where(F.col("summary_date").isNotNull())
    rows = rows.select(*PAIR, "deposit_amt", "withdrawal_amt", "summary_date")

    def sink(batch: DataFrame, number: tuple[str, int]) -> None:
        sums = batch.groupBy(*PAIR).agg(
            F.sum(zero_if_null("deposit_amt")).cast(MONEY_SUM).alias("deposits"),
            F.sum(zero_if_null("withdrawal_amt")).cast(MONEY_SUM).alias("withdrawals"),
            F.max("summary_date").alias("last_date"),
        )
        added = sums.select(
            *PAIR, "deposits", "withdrawals", (F.col("deposits") - F.col("withdrawals")).cast(BALANCE).alias("balance"), "last_date"
        )
        totals = {"deposits": "sum", "withdrawals": "sum", "balance": "sum", "last_date": "max"}
        add_totals(batch.sparkSession, f"{root}/ledger_balances", added, totals, number)

    return _start(rows, sink, checkpoint, "ledger_balances", available_now)


def registration_stream(
    spark: SparkSession, landing: str, root: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Keep ``<root>/registrations`` (players per registration day) current."""
    rows = read_landing(spark, landing, PLAYER_DIM, files_per_batch).where(F.col("registration_date").isNotNull())

    def sink(batch: DataFrame, number: tuple[str, int]) -> None:
        added = batch.groupBy(calendar_day("registration_date").alias("registration_day")).agg(F.count(F.lit(1)).alias("players"))
        merged = _summed(added, ["players"])
        upsert(batch.sparkSession, f"{root}/registrations", added, ["registration_day"], combine=merged, batch=number)

    return _start(rows.select("registration_date"), sink, checkpoint, "registrations", available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything landed, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
