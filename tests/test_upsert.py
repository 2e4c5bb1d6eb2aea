"""Versioned tables: updates by key, interrupted writers, and the player tables kept in them."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from regulus.operators import upsert as tables
from regulus.plans import player_sets, players
from regulus.sources.tables import read_table

from helpers import rows_of

SCHEMA = "day date, id long, value string"


def frame(spark, *rows):
    return spark.createDataFrame([(day and dt.date.fromisoformat(day), i, v) for day, i, v in rows], SCHEMA)


@pytest.mark.parametrize("partition", [None, "day"])
def test_rows_are_replaced_by_key(spark, scratch, partition):
    path = f"{scratch}/t"
    first = [("2024-01-01", 1, "a"), ("2024-01-02", 2, "b"), (None, None, "c")]
    assert tables.read_current(spark, path) is None
    tables.upsert(spark, path, frame(spark, *first), ["day", "id"], partition)
    merged = tables.upsert(spark, path, frame(spark, ("2024-01-02", 2, "B"), (None, None, "C"), ("2024-01-02", 3, "d")), ["day", "id"], partition)
    assert sorted(row.value for row in merged.collect()) == ["B", "C", "a", "d"]
    assert tables.upsert(spark, path, frame(spark).limit(0), ["day", "id"], partition).count() == 4
    if partition:
        day = merged.where("id = 2").first().day
        assert sorted(row.value for row in tables.read_current(spark, path, [day]).collect()) == ["B", "d"]


def test_a_repeated_batch_is_summed_once(spark, scratch):
    path = f"{scratch}/t"

    def totals(stream, number, amount):
        rows = spark.createDataFrame([(1, amount)], "id long, amount long")
        merged = tables.upsert(spark, path, rows, ["id"], combine=[F.sum("amount").alias("amount")], batch=(stream, number))
        return [row.amount for row in merged.collect()]

    assert [totals("a", 0, 5), totals("a", 0, 5), totals("a", 1, 2), totals("a", 0, 5)] == [[5], [5], [7], [7]]
    # Another stream reads everything from the start.
    assert totals("b", 0, 3) == [3]


def test_a_stopped_writer_leaves_the_table_readable(spark, scratch, monkeypatch):
    path = f"{scratch}/t"
    tables.upsert(spark, path, frame(spark, ("2024-01-01", 1, "a")), ["id"])

    def stop(*args, **kwargs):
        raise OSError("stopped before the new version was named")

    with monkeypatch.context() as patched:
        patched.setattr(tables, "write_bytes", stop)
        with pytest.raises(OSError):
            tables.upsert(spark, path, frame(spark, ("2024-01-01", 1, "b")), ["id"])
    assert [row.value for row in tables.read_current(spark, path).collect()] == ["a"]
    assert [row.value for row in tables.upsert(spark, path, frame(spark, ("2024-01-01", 1, "c")), ["id"]).collect()] == ["c"]


def test_only_touched_parts_are_rewritten(spark, scratch):
    path = f"{scratch}/t"
    tables.upsert(spark, path, frame(spark, *[(f"2024-01-{d:02d}", d, "a") for d in range(1, 9)]), ["id"], "day")
    before = set(os.listdir(f"{path}/_data"))
    tables.upsert(spark, path, frame(spark, ("2024-01-03", 3, "b")), ["id"], "day")
    (new,) = set(os.listdir(f"{path}/_data")) - before
    assert [name for name in os.listdir(f"{path}/_data/{new}") if "=" in name] == ["_part=2024-01-03"]


def test_dimension_refresh_settles(spark, small_source, scratch):
    first = players.player_dimension_refresh(spark, small_source, table=f"{scratch}/dim")
    again = players.player_dimension_refresh(spark, small_source, table=f"{scratch}/dim")
    assert {row.change for row in first.select("change").distinct().collect()} == {"new", "changed", "same"}
    assert [row.change for row in again.select("change").distinct().collect()] == ["same"]
    assert rows_of(first.drop("change").collect()) == rows_of(again.drop("change").collect())


def test_first_choices_don_t_depend_on_batches(spark, small_source, scratch):
    whole = players.first_choices_per_player(spark, small_source, f"{scratch}/whole")
    sources = {name: read_table(spark, small_source, name) for name in ("casino_kpi", "cashier", "bet")}
    late = {name: rows.where(F.col("profile_id") % 3 == 0) for name, rows in sources.items()}
    players.merge_first_choices(spark, f"{scratch}/parts", {"bet": sources["bet"]})
    players.merge_first_choices(spark, f"{scratch}/parts", late)
    players.merge_first_choices(spark, f"{scratch}/parts", {name: sources[name] for name in ("cashier", "casino_kpi")})
    again = players.first_choices_per_player(spark, small_source, f"{scratch}/parts")
    assert rows_of(again.collect()) == rows_of(whole.collect())


def test_player_sets_take_in_late_rows(spark, small_source, scratch):
    rows = read_table(spark, small_source, "casino_kpi")
    player_sets.merge_player_sets(spark, f"{scratch}/sets", rows.where(F.dayofmonth("loaded_at") > 9))
    player_sets.merge_player_sets(spark, f"{scratch}/sets", rows.where(F.dayofmonth("loaded_at") < 12))
    in_parts = player_sets.rolling_players(tables.read_current(spark, f"{scratch}/sets"), dt.date(2023, 12, 1), dt.date(2024, 1, 5))
    whole = player_sets.rolling_game_players(spark, small_source, "2023-12-01", "2024-01-05", f"{scratch}/whole")
    again = player_sets.rolling_game_players(spark, small_source, "2023-12-01", "2024-01-05", f"{scratch}/whole")
    assert rows_of(in_parts.collect()) == rows_of(whole.collect()) == rows_of(again.collect()) != []


def test_running_totals_cost_what_a_batch_adds(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "BATCHES", 3)
    path, totals, sizes = f"{scratch}/t", {"amount": "sum", "last": "max"}, []

    def add(stream, number, *rows):
        tables.add_totals(spark, path, spark.createDataFrame(list(rows), "id long, amount decimal(28,2), last long"), totals, (stream, number))
        _, version = tables._newest(path)
        sizes.append(spark.read.parquet(f"{path}/{list(version['parts'].values())[-1]}").count())
        return sorted(((r.id or 0, int(r.amount), r.last) for r in tables.read_current(spark, path).collect()))

    many = [(k, Decimal(1), 1) for k in range(1, 101)]
    assert add("a", 0, *many, (None, Decimal(5), 1))[:2] == [(0, 5, 1), (1, 1, 1)]
    assert add("a", 1, (None, Decimal(2), 7), (1, Decimal(2), 0))[:2] == [(0, 7, 7), (1, 3, 1)]
    # A batch that comes again is counted once.
    assert add("a", 1, (None, Decimal(2), 7), (1, Decimal(2), 0))[:2] == [(0, 7, 7), (1, 3, 1)]
    add("a", 2, (2, Decimal(1), 1))
    found = add("a", 3, (2, Decimal(1), 1))
    assert found[:3] == [(0, 7, 7), (1, 3, 1), (2, 3, 1)] and len(found) == 101
    assert sizes == [101, 2, 2, 1, 101]
    # A stream that starts anew starts the table anew.
    assert add("b", 0, (1, Decimal(4), 2)) == [(1, 4, 2)]
