"""Rewritten planning databases: reweighted demand, complete copies, metadata and orphan technologies."""

from __future__ import annotations

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from tessera.plans import apply as A
from tessera.plans import databases as D
from tessera.plans import jobs as J
from tessera.sources.tables import read_table

from conftest import assert_same_rows

CARRIED = {"model_techs", "demand_totals", "capacity_factors", "demand_shares", "time_season", "time_of_day", "time_segment_fraction"}


@pytest.mark.parametrize("job,sql,more", [
    (D.apply_selection_v3_1, A.DEMAND_APPLY_V3_1_SQL, {"model_meta", "time_season_sequential"}),
    (D.apply_selection_v3, A.DEMAND_APPLY_V3_SQL, {"model_meta", "seasonal_limits"}),
    (D.apply_selection_legacy, A.DEMAND_APPLY_LEGACY_SQL, {"seasonal_limits"}),
], ids=["3.1", "3.0", "legacy"])
def test_copies_hold_reweighted_demand_and_all_tables(spark, odd_dir, job, sql, more):
    con = duckdb.connect()
    for name in ("day_selection", "model_meta", "demand_shares", "demand_totals", "capacity_factors", "seasonal_limits", "model_techs"):
        con.execute(f"create view {name} as select * from '{odd_dir}/{name}.parquet'")
    want = con.execute(sql).df()
    rows = job(spark, odd_dir).cache()
    shares = rows.filter("table = 'demand_shares'").select("selection_id", "row_id", F.col("value").alias("dsd_out"))
    assert_same_rows(shares.toPandas(), want)
    tables = {r["table"] for r in rows.select("table").distinct().collect()}
    assert not len(want) or CARRIED | more <= tables
    fractions = rows.filter("table = 'time_segment_fraction'").groupBy("selection_id", "db", "period").agg(F.sum("value").alias("sum"))
    assert all(abs(r["sum"] - 1) < 1e-9 for r in fractions.collect())
    rows.unpersist()


def test_orphans_appear_once_per_selection_and_notes_stay(spark, small_dir):
    tables = D.read_table_set(spark, small_dir)
    newest = spark.createDataFrame([("db_000_00", "3.1")], "db string, dialect string")
    tech = tables["capacity_factors"].filter("db = 'db_000_00'").first()["tech"]
    tables["model_techs"] = tables["model_techs"].filter(F.col("tech") != tech)
    days = D.selected_days(read_table(spark, small_dir, "day_selection"))
    out = D.rewrite_v3_1(tables, newest, days, read_table(spark, small_dir, "day_sequence"))
    kept = out["capacity_factors"].filter(F.col("tech") == tech)
    assert out["orphans"].count() == kept.count() == out["orphans"].select("selection_id", "row_id").distinct().count() > 0
    notes = {(r["element"], r["notes"]) for r in out["model_meta"].filter("row_id is not null").collect()}
    assert notes == {(r["element"], r["notes"]) for r in tables["model_meta"].filter("db = 'db_000_00'").collect()}


def test_conformed_rows_keep_values_and_fill_defaults(spark, small_dir):
    rows = J.schema_conform(spark, small_dir).filter("table = 'Technology'").collect()
    source = {r["row_id"]: r for r in read_table(spark, small_dir, "model_techs").collect()}
    assert len(rows) == len(source) > 0
    for r in rows:
        row = json.loads(r["row"])
        assert (row["tech"], row["description"], row["unlim_cap"]) == (source[r["row_id"]]["tech"], source[r["row_id"]]["description"], 0)


def test_conformed_databases_have_seeded_and_empty_tables(spark, small_dir):
    found = J.schema_conform(spark, small_dir).toPandas()
    for db, rows in found.groupby("db"):
        meta = [json.loads(r) for r in rows[rows["table"] == "MetaData"]["row"]]
        assert sorted((m["element"], m["value"]) for m in meta if m["element"].startswith("DB_M")) == [("DB_MAJOR", 3.0), ("DB_MINOR", 1.0)], db
        assert (rows["table"] == "CommodityType").sum() == 8
        assert rows[rows["table"] == "TimeSeason"]["row"].tolist() == [None]
        assert set(J.TABLES_3_1) <= set(rows["table"]) and len(J.TABLES_3_1) == len(set(J.TABLES_3_1)) == 88
        assert [m["element"] for m in meta].count("days_per_period") == 1
        assert (rows["table"] == "DataQualityTime").sum() == 5 and (rows["table"] == "MetaDataReal").sum() == 2
    limits = read_table(spark, small_dir, "seasonal_limits").toPandas()["kind"].value_counts()
    assert (found["table"] == "MinSeasonalActivity").sum() == limits["min"]
    assert (found["table"] == "MaxSeasonalActivity").sum() == limits["max"]


def test_sink_writes_a_copy_per_database_and_selection(spark, small_dir):
    written = D.table_set_sink(spark, small_dir).filter("table = 'model_techs'").collect()
    assert len({(r["selection_id"], r["copy"]) for r in written}) == len(written) == 6 * 3
    assert any(r["copy"].endswith("_84d") for r in written)
