"""Physical-plan properties the jobs rely on at scale."""

import os

from tessera.operators import bus, cells
from tessera.plans import bus as bus_plans


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_card_filter_reaches_the_scan(spark, sf001):
    df = bus_plans.bus_card_lookup(spark, sf001, card="00000000000000000000000000000000")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(card_id), EqualTo(card_id,00000000000000000000000000000000)]" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = bus.busy_bus_latest(spark.read.parquet(os.path.join(sf001, "bus_trips.parquet")))
    plan = plan_of(df)
    assert "ReadSchema: struct<begin_time:string,end_time:string,bus_id:string>" in plan


def test_current_cells_aggregates_before_the_shuffle(spark, sf001):
    df = cells.current_cells(spark.read.parquet(os.path.join(sf001, "cell_store.parquet")))
    plan = plan_of(df)
    assert "partial_max" in plan


def test_group_top_n_is_limited_before_the_shuffle(spark, sf001):
    from tessera.operators import http

    recs = http.http_records(spark.read.parquet(os.path.join(sf001, "http_feed.parquet")))
    plan = plan_of(http.site_top_downloads(recs))
    assert "WindowGroupLimit" in plan


def test_daily_usage_shuffles_only_its_fields(spark, sf001):
    from tessera.plans import http

    shuffles = [line for line in plan_of(http.http_subscriber_daily_usage(spark, sf001)).split("\n") if "HashAggregate" in line]
    assert shuffles and not any("URL" in line or "UA#" in line for line in shuffles)
