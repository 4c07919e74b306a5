"""Physical plans keep the properties the jobs are designed around at scale."""

from __future__ import annotations

import contextlib
import io
import re

from sitegauge.plans import events, pages, preferences
from sitegauge.sources.tables import read_table


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it, with untruncated metadata."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf):
    text = plan_text(events.first_reveals(spark, sf))
    assert "EqualTo(event_type,reveal)" in text
    assert "GreaterThanOrEqual(ratio,0.2)" in text
    read = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert read and all("props" not in r and "session_id" not in r for r in read)


def test_page_scan_reads_only_id_and_markup(spark, sf):
    text = plan_text(pages.select_elements(spark, sf))
    assert "MapInArrow" in text
    assert re.findall(r"ReadSchema: (struct<[^>]*>)", text) == [
        "struct<page_id:bigint,html:string>"]


def test_visitor_windows_are_split_by_time_bucket(spark, sf):
    text = plan_text(events.billing_changes(spark, sf))
    row_windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", text)
    assert row_windows
    for partition, order in row_windows:
        # every window over events is keyed by (visitor, bucket); only the
        # per-bucket summary window is keyed by visitor alone
        assert "_bkt" in partition or order.startswith("_bkt")


def test_every_rule_is_a_single_pass(spark, sf):
    tables = {name: read_table(spark, sf, name) for name in ("interactions", "storage_writes", "visitors", "plan_prices")}
    for df in (events.menu_state(spark, sf), events.faq_open_panel(spark, sf),
               events.displayed_price_frame(tables["interactions"], tables["plan_prices"]),
               preferences.theme_at_load_frame(tables["interactions"], tables["storage_writes"], tables["visitors"])):
        assert "ExistingRDD" not in plan_text(df)


def test_sequences_read_and_shuffle_the_log_once(spark, sf):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        finals = []
        for query in (events.menu_state, events.faq_open_panel, events.displayed_prices):
            df = query(spark, sf)
            df.collect()
            finals.append(df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    for final in finals:
        assert "ReusedExchange" in final
        assert len(re.findall(r"FileScan parquet .*interactions", final)) == 1


def test_the_price_list_is_broadcast_however_few_the_changes(spark):
    history = spark.createDataFrame([], "event_id long, visitor_id long, ts timestamp, cadence string, recent array<string>")
    prices = spark.range(1000).selectExpr("id AS plan_id", "'monthly' AS cadence", "'10' AS price", "'/m' AS link")
    text = plan_text(events.prices_after_changes(history.repartition(2), prices))
    assert "BuildRight" in text and "BuildLeft" not in text
