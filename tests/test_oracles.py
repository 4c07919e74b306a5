"""Batch jobs equal their SQL statement of the result, run by DuckDB on sf0.01."""

from __future__ import annotations

import math

import pytest

from helpers import assert_same, duck
from sitegauge.plans import contact, events, leads, preferences

CASES = [
    (events.billing_changes, events.BILLING_CHANGES_SQL),
    (events.current_cadence, events.CURRENT_CADENCE_SQL),
    (events.displayed_prices, events.DISPLAYED_PRICES_SQL),
    (events.stale_price_displays, events.STALE_PRICE_DISPLAYS_SQL),
    (events.price_exposure_counts, events.PRICE_EXPOSURE_COUNTS_SQL),
    (events.menu_state, events.MENU_STATE_SQL),
    (events.menu_open_intervals, events.MENU_OPEN_INTERVALS_SQL),
    (events.theme_after_toggle, events.THEME_AFTER_TOGGLE_SQL),
    (events.faq_open_panel, events.FAQ_OPEN_PANEL_SQL),
    (events.faq_open_counts, events.FAQ_OPEN_COUNTS_SQL),
    (events.lightbox_intervals, events.LIGHTBOX_INTERVALS_SQL),
    (events.lightbox_dwell_by_image, events.LIGHTBOX_DWELL_BY_IMAGE_SQL),
    (events.first_reveals, events.FIRST_REVEALS_SQL),
    (events.counter_starts, events.COUNTER_STARTS_SQL),
    (events.section_reach, events.SECTION_REACH_SQL),
    (events.daily_activity, events.DAILY_ACTIVITY_SQL),
    (events.session_summaries, events.SESSION_SUMMARIES_SQL),
    (events.page_engagement, events.PAGE_ENGAGEMENT_SQL),
    (events.late_and_skewed_events, events.LATE_AND_SKEWED_EVENTS_SQL),
    (events.orphan_interactions, events.ORPHAN_INTERACTIONS_SQL),
    (preferences.current_preferences, preferences.CURRENT_PREFERENCES_SQL),
    (preferences.resolve_preferences, preferences.RESOLVE_PREFERENCES_SQL),
    (preferences.theme_at_load, preferences.THEME_AT_LOAD_SQL),
    (contact.validate_fields, contact.VALIDATE_FIELDS_SQL),
    (contact.split_valid, contact.SPLIT_VALID_SQL),
    (contact.submission_status, contact.SUBMISSION_STATUS_SQL),
    (contact.rejection_summary, contact.REJECTION_SUMMARY_SQL),
    (contact.delivery_latency_daily, contact.DELIVERY_LATENCY_DAILY_SQL),
    (leads.pricing_to_contact, leads.PRICING_TO_CONTACT_SQL),
]


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf, con, job, sql):
    assert_same(job(spark, sf), con, sql)


def test_approximate_counts_within_bounds(spark, sf, con):
    exact = dict(con.execute(
        "SELECT CAST(timezone('UTC', ts) AS DATE), count(DISTINCT visitor_id) "
        "FROM interactions GROUP BY 1").fetchall())
    for row in events.approx_daily_visitors(spark, sf).collect():
        want = exact[row.day]
        assert abs(row.visitors - want) <= max(1 if want < 20 else 0, 0.05 * want)
    exact = dict(con.execute(
        "SELECT target, count(DISTINCT visitor_id) FROM interactions WHERE event_type = 'reveal' "
        "AND target IS NOT NULL AND ratio >= 0.2 GROUP BY 1").fetchall())
    got = {r.target: r.visitors for r in events.approx_section_reach(spark, sf).collect()}
    assert set(got) == set(exact)
    for target, want in exact.items():
        assert abs(got[target] - want) <= max(1 if want < 20 else 0, 0.05 * want)


def test_approximate_latency_ranks(spark, sf, con):
    rows = con.execute(
        "SELECT CASE WHEN http_status IS NULL THEN 'none' WHEN http_status BETWEEN 200 AND 299 "
        "THEN '2xx' WHEN http_status BETWEEN 400 AND 499 THEN '4xx' WHEN http_status BETWEEN 500 "
        "AND 599 THEN '5xx' ELSE 'other' END, elapsed_ms FROM delivery_attempts "
        "WHERE elapsed_ms IS NOT NULL").fetchall()
    by_class = {}
    for cls, ms in rows:
        by_class.setdefault(cls, []).append(ms)
    got = {r.status_class: r for r in contact.approx_delivery_latency(spark, sf).collect()}
    assert set(got) == set(by_class)
    for cls, values in by_class.items():
        values.sort()
        n = len(values)
        assert got[cls].n == n
        for q, v in ((0.5, got[cls].p50), (0.9, got[cls].p90), (0.99, got[cls].p99)):
            assert v in values
            target = math.ceil(round(q * n, 9))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_theme_writebacks_mirror_the_applied_themes(spark, sf):
    applied = {r.event_id: (r.visitor_id, r.theme, r.ts)
               for r in preferences.theme_at_load(spark, sf).collect()}
    writes = preferences.theme_writebacks_job(spark, sf).collect()
    assert len(writes) == len(applied)
    for w in writes:
        assert w.storage_key == "theme"
        assert (w.visitor_id, w.value, w.written_at) == applied[w.load_event_id]
