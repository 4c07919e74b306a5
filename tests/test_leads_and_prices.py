"""Leads with their history, price periods and price disagreements.

The visitors, submissions and pages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from helpers import duck, duck_rows, normalize, spark_rows
from sitegauge.plans import contact, leads, pages, published
from sitegauge.sources.tables import (CONTACT_SUBMISSIONS, INTERACTIONS, PLAN_PRICES, SITE_PAGES,
                                      table_path)

T0 = dt.datetime(2026, 4, 1, 12)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def save(spark, root, name, schema, rows):
    spark.createDataFrame(rows, schema).write.parquet(table_path(root, name))


def test_leads_keep_what_happened_before_them(spark, tmp_path):
    def event(k, visitor, minute, kind, page=None, target=None, value=None, ratio=None):
        return k, visitor, "s", page, at(minute), at(minute), kind, target, value, ratio, None

    log = [event(1, 7, 5, "page_load", 1), event(2, 7, 6, "reveal", 1, "plans", ratio=0.2),
           event(3, 7, 7, "billing_click", 2, value="yearly"), event(4, 7, 9, "reveal", 1, "faq", ratio=0.9),
           event(5, 7, 9, "billing_click", 1, value=""), event(6, 7, 20, "billing_click", 3, value="monthly"),
           event(7, 7, 3, "reveal", 1, "about", ratio=0.1), event(8, 8, 30, "page_load", 1)]
    posts = [(1, 7, 1, at(9), at(9), " Ann ", "a@b.example", "x\r\ny "), (2, 7, 1, at(2), at(2), "B", "b@b.example", "m"),
             (3, None, 1, at(9), at(9), "C", "c@b.example", "m"), (4, 8, 1, at(30), at(30), "", "d@b.example", "m"),
             (5, 9, 1, at(9), at(9), "E", "e@b.example", "m"), (6, 7, 1, at(99), at(99), "Ann", "a@b.example", "m")]
    root = str(tmp_path)
    save(spark, root, "interactions", INTERACTIONS, log + log[:3])
    save(spark, root, "contact_submissions", CONTACT_SUBMISSIONS, posts + posts[:1])
    found = {r.submission_id: r for r in leads.lead_export(spark, root).collect()}
    assert sorted(found) == [1, 2, 3, 5, 6]
    assert tuple(found[1]) == (1, 7, at(9), "Ann", "a@b.example", "x\ny", at(3), 2, ["faq", "plans"], "yearly")
    assert tuple(found[6])[6:] == (at(3), 3, ["faq", "plans"], "monthly")
    for k in (2, 3, 5):
        assert tuple(found[k])[6:] == (None, 0, [], "monthly")


def test_lead_histories_match_sql(spark, sf):
    columns = ["submission_id", "first_event_ts", "pages", "sections", "cadence"]
    got = {r["submission_id"]: r for r in spark_rows(leads.lead_export(spark, sf).select(*columns))}
    want = [r for r in duck_rows(duck(sf), leads.LEAD_HISTORY_SQL) if r["submission_id"] in got]
    assert normalize(got.values(), columns) == normalize(want, columns)
    accepted = {r.submission_id for r in contact.split_valid(spark, sf).filter("accepted").collect()}
    assert set(got) == accepted


def card(plan, monthly, yearly):
    return (f'<div class="pricing-card" data-plan="{plan}"><b class="amount" data-monthly="{monthly}" '
            f'data-yearly="{yearly}"></b><a class="plan-cta">Go</a></div>')


def test_price_periods(spark, tmp_path):
    other = "<p>no prices</p>"
    shown = [(1, 0, card("pro", "19.5", "15") + card("pro", "1", "1")), (2, 10, card("pro", "19.50", "15.0")),
             (3, 20, card("pro", "20", "15") + card("team", "", "x")), (4, 30, other), (5, 40, card("pro", "20", "15"))]
    rows = [(k, "https://Site.example/#a" if k % 2 else "https://site.example/", at(minute), 200, html)
            for k, minute, html in shown]
    rows += [(6, "https://site.example/", at(35), 500, card("pro", "9", "9")), (7, "https://site.example/b", at(0), 200, other)]
    save(spark, str(tmp_path), "site_pages", SITE_PAGES, rows)
    found = published.price_history(spark, str(tmp_path)).orderBy("plan", "page_id").collect()
    url, money = "https://site.example/", Decimal
    assert [tuple(r) for r in found] == [
        (url, "pro", 1, money("19.5"), money(15), at(0), at(20), 2), (url, "pro", 3, money(20), money(15), at(20), at(30), 1),
        (url, "pro", 5, money(20), money(15), at(40), None, 1), (url, "team", 3, None, None, at(20), at(30), 1)]


def test_prices_that_disagree(spark, tmp_path):
    offers = ('<script type="application/ld+json">{"offers":[{"price":"15"},{"price":15.00},{"price":"16"},'
              '{"price":"n/a"},{"price":99}]}</script>')
    pages_of = [(1, "https://a.example/", at(0), 200, card("pro", "9", "15") + offers),
                (2, "https://a.example/", at(5), 200, card("pro", "20", "15") + card("new", "1", "1") + card("free", "0", "") + offers),
                (3, "https://b.example/", at(0), 200, offers)]
    prices = [(1, "pro", "monthly", 1, "19", ""), (1, "pro", "yearly", 1, "15.0", ""), (2, "free", "monthly", 2, "0", None)]
    save(spark, str(tmp_path), "site_pages", SITE_PAGES, pages_of)
    save(spark, str(tmp_path), "plan_prices", PLAN_PRICES,
         [tuple(dict(plan_id=a, plan_code=b, cadence=c, card_pos=d, price=e, link=f)[name] for name in PLAN_PRICES.names)
          for a, b, c, d, e, f in prices])
    found = published.published_price_audit(spark, str(tmp_path)).orderBy("source", "pos").collect()
    assert [tuple(r) for r in found] == [
        (2, "card", None, 0, 1, "monthly", Decimal(20), Decimal(19)),
        (2, "offer", 0, 2, None, None, Decimal(16), None), (2, "offer", 0, 4, None, None, Decimal(99), None)]


def test_broken_links_add_up_to_the_unresolved_clicks(spark, sf):
    found = published.broken_nav_links_by_page(spark, sf).collect()
    missed = pages.click_target_resolution(spark, sf).filter("NOT resolved").collect()
    assert sum(r.clicks for r in found) == len(missed) > 0
    assert {(r.page_id, "#" + r.fragment) for r in found} == {(r.page_id, r.target) for r in missed}


def test_links_tell_how_their_target_last_answered(spark, tmp_path):
    html = ('<a href="/b">1</a><a href=" HTTP://Site.example/b#x ">2</a><a href="../gone?q">3</a><a href="#top">4</a>'
            '<a>5</a><a href="mailto:a@b.example">6</a><a href="">7</a><a href="//other.example">8</a><a href="b">9</a>')
    rows = [(1, "http://site.example/a/", at(0), 200, '<a href="/old">old</a>'), (2, "http://SITE.example/a/#f", at(5), 404, html),
            (3, "http://site.example/a/", at(9), 500, " "), (4, "http://site.example/b", at(1), 200, "<p>"),
            (5, "http://site.example/b", at(2), 503, None), (6, "http://site.example/gone?q", at(2), 404, "")]
    save(spark, str(tmp_path), "site_pages", SITE_PAGES, rows)
    assert sorted(map(tuple, published.site_link_check(spark, str(tmp_path)).collect())) == [
        (2, "http://other.example/", 1, None), (2, "http://site.example/a/b", 1, None),
        (2, "http://site.example/b", 2, 503), (2, "http://site.example/gone?q", 1, 404)]
