"""Page-corpus jobs on small hand-written pages with the awkward cases real captures have.

The pages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from sitegauge.plans import contact, pages
from sitegauge.sources.tables import SITE_PAGES, table_path

T0 = dt.datetime(2026, 4, 1, 12, 0, 0)

LANDING = """<!DOCTYPE html><html lang="en"><head><meta charset="UTF-8">
<title>Acme &amp; Co</title>
<meta name="description" content="first"><meta name="description" content="second">
<meta property="og:type" content=""><meta content="orphan">
<script>var s = "</p><a href=\\"#ghost\\">";</script>
<script type=" Application/LD+JSON ">{"@type":"Product","name":"Kit","offers":{"price":19.5,"priceCurrency":"EUR","priceValidUntil":"2026-03-31"}}</script>
<script type="application/ld+json">{bad</script>
<script type="application/ld+json">{"@type":"Organization","name":"Acme","url":"https://acme.test","sameAs":["https://s.test/a",3,"https://s.test/b"],"contactPoint":{"contactType":"support","email":"help@acme.test"}}</script>
</head><body><!-- <a href="#commented">old</a> -->
<nav class="primary-nav"><ul><li><a href="#pricing">Pricing<li><a>No href</a><li><a href="#faq">FAQ &amp; more</a></ul></nav>
<h1>Welcome <b>home</h1>
<section id="pricing"><p>intro<div class="pricing-card" data-plan="solo"><span class="amount" data-monthly=" 24 " data-yearly="20.5"></span>
<a class="plan-cta" data-monthly-link="#signup" data-yearly-link="">go</a></div>
<div class="pricing-card" data-plan="team"><span class="amount" data-monthly="n/a"></span></div>
<div class="pricing-card"></div></section>
<section id="faq"><div class="accordion-item"><h3><button class="accordion-trigger" id="t1" aria-controls="p1">Q one?</button></h3><div id="p1">A</div></div>
<div class="accordion-item"><p>no trigger</p></div>
<div class="accordion-item"><button class="accordion-trigger" id="t2" aria-controls="missing">Q two?</button></div></section>
<figure><img id="g1" src="/g1.svg" alt="one" data-lightbox="Cap &amp; one"></figure><img src="/g2.svg" data-lightbox>
<span class="stat-value" id="s1" data-target=" 88">0</span><span class="stat-value" data-target="1e3"></span>
<span class="stat-value" data-target="3,100"></span><span class="stat-value"></span>
<form id="contact-form"><input name="name" required><input name="email" type="EMAIL"><textarea name="message" required=""></textarea><input type="submit"></form>
<div id="dup">1</div><p id="dup">2</p><div id="">empty</div>
<footer><a href="#"><span>top</span></a> <a href="#pricing"><em><span>deep</span></em></a><span>free</span></footer>
</body></html>"""

PLAIN = """<html><body><nav><a href="/a">A</a></nav><h1>One</h1><h1>Two</h1>
<a href="#dup">x</a><section id="dup"></section></body></html>"""


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("site"))
    rows = [
        (1, "https://Acme.TEST/#top", T0, 200, LANDING),
        (2, "https://acme.test/", T0 - dt.timedelta(days=1), 200, PLAIN),
        (3, "https://acme.test/blank", T0, 200, " \n\xa0"),
        (4, "https://acme.test/none", T0, 200, None),
        (5, "https://acme.test/gone", T0, 404, PLAIN),
    ]
    spark.createDataFrame(rows, SITE_PAGES).coalesce(1).write.parquet(table_path(root, "site_pages"))
    return root


def collect(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def test_select_elements(spark, site):
    got = collect(pages.select_elements(spark, site), "page_id", "pos")
    assert [(r["page_id"], r["pos"], r["tag"], r["href"]) for r in got] == [
        (1, 0, "a", "#pricing"), (1, 1, "a", None), (1, 2, "a", "#faq"), (1, 3, "h1", None),
        (2, 0, "a", "/a"), (2, 1, "h1", None), (2, 2, "h1", None), (5, 0, "a", "/a"),
        (5, 1, "h1", None), (5, 2, "h1", None)]
    assert got[0]["text"] == "Pricing"
    assert got[2]["text"] == "FAQ & more"
    assert got[3]["text"] == "Welcome home"


def test_first_match_per_page(spark, site):
    got = collect(pages.first_match_per_page(spark, site), "page_id")
    assert [(r["page_id"], r["text"], r["matches"]) for r in got] == [
        (1, "Welcome home", 1), (2, "One", 2), (5, "One", 2)]


def test_pricing_cards_and_missing(spark, site):
    cards = collect(pages.pricing_cards(spark, site), "page_id", "pos")
    assert cards == [{"page_id": 1, "pos": 0, "plan": "solo", "monthly": Decimal("24.00"),
                      "yearly": Decimal("20.50"), "monthly_link": "#signup", "yearly_link": ""}]
    missing = collect(pages.cards_missing_required(spark, site), "page_id", "pos")
    assert [(r["pos"], r["plan"], r["missing"]) for r in missing] == [
        (1, "team", "cta"), (2, None, "both")]


def test_faq_items(spark, site):
    got = collect(pages.faq_items(spark, site), "page_id", "pos")
    assert [(r["pos"], r["trigger_id"], r["panel_ref"], r["question"]) for r in got] == [
        (0, "t1", "p1", "Q one?"), (2, "t2", "missing", "Q two?")]


def test_gallery_and_stats(spark, site):
    gallery = collect(pages.gallery_items(spark, site), "page_id", "pos")
    assert [(r["image_id"], r["src"], r["alt"], r["caption"]) for r in gallery] == [
        ("g1", "/g1.svg", "one", "Cap & one"), (None, "/g2.svg", None, "")]
    stats = collect(pages.stat_targets(spark, site), "page_id", "pos")
    assert [(r["element_id"], r["target_text"], r["target"]) for r in stats] == [
        ("s1", " 88", 88.0), (None, "1e3", 1000.0), (None, "3,100", None), (None, None, 0.0)]


def test_page_metadata(spark, site):
    got = {r["page_id"]: r for r in collect(pages.page_metadata(spark, site), "page_id")}
    assert set(got) == {1, 2, 5}
    assert got[1]["lang"] == "en"
    assert got[1]["title"] == "Acme & Co"
    assert got[1]["meta"] == {"description": "first", "og:type": ""}
    assert got[2]["title"] is None and got[2]["meta"] == {}


def test_form_rules(spark, site):
    got = collect(pages.form_rules_from_pages(spark, site), "page_id", "pos")
    assert [(r["pos"], r["field"], r["kind"], r["required"]) for r in got] == [
        (0, "name", "text", True), (1, "email", "email", False),
        (2, "message", "textarea", True)]


def test_structured_data(spark, site):
    offers = collect(pages.structured_offers(spark, site), "page_id", "block", "offer_pos")
    assert [(r["block"], r["is_valid"], r["type"], r["offer_pos"], r["price"], r["currency"],
             r["valid_until"]) for r in offers] == [
        (0, True, "Product", 0, "19.5", "EUR", dt.date(2026, 3, 31)),
        (1, False, None, None, None, None, None),
        (2, True, "Organization", None, None, None, None)]
    orgs = collect(pages.organization_profiles(spark, site), "page_id")
    assert orgs == [{"page_id": 1, "block": 2, "name": "Acme", "url": "https://acme.test",
                     "same_as": ["https://s.test/a", "https://s.test/b"],
                     "contact_type": "support", "contact_email": "help@acme.test"}]
    expired = collect(pages.expired_offers(spark, site), "page_id")
    assert [(r["block"], r["valid_until"], r["fetched_date"]) for r in expired] == [
        (0, dt.date(2026, 3, 31), dt.date(2026, 4, 1))]


def test_links_and_mobile_menu(spark, site):
    links = collect(pages.extract_links(spark, site), "page_id", "pos")
    assert [(r["page_id"], r["href"], r["text"]) for r in links if r["page_id"] == 1] == [
        (1, "#pricing", "Pricing"), (1, None, "No href"), (1, "#faq", "FAQ & more")]
    menus = collect(pages.mobile_menu_html(spark, site), "page_id")
    assert len(menus) == 1 and menus[0]["links"] == 3
    assert menus[0]["menu"] == (
        '<ul class="mobile-nav-list"><li><a href="#pricing">Pricing</a></li>'
        '<li><a href="null">No href</a></li><li><a href="#faq">FAQ & more</a></li></ul>'
        '<a class="btn btn-primary" href="#pricing">Get Started</a>')


def test_references(spark, site):
    refs = collect(pages.resolve_references(spark, site), "page_id", "ref_pos")
    landing = [(r["kind"], r["target_id"], r["resolved"], r["target_tag"])
               for r in refs if r["page_id"] == 1]
    assert landing == [
        ("href", "pricing", True, "section"), ("href", "faq", True, "section"),
        ("aria-controls", "p1", True, "div"), ("aria-controls", "missing", False, None),
        ("href", "pricing", True, "section")]
    dangling = collect(pages.dangling_references(spark, site), "page_id")
    assert [(r["page_id"], r["target_id"], r["references"]) for r in dangling] == [
        (1, "missing", 1)]
    dups = collect(pages.duplicate_ids(spark, site), "page_id")
    assert [(r["page_id"], r["id_value"], r["elements"], r["first_tag"]) for r in dups] == [
        (1, "dup", 2, "div")]


def test_closest_ancestor(spark, site):
    got = collect(pages.closest_ancestor(spark, site), "page_id", "span_pos")
    landing = [(r["span_pos"], r["anchor_pos"], r["anchor_href"]) for r in got
               if r["page_id"] == 1]
    # spans 0-5: two card amounts and four stats, outside links; then "top" in the
    # fifth link, "deep" nested in <em> inside the sixth, and "free" outside any link
    assert landing == [(i, None, None) for i in range(6)] + [
        (6, 4, "#"), (7, 5, "#pricing"), (8, None, None)]


def test_form_rules_feed_validation(spark, site, tmp_path):
    from sitegauge.sources.tables import CONTACT_SUBMISSIONS
    root = str(tmp_path)
    spark.read.parquet(table_path(site, "site_pages")).write.parquet(table_path(root, "site_pages"))
    subs = [(10, None, 1, T0, T0, "", "not-an-email", ""),
            (11, None, 2, T0, T0, "", "not-an-email", None)]
    spark.createDataFrame(subs, CONTACT_SUBMISSIONS).write.parquet(
        table_path(root, "contact_submissions"))
    got = collect(contact.validate_by_page_form(spark, root), "submission_id", "field")
    # page 1 declares name and message required and an email-typed email field;
    # page 2 has no contact form, so the default rules apply
    assert [(r["submission_id"], r["field"], r["code"]) for r in got] == [
        (10, "email", "type"), (10, "message", "required"), (10, "name", "required"),
        (11, "email", "type"), (11, "message", "required"), (11, "name", "required")]


def test_extract_records_generic(spark, site):
    df = pages.extract_records(
        spark.read.parquet(table_path(site, "site_pages")), ".pricing-card",
        parts={"amount": ".amount"}, fields={"plan": (None, "data-plan"),
                                            "monthly": ("amount", "data-monthly")},
        required=("amount",))
    got = collect(df, "page_id", "pos")
    assert [(r["pos"], r["plan"], r["monthly"]) for r in got] == [
        (0, "solo", " 24 "), (1, "team", "n/a")]


@pytest.fixture(scope="module")
def site_with_log(spark, site, tmp_path_factory):
    from sitegauge.sources.tables import INTERACTIONS
    root = str(tmp_path_factory.mktemp("site_log"))
    spark.read.parquet(table_path(site, "site_pages")).write.parquet(
        table_path(root, "site_pages"))

    def ev(eid, visitor, page, minutes, kind, target=None, ratio=None):
        ts = T0 + dt.timedelta(minutes=minutes)
        return (eid, visitor, "s", page, ts, ts, kind, target, None, ratio, None)

    rows = [
        ev(1, 7, 1, 1, "nav_click", "#pricing"), ev(2, 7, 1, 2, "menu_link", "#nowhere"),
        ev(3, 7, 2, 3, "nav_click", "#dup"), ev(4, 7, 3, 4, "nav_click", "#pricing"),
        ev(5, 7, None, 5, "nav_click", "#pricing"), ev(6, 7, 1, 6, "nav_click", "#"),
        ev(7, 7, 99, 7, "nav_click", "#pricing"), ev(8, 7, 1, 8, "nav_click", "/docs"),
        ev(1, 7, 1, 1, "nav_click", "#pricing"),   # a replayed copy
        ev(10, 8, 1, 9, "counter_view", "s1", 0.7), ev(11, 8, 1, 8, "counter_view", "s1", 0.9),
        ev(12, 8, 2, 9, "counter_view", "s1", 0.8), ev(13, 9, 1, 9, "counter_view", "s1", 0.5),
        ev(20, 8, 1, 20, "faq_click", "t1"), ev(21, 8, 1, 21, "faq_click", "t1"),
        ev(22, 8, 1, 22, "faq_click", "t1"), ev(23, 9, 1, 23, "faq_click", "t2"),
        ev(24, 9, 2, 24, "faq_click", "gone"),
    ]
    spark.createDataFrame(rows, INTERACTIONS).write.parquet(table_path(root, "interactions"))
    return root


def test_click_target_resolution(spark, site_with_log):
    got = {r.event_id: r.resolved for r in
           pages.click_target_resolution(spark, site_with_log).collect()}
    # page 3 is blank, page 99 was never captured, a NULL page cannot resolve;
    # '#' and '/docs' are not in-page targets
    assert got == {1: True, 2: False, 3: True, 4: None, 5: None, 7: None}


def test_counter_end_values(spark, site_with_log):
    got = [(r.visitor_id, r.target, r.first_event_id, r.page_id, r.end_value) for r in
           pages.counter_end_values(spark, site_with_log).collect()]
    # visitor 8's earliest qualifying view is event 11 on page 1, whose s1 ends on 88;
    # visitor 9's view is below the 0.6 threshold
    assert got == [(8, "s1", 11, 1, 88.0)]


def test_faq_question_opens(spark, site_with_log):
    got = sorted((r.page_id, r.target, r.question, r.opens, r.visitors) for r in
                 pages.faq_question_opens(spark, site_with_log).collect())
    # visitor 8 opens t1, closes it, opens it again; page 2 has no FAQ items
    assert got == [(1, "t1", "Q one?", 2, 1), (1, "t2", "Q two?", 1, 1),
                   (2, "gone", None, 1, 1)]


def test_text_after_a_json_value_makes_it_invalid(spark):
    texts = ['{"a":1}', ' {"a":[1]}\n', '{"a":1} x', '{"a":1}}', '{"a":1},{"b":2}', '1],[2', '', None, '[]']
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    valid = rows.select("k", pages._whole_json(rows.t).isNotNull().alias("v")).orderBy("k").collect()
    assert [r.v for r in valid] == [True, True, False, False, False, False, False, False, True]


def test_prices_keep_their_letters_and_blank_targets_count_as_zero(spark, tmp_path):
    offers = (r'{"@type":"Product","name":"a \"price\": 5","offers":[{"price":0.0001},{"price": 19.50},{"price":1e3},'
              r'{"price":"7.0"},{"price":null},{"x\"price":2}]}')
    html = (f'<script type="application/ld+json">{offers}</script><p class="stat-value" data-target=" "></p>'
            '<p class="stat-value" data-target="\t-1.5e1\n"></p><p class="stat-value" data-target="1 2"></p>')
    row = (1, "https://site.example/", dt.datetime(2026, 4, 1), 200, html)
    spark.createDataFrame([row], SITE_PAGES).write.parquet(str(tmp_path / "site_pages.parquet"))
    found = pages.structured_offers(spark, str(tmp_path)).orderBy("offer_pos").collect()
    assert [r.price for r in found] == ["0.0001", "19.50", "1e3", "7.0", None, None]
    assert {(r.is_valid, r.name, r.json) for r in found} == {(True, 'a "price": 5', offers)}
    assert [r.target for r in pages.stat_targets(spark, str(tmp_path)).orderBy("pos").collect()] == [0.0, -15.0, None]
