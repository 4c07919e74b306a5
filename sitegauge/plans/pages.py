"""Jobs over the captured page corpus (``site_pages``).

Each job scans the markup once with :func:`~sitegauge.sources.page_scan.scan_pages`
and does everything else in Spark: exploding the per-page arrays, typing
values, parsing JSON-LD with the VARIANT functions, resolving references
with a grouped window on ``(page_id, id)``, and aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.functions.text import (ASCII_WS_CLASS, decimal_number, js_trim, plain_decimal,
                                      strip_pattern)
from sitegauge.functions.time import utc_date
from sitegauge.plans.events import COUNTER_THRESHOLD, faq_panel_frame, first_exposure
from sitegauge.sources.page_scan import Elements, Metadata, Records, References, scan_pages
from sitegauge.sources.tables import read_table

# a price member whose value is a number; the quote before the name is not an escaped one
NUMERIC_PRICE = r'((?<!\\)"price"\s*:\s*)(-?[0-9][0-9.eE+-]*)'
LD_JSON = "application/ld+json"


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_pages")


def _attr(name: str, col: str = "attrs") -> Column:
    return F.element_at(F.col(col), F.lit(name))


# -- element scans ----------------------------------------------------------------------

def select_elements_frame(pages: DataFrame, selector: str) -> DataFrame:
    scan = scan_pages(pages, {"m": Elements(selector, attributes=["href"], text=True)})
    rows = scan.select("page_id", F.inline("m"))
    return rows.select("page_id", "pos", "tag", "text", _attr("href").alias("href"))


def select_elements(spark: SparkSession, root: str, selector: str = "nav a, h1") -> DataFrame:
    """Every element matching a selector list, per page in document order."""
    return select_elements_frame(_pages(spark, root), selector)


def first_match_per_page(spark: SparkSession, root: str, selector: str = "h1") -> DataFrame:
    """The first element matching ``selector`` on each page, its text and the match count."""
    scan = scan_pages(_pages(spark, root), {"m": Elements(selector, attributes=[], text=True)})
    return (scan.filter(F.size("m") > 0)
            .select("page_id", F.col("m")[0]["text"].alias("text"),
                    F.size("m").alias("matches")))


PRICING_CARD = Records(
    container=".pricing-card",
    parts={"amount": ".amount", "cta": ".plan-cta"},
    fields={
        "plan": (None, "data-plan"),
        "monthly": ("amount", "data-monthly"),
        "yearly": ("amount", "data-yearly"),
        "monthly_link": ("cta", "data-monthly-link"),
        "yearly_link": ("cta", "data-yearly-link"),
    },
)


def _values(name: str) -> Column:
    return F.element_at(F.col("values"), F.lit(name))


def pricing_cards_frame(scan: DataFrame, column: str = "cards",
                        keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    rows = scan.select(*keep, F.inline(column)).filter(F.size("missing") == 0)
    return rows.select(
        *keep, "pos", _values("plan").alias("plan"),
        plain_decimal(js_trim(_values("monthly"))).alias("monthly"),
        plain_decimal(js_trim(_values("yearly"))).alias("yearly"),
        _values("monthly_link").alias("monthly_link"),
        _values("yearly_link").alias("yearly_link"))


def pricing_cards(spark: SparkSession, root: str) -> DataFrame:
    """Pricing-card markup as typed plans: monthly and yearly amounts and links."""
    return pricing_cards_frame(scan_pages(_pages(spark, root), {"cards": PRICING_CARD}))


def cards_missing_required(spark: SparkSession, root: str) -> DataFrame:
    """Pricing cards lacking the amount element, the call-to-action link, or both."""
    scan = scan_pages(_pages(spark, root), {"cards": PRICING_CARD})
    rows = scan.select("page_id", F.inline("cards")).filter(F.size("missing") > 0)
    missing = F.when(F.size("missing") == 2, F.lit("both")).otherwise(F.col("missing")[0])
    return rows.select("page_id", "pos", _values("plan").alias("plan"), missing.alias("missing"))


FAQ_ITEM = Records(
    container=".accordion-item",
    parts={"trigger": ".accordion-trigger"},
    fields={"trigger_id": ("trigger", "id"), "panel_ref": ("trigger", "aria-controls"),
            "question": ("trigger", "text")},
)


def faq_items_frame(scan: DataFrame, column: str = "faq",
                    keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    rows = scan.select(*keep, F.inline(column)).filter(F.size("missing") == 0)
    return rows.select(*keep, "pos", _values("trigger_id").alias("trigger_id"),
                       _values("panel_ref").alias("panel_ref"),
                       _values("question").alias("question"))


def faq_items(spark: SparkSession, root: str) -> DataFrame:
    """FAQ accordion items: trigger id, the panel it controls, the question."""
    return faq_items_frame(scan_pages(_pages(spark, root), {"faq": FAQ_ITEM}))


GALLERY_ITEM = Elements("[data-lightbox]", attributes=["id", "src", "alt", "data-lightbox"])


def gallery_items_frame(scan: DataFrame, column: str = "gallery",
                        keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    rows = scan.select(*keep, F.inline(column))
    return rows.select(*keep, "pos", _attr("id").alias("image_id"),
                       _attr("src").alias("src"), _attr("alt").alias("alt"),
                       F.coalesce(_attr("data-lightbox"), F.lit("")).alias("caption"))


def gallery_items(spark: SparkSession, root: str) -> DataFrame:
    """Gallery images that open in a lightbox: source, alternative text, caption."""
    return gallery_items_frame(scan_pages(_pages(spark, root), {"gallery": GALLERY_ITEM}))


def stat_targets(spark: SparkSession, root: str) -> DataFrame:
    """Animated counter targets: the numbers the statistic counters end on."""
    return stat_target_frame(_pages(spark, root))


def page_metadata_frame(scan: DataFrame, column: str = "meta",
                        keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    md = scan.select(*keep, F.col(column)[0].alias("md"))
    entries = F.col("md.meta")
    keys = F.transform(entries, lambda e: e["key"])
    # first occurrence of each key wins
    first = F.filter(entries, lambda e, i: F.array_position(keys, e["key"]) == i + 1)
    return md.select(*keep, F.col("md.lang").alias("lang"), F.col("md.title").alias("title"),
                     F.map_from_entries(first).alias("meta"))


def page_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Language, title and meta tags (name or property; first duplicate wins) per page."""
    return page_metadata_frame(scan_pages(_pages(spark, root), {"meta": Metadata()}))


FORM_CONTROLS = Elements("input[name], textarea[name], select[name]",
                         attributes=["name", "type", "required"], within="form#contact-form")


def form_rules_frame(scan: DataFrame, column: str = "controls") -> DataFrame:
    """Form controls as rules: ``page_id, pos, field, kind, required``."""
    rows = scan.select("page_id", F.inline(column))
    kind = (F.when(F.col("tag") == "input", F.coalesce(F.lower(_attr("type")), F.lit("text")))
            .otherwise(F.col("tag")))
    return rows.select("page_id", "pos", _attr("name").alias("field"), kind.alias("kind"),
                       F.map_contains_key("attrs", "required").alias("required"))


def form_rules_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Contact-form field rules declared in each page's markup."""
    return form_rules_frame(scan_pages(_pages(spark, root), {"controls": FORM_CONTROLS}))


def extract_records(pages: DataFrame, container: str, parts: dict[str, str],
                    fields: dict[str, tuple[str | None, str]],
                    required: tuple[str, ...] = ()) -> DataFrame:
    """Repeated markup as rows: ``page_id, pos`` and one string column per field.

    ``container`` selects the records; ``parts`` names descendant selectors
    whose first match supplies values; ``fields`` maps a column to ``(part
    or None for the container, "text" or an attribute name)``.  Records
    lacking one of the ``required`` parts are skipped; ``pos`` still counts
    them.  Callers type the strings (``try_cast``, ``plain_decimal``...).
    """
    scan = scan_pages(pages, {"r": Records(container, parts, fields)})
    rows = scan.select("page_id", F.inline("r"))
    if required:
        rows = rows.filter(F.size(F.array_intersect(
            F.col("missing"), F.array(*[F.lit(p) for p in required]))) == 0)
    return rows.select("page_id", "pos", *[_values(name).alias(name) for name in fields])


# -- navigation ---------------------------------------------------------------------------

def extract_links_frame(pages: DataFrame, scope: str = "nav") -> DataFrame:
    """Links inside each page's first ``scope`` match: ``page_id, pos, href, text``."""
    scan = scan_pages(pages, {"links": Elements("a", attributes=["href"], text=True,
                                                 within=scope)})
    rows = scan.select("page_id", F.inline("links"))
    return rows.select("page_id", "pos", _attr("href").alias("href"), "text")


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Links inside each page's first nav element, in document order, unresolved."""
    return extract_links_frame(_pages(spark, root), "nav")


def link_lists(links: Column, template: str, sep: str = "") -> Column:
    """Each link of an ``array<struct<attrs, text>>`` formatted and joined in order.

    ``template`` is a ``format_string`` pattern receiving the href (the text
    ``null`` when absent) and the link text; nothing is escaped.
    """
    def item(a: Column) -> Column:
        return F.format_string(template, F.coalesce(a["attrs"]["href"], F.lit("null")), a["text"])

    return F.array_join(F.transform(links, item), sep)


# Markup of the mobile menu the site's script builds from the primary navigation.
MOBILE_MENU_OPEN = '<ul class="mobile-nav-list">'
MOBILE_MENU_CLOSE = '</ul><a class="btn btn-primary" href="#pricing">Get Started</a>'
MOBILE_MENU_SCOPE = ".primary-nav ul"
MOBILE_MENU_ITEM = '<li><a href="%s">%s</a></li>'


def mobile_menu_html(spark: SparkSession, root: str) -> DataFrame:
    """Each page's mobile menu markup, built from its primary navigation links."""
    scan = scan_pages(_pages(spark, root), {
        "scope": Elements(MOBILE_MENU_SCOPE, attributes=[]),
        "links": Elements("a", attributes=["href"], text=True, within=MOBILE_MENU_SCOPE),
    })
    items = link_lists(F.col("links"), MOBILE_MENU_ITEM)
    return (scan.filter(F.size("scope") > 0)
            .select("page_id",
                    F.concat(F.lit(MOBILE_MENU_OPEN), items, F.lit(MOBILE_MENU_CLOSE)).alias("menu"),
                    F.size("links").alias("links")))


# -- in-page references ----------------------------------------------------------------------

def reference_rows(pages: DataFrame, keep=("page_id",)) -> DataFrame:
    scan = scan_pages(pages, {"refs": References()}, keep=keep)
    return scan.select(*keep, F.inline("refs"))


def resolved_references(rows: DataFrame) -> DataFrame:
    """References with their target: the first element carrying the id on the page.

    References and id-carrying elements come from one scan; a window on
    ``(page_id, key)`` finds each id's first element, so the resolution is
    a single shuffle keyed by page and id rather than a self-join.
    """
    w = Window.partitionBy("page_id", "key")
    first_id = F.min(F.when(F.col("kind") == "id", F.struct("pos", "tag"))).over(w)
    out = rows.withColumn("_target", first_id).filter(F.col("kind") != "id")
    return out.select("*", F.col("_target").isNotNull().alias("resolved"),
                      F.col("_target.pos").alias("target_pos"),
                      F.col("_target.tag").alias("target_tag"))


def resolve_references(spark: SparkSession, root: str) -> DataFrame:
    """Fragment links and aria-controls matched to the element with that id on the page."""
    refs = resolved_references(reference_rows(_pages(spark, root)))
    return refs.select("page_id", F.col("pos").alias("ref_pos"), "kind",
                       F.col("key").alias("target_id"), "resolved", "target_pos", "target_tag")


def dangling_references(spark: SparkSession, root: str) -> DataFrame:
    """Per page and missing id: how many in-page references point to nothing."""
    refs = resolved_references(reference_rows(_pages(spark, root), keep=("page_id", "url")))
    return (refs.filter(~F.col("resolved"))
            .groupBy("page_id", F.col("key").alias("target_id"))
            .agg(F.first("url").alias("url"), F.count(F.lit(1)).alias("references"))
            .select("page_id", "target_id", "url", "references"))


def duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids carried by more than one element on a page (only the first can be targeted)."""
    rows = reference_rows(_pages(spark, root))
    ids = rows.filter((F.col("kind") == "id") & (F.col("key") != ""))
    return (ids.groupBy("page_id", F.col("key").alias("id_value"))
            .agg(F.count(F.lit(1)).alias("elements"), F.min(F.struct("pos", "tag")).alias("_f"))
            .filter(F.col("elements") >= 2)
            .select("page_id", "id_value", "elements", F.col("_f.tag").alias("first_tag")))


def closest_ancestor(spark: SparkSession, root: str) -> DataFrame:
    """Each span attributed to its nearest enclosing link (the DOM's ``closest('a')``)."""
    spans = Elements("span", attributes=[], closest="a", closest_attributes=["href"])
    rows = scan_pages(_pages(spark, root), {"spans": spans}).select("page_id", F.inline("spans"))
    return rows.select("page_id", F.col("pos").alias("span_pos"),
                       F.col("closest_pos").alias("anchor_pos"),
                       _attr("href", "closest_attrs").alias("anchor_href"))


def click_target_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Whether each in-page navigation click points at an element on the captured page."""
    clicks = (read_table(spark, root, "interactions")
              .filter(F.col("event_type").isin("nav_click", "menu_link")
                      & F.col("target").startswith("#") & (F.length("target") > 1))
              .select("event_id", "visitor_id", "page_id", "target")
              .dropDuplicates(["event_id"]))
    scan = scan_pages(_pages(spark, root), {"refs": References()})
    ids = scan.select(
        "page_id",
        F.array_distinct(F.transform(F.filter("refs", lambda r: r["kind"] == "id"),
                                     lambda r: r["key"])).alias("_ids"))
    df = clicks.join(ids, "page_id", "left")
    wanted = F.substring(F.col("target"), 2, 1 << 30)
    resolved = F.when(F.col("_ids").isNotNull(), F.array_contains("_ids", wanted))
    return df.select("event_id", "visitor_id", "page_id", "target", resolved.alias("resolved"))


# -- JSON-LD ------------------------------------------------------------------------------------

LD_BLOCKS = Elements("script", attributes=["type"], text=True)


def _get(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def _string(v: Column) -> Column:
    return F.when(_is_string(v), v.cast("string"))


def _is_ld_json(script: Column) -> Column:
    return F.lower(strip_pattern(script["attrs"]["type"], ASCII_WS_CLASS)) == LD_JSON


def _whole_json(text: Column) -> Column:
    """``text`` parsed as JSON; NULL unless all of it is one valid value.

    The parser ignores what follows a value, so the text is also parsed inside a
    list, which must then hold one value, and inside an object.  Prices given as
    numbers become strings of the same letters, as parsed numbers lose how they were written.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    priced = F.regexp_replace(text, NUMERIC_PRICE, '$1"$2"')
    return F.when(single & named.isNotNull(), F.try_parse_json(priced))


def ld_blocks_frame(scan: DataFrame, column: str = "scripts",
                    keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """JSON-LD blocks: ``keep..., block, json, v`` (``v`` NULL when not valid JSON)."""
    # JSON.parse keeps the last of repeated keys instead of rejecting the text
    scan.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    blocks = scan.select(*keep, F.posexplode(F.filter(column, _is_ld_json)).alias("block", "s"))
    return blocks.select(*keep, "block", F.col("s.text").alias("json"), _whole_json(F.col("s.text")).alias("v"))


def structured_offers_frame(blocks: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    v = F.col("v")
    offers = _get(v, "$.offers")
    kind = F.schema_of_variant(offers)
    as_list = (F.when(kind.startswith("ARRAY"), F.variant_get(v, "$.offers", "array<variant>"))
               .when(kind.startswith("OBJECT"), F.array(offers)))
    rows = blocks.select("page_id", "block", "json", "v", *extra,
                         F.posexplode_outer(as_list).alias("offer_pos", "o"))
    o = F.col("o")
    until = _string(_get(o, "$.priceValidUntil"))
    valid_until = F.when(until.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), until.try_cast("date"))
    return rows.select(
        "page_id", "block", v.isNotNull().alias("is_valid"),
        _string(_get(v, '$["@type"]')).alias("type"),
        _string(_get(v, "$.name")).alias("name"),
        "offer_pos", _string(_get(o, "$.price")).alias("price"),
        _string(_get(o, "$.priceCurrency")).alias("currency"),
        valid_until.alias("valid_until"), "json", *extra)


def structured_offers(spark: SparkSession, root: str) -> DataFrame:
    """One row per JSON-LD offer; a block without offers, or a malformed one, keeps one row."""
    scan = scan_pages(_pages(spark, root), {"scripts": LD_BLOCKS})
    return structured_offers_frame(ld_blocks_frame(scan))


def organization_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Organization profiles from JSON-LD: name, site URL, social links, support contact."""
    blocks = ld_blocks_frame(scan_pages(_pages(spark, root), {"scripts": LD_BLOCKS}))
    v = F.col("v")
    orgs = blocks.filter(_string(_get(v, '$["@type"]')) == "Organization")
    same_as = _get(v, "$.sameAs")
    items = F.variant_get(v, "$.sameAs", "array<variant>")
    same_as_list = F.when(F.schema_of_variant(same_as).startswith("ARRAY"),
                          F.transform(F.filter(items, _is_string), lambda x: x.cast("string")))
    contact = _get(v, "$.contactPoint")
    is_obj = F.schema_of_variant(contact).startswith("OBJECT")
    return orgs.select(
        "page_id", "block",
        _string(_get(v, "$.name")).alias("name"),
        _string(_get(v, "$.url")).alias("url"),
        same_as_list.alias("same_as"),
        F.when(is_obj, _string(_get(contact, "$.contactType"))).alias("contact_type"),
        F.when(is_obj, _string(_get(contact, "$.email"))).alias("contact_email"))


def expired_offers(spark: SparkSession, root: str) -> DataFrame:
    """Structured-data offers whose validity date had passed when the page was captured."""
    keep = ("page_id", "fetched_at")
    scan = scan_pages(_pages(spark, root), {"scripts": LD_BLOCKS}, keep=keep)
    offers = structured_offers_frame(ld_blocks_frame(scan, keep=keep), extra=("fetched_at",))
    fetched = utc_date("fetched_at")
    return (offers.filter(F.col("valid_until").isNotNull() & (F.col("valid_until") < fetched))
            .select("page_id", "block", "offer_pos", "price", "valid_until",
                    fetched.alias("fetched_date")))


def stat_target_frame(pages: DataFrame) -> DataFrame:
    """Counter elements with their parsed target: ``page_id, pos, element_id, target_text, target``."""
    scan = scan_pages(pages, {"stats": Elements(".stat-value", attributes=["id", "data-target"])})
    rows = scan.select("page_id", F.inline("stats"))
    raw = _attr("data-target")
    trimmed = F.coalesce(js_trim(raw), F.lit(""))
    target = F.when(trimmed == "", F.lit(0.0)).otherwise(decimal_number(trimmed))
    return rows.select("page_id", "pos", _attr("id").alias("element_id"),
                       raw.alias("target_text"), target.alias("target"))


def counter_end_values(spark: SparkSession, root: str) -> DataFrame:
    """The number each visitor's counter animated to when it first started.

    Joins each (visitor, counter) first start from the interaction log with
    the counter element of that id on the captured page the event came from;
    the first counter carrying the id wins.  Counters whose page capture or
    element is missing keep NULL values.
    """
    starts = first_exposure(read_table(spark, root, "interactions"), "counter_view",
                            COUNTER_THRESHOLD, ["page_id"])
    stats = (stat_target_frame(_pages(spark, root))
             .filter(F.col("element_id").isNotNull())
             .groupBy("page_id", "element_id")
             .agg(F.min(F.struct("pos", "target_text", "target")).alias("_s"))
             .select("page_id", F.col("element_id").alias("target"),
                     F.col("_s.target_text").alias("target_text"),
                     F.col("_s.target").alias("end_value")))
    return (starts.join(stats, ["page_id", "target"], "left")
            .select("visitor_id", "target", "first_ts", "first_event_id", "page_id",
                    "target_text", "end_value"))


def faq_question_opens(spark: SparkSession, root: str) -> DataFrame:
    """How often, and by how many visitors, each FAQ question was opened, per page.

    Openings (clicks after which the clicked panel is open) are matched to
    the FAQ item whose trigger id they name on the captured page the click
    came from; the first item with that trigger id wins.  Openings whose
    page or item is missing keep a NULL question.
    """
    opens = (faq_panel_frame(read_table(spark, root, "interactions"))
             .filter(F.col("open_item") == F.col("target")))
    items = (faq_items_frame(scan_pages(_pages(spark, root), {"faq": FAQ_ITEM}))
             .filter(F.col("trigger_id").isNotNull())
             .groupBy("page_id", F.col("trigger_id").alias("target"))
             .agg(F.min(F.struct("pos", "question")).getField("question").alias("question")))
    return (opens.join(items, ["page_id", "target"], "left")
            .groupBy("page_id", "target", "question")
            .agg(F.count(F.lit(1)).alias("opens"),
                 F.count_distinct("visitor_id").alias("visitors")))
