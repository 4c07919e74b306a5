"""Jobs over the interaction log: billing, menu, theme, FAQ, lightbox, reveals.

Every function here reads the raw log through the declared schema.  The log
repeats about one row in a hundred as an exact copy (collector replays), so
each job either de-duplicates on ``event_id`` inside its own partitioning or
uses aggregates that copies cannot change (min, max, distinct counts).

Sequential rules (the active cadence, the open menu or panel) run on
:class:`~sitegauge.operators.sequence.Sequence`, which keeps a very active
visitor spread over many tasks.  The ``*_SQL`` constants state the same
results in plain SQL over the raw tables and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitegauge.functions.time import ordering_key, utc_date
from sitegauge.operators.sequence import DEFAULT_BUCKET_SECONDS, Sequence
from sitegauge.operators.state import (changes_only, carry_forward, exclusive_selection,
                                       open_intervals, toggle_state)
from sitegauge.sources.tables import read_table

ORDER = ["ts", "event_id"]
VISITOR = ["visitor_id"]
REVEAL_THRESHOLD = 0.2      # visible fraction that reveals a page section
COUNTER_THRESHOLD = 0.6     # visible fraction that starts a statistic counter
LATE_AFTER_SECONDS = 3600   # arrival delay that makes an event late
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "interactions")


def _day(col: str) -> F.Column:
    return utc_date(col)


# -- billing cadence -----------------------------------------------------------

def billing_change_sequence(interactions: DataFrame,
                            bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Sequence:
    """Billing clicks that change the visitor's active cadence (starts monthly)."""
    clicks = (interactions.filter(F.col("event_type") == "billing_click")
              .select("event_id", "visitor_id", "ts", "value"))
    seq = Sequence.build(clicks, VISITOR, ORDER, bucket_seconds, dedupe=["event_id"])
    return changes_only(seq, "value", "monthly")


def billing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Billing clicks that select a cadence other than the active one."""
    s = billing_change_sequence(_events(spark, root))
    return s.df.select("event_id", "visitor_id", "ts", "value", "previous")


BILLING_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT event_id, visitor_id, ts, value FROM interactions
           WHERE event_type = 'billing_click'),
o AS (SELECT *, lag(value, 1, 'monthly') OVER (PARTITION BY visitor_id ORDER BY ts, event_id)
                AS previous FROM c)
SELECT event_id, visitor_id, ts, value, previous FROM o WHERE value IS DISTINCT FROM previous
"""


def current_cadence_frame(interactions: DataFrame,
                          bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    events = interactions.select("event_id", "visitor_id", "ts", "event_type", "value")
    seq = Sequence.build(events, VISITOR, ORDER, bucket_seconds, dedupe=["event_id"])
    chosen = F.when((F.col("event_type") == "billing_click") & (F.col("value") != ""),
                    F.col("value"))
    s = carry_forward(seq, "current", chosen, F.lit("monthly"))
    return s.df.select("event_id", "visitor_id", "ts", "event_type", "current")


def current_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Every interaction with the billing cadence in force at that moment."""
    return current_cadence_frame(_events(spark, root))


CURRENT_CADENCE_SQL = """
WITH e AS (SELECT DISTINCT event_id, visitor_id, ts, event_type, value FROM interactions)
SELECT event_id, visitor_id, ts, event_type,
       coalesce(last_value(CASE WHEN event_type = 'billing_click' AND value <> '' THEN value END
                           IGNORE NULLS)
                OVER (PARTITION BY visitor_id ORDER BY ts, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'monthly') AS current
FROM e
"""


def price_grid(plan_prices: DataFrame) -> DataFrame:
    """One row per (plan, cadence): the usable price and the non-empty link."""
    p = plan_prices.dropDuplicates(["plan_id", "cadence"])
    usable = F.when(F.col("price").rlike(PLAIN_DECIMAL), F.col("price").try_cast("decimal(12,2)"))
    return p.select("plan_id", "cadence",
                    usable.alias("grid_price"),
                    F.when(F.col("link") != "", F.col("link")).alias("grid_link"),
                    F.col("link").alias("raw_link"))


def plan_grid(plan_prices: DataFrame) -> DataFrame:
    """One row per plan: usable prices and non-empty links by cadence, and the monthly link."""
    def by_cadence(value: str) -> F.Column:
        known = F.col("cadence").isNotNull() & F.col(value).isNotNull()
        return F.map_from_entries(F.collect_list(F.when(known, F.struct("cadence", value))))

    return price_grid(plan_prices).groupBy("plan_id").agg(
        by_cadence("grid_price").alias("prices"), by_cadence("grid_link").alias("links"),
        F.max(F.when(F.col("cadence") == "monthly", F.col("raw_link"))).alias("start_link"))


def displayed_price_frame(interactions: DataFrame, plan_prices: DataFrame,
                          bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each plan's displayed price and link after every real cadence change.

    The shown price of a plan is the usable price of the latest click whose
    cadence has one, starting from the usable monthly price; the link
    likewise.  One scan carries when each listed cadence was last chosen; prices are
    looked up afterwards.  The price list is a short table, and so is the list
    of its cadences.
    """
    clicks = (interactions.filter(F.col("event_type") == "billing_click")
              .select("event_id", "visitor_id", "ts", "value"))
    listed = [row[0] for row in plan_prices.select("cadence").distinct().dropna().collect()]
    chosen = {f"_chosen_{k}": F.when(F.col("value") == cadence, F.struct(*ORDER))
              for k, cadence in enumerate(listed)}
    s = changes_only(Sequence.build(clicks, VISITOR, ORDER, bucket_seconds, dedupe=["event_id"]),
                     "value", "monthly", last_valid=chosen)
    times = F.array(*(F.when(F.col(column).isNotNull(), F.struct(F.col(column).alias("at"), F.lit(cadence).alias("cadence")))
                      for column, cadence in zip(chosen, listed)))
    newest_first = F.sort_array(F.array_compact(times), asc=False)["cadence"] if listed else F.array().cast("array<string>")
    history = s.df.select("event_id", "visitor_id", "ts", F.col("value").alias("cadence"),
                          F.array_append(newest_first, F.lit("monthly")).alias("recent"))
    return prices_after_changes(history, plan_prices)


def prices_after_changes(history: DataFrame, plan_prices: DataFrame) -> DataFrame:
    """Displayed prices after changes that carry ``recent``, all cadences chosen so far, newest first.

    No state per plan is needed, so ``history`` may be a stream.  ``stale`` tells that
    the plan has no usable price for the cadence just chosen.
    """
    def latest(values: str) -> F.Column:
        known = F.transform("recent", lambda cadence: F.try_element_at(F.col(values), cadence))
        return F.get(F.filter(known, lambda value: value.isNotNull()), F.lit(0))

    return history.crossJoin(F.broadcast(plan_grid(plan_prices))).select(
        "event_id", "visitor_id", "ts", "cadence", "plan_id", latest("prices").alias("price"),
        F.coalesce(latest("links"), "start_link").alias("link"),
        F.coalesce(F.col("cadence") == "yearly", F.lit(False)).alias("billed_yearly"),
        F.try_element_at("prices", "cadence").isNull().alias("stale"))


def displayed_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every plan's displayed price, link and billing after each cadence change."""
    df = displayed_price_frame(_events(spark, root), read_table(spark, root, "plan_prices"))
    return df.drop("stale")


DISPLAYED_PRICES_SQL = """
WITH c AS (SELECT DISTINCT event_id, visitor_id, ts, value FROM interactions
           WHERE event_type = 'billing_click'),
ch AS (SELECT * FROM (SELECT *, lag(value, 1, 'monthly')
                             OVER (PARTITION BY visitor_id ORDER BY ts, event_id) AS prev FROM c)
       WHERE value IS DISTINCT FROM prev),
pp AS (SELECT DISTINCT plan_id, cadence, price, link FROM plan_prices),
plans AS (SELECT DISTINCT plan_id FROM pp),
grid AS (SELECT plan_id, cadence,
                CASE WHEN regexp_full_match(price, '[0-9]+(\\.[0-9]+)?')
                     THEN CAST(price AS DECIMAL(12,2)) END AS vprice,
                NULLIF(link, '') AS vlink, link FROM pp),
init AS (SELECT p.plan_id, g.vprice AS iprice, g.link AS ilink
         FROM plans p LEFT JOIN grid g ON g.plan_id = p.plan_id AND g.cadence = 'monthly'),
x AS (SELECT ch.event_id, ch.visitor_id, ch.ts, ch.value AS cadence, p.plan_id, g.vprice, g.vlink
      FROM ch CROSS JOIN plans p
      LEFT JOIN grid g ON g.plan_id = p.plan_id AND g.cadence = ch.value)
SELECT x.event_id, x.visitor_id, x.ts, x.cadence, x.plan_id,
       coalesce(last_value(x.vprice IGNORE NULLS) OVER w, i.iprice) AS price,
       coalesce(last_value(x.vlink IGNORE NULLS) OVER w, i.ilink) AS link,
       coalesce(x.cadence = 'yearly', false) AS billed_yearly
FROM x JOIN init i ON i.plan_id = x.plan_id
WINDOW w AS (PARTITION BY x.visitor_id, x.plan_id ORDER BY x.ts, x.event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def stale_price_displays(spark: SparkSession, root: str) -> DataFrame:
    """Displayed prices carried over because the chosen cadence has no usable price."""
    df = displayed_price_frame(_events(spark, root), read_table(spark, root, "plan_prices"))
    return (df.filter(F.col("stale"))
            .select("event_id", "visitor_id", "ts", "cadence", "plan_id", "price"))


STALE_PRICE_DISPLAYS_SQL = (
    "SELECT event_id, visitor_id, ts, cadence, plan_id, price FROM ("
    + DISPLAYED_PRICES_SQL.replace("AS billed_yearly\n", "AS billed_yearly, x.vprice IS NULL AS stale\n")
    + ") WHERE stale")


def price_exposure_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often, and to how many visitors, each plan price was displayed."""
    df = displayed_prices(spark, root)
    return (df.groupBy("plan_id", "billed_yearly", "price")
            .agg(F.count(F.lit(1)).alias("shown"),
                 F.count_distinct("visitor_id").alias("visitors")))


PRICE_EXPOSURE_COUNTS_SQL = (
    "SELECT plan_id, billed_yearly, price, count(*) AS shown, "
    "count(DISTINCT visitor_id) AS visitors FROM (" + DISPLAYED_PRICES_SQL
    + ") GROUP BY plan_id, billed_yearly, price")


# -- mobile menu -----------------------------------------------------------------

MENU_TYPES = ["menu_toggle", "menu_link", "page_load"]


def menu_state_sequence(interactions: DataFrame,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                        with_next: bool = False) -> Sequence:
    """Menu state after each menu event; ``with_next`` adds the visitor's next event."""
    events = (interactions.filter(F.col("event_type").isin(MENU_TYPES))
              .select("event_id", "visitor_id", "ts", "event_type"))
    seq = Sequence.build(events, VISITOR, ORDER, bucket_seconds, dedupe=["event_id"])
    toggle = F.col("event_type") == "menu_toggle"
    reset = F.col("event_type").isin("menu_link", "page_load")
    nxt = ["event_type", "ts", "event_id"] if with_next else None
    return toggle_state(seq, "is_open", toggle, reset, initial=False, nxt=nxt)


def menu_state(spark: SparkSession, root: str) -> DataFrame:
    """Open or closed state of the mobile menu after each toggle or menu-link click."""
    s = menu_state_sequence(_events(spark, root))
    return (s.df.filter(F.col("event_type") != "page_load")
            .select("event_id", "visitor_id", "ts", "event_type", "is_open"))


MENU_STATE_SQL = """
WITH e AS (SELECT DISTINCT event_id, visitor_id, ts, event_type FROM interactions
           WHERE event_type IN ('menu_toggle', 'menu_link', 'page_load')),
s AS (SELECT *, sum(CASE WHEN event_type <> 'menu_toggle' THEN 1 ELSE 0 END)
                OVER (PARTITION BY visitor_id ORDER BY ts, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM e),
t AS (SELECT *, sum(CASE WHEN event_type = 'menu_toggle' THEN 1 ELSE 0 END)
                OVER (PARTITION BY visitor_id, seg ORDER BY ts, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM s)
SELECT event_id, visitor_id, ts, event_type, (event_type = 'menu_toggle' AND n % 2 = 1) AS is_open
FROM t WHERE event_type <> 'page_load'
"""


def menu_open_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Intervals during which each visitor's mobile menu was open."""
    s = menu_state_sequence(_events(spark, root), with_next=True)
    nxt = F.col("_next")
    return (s.df.filter(F.col("is_open"))
            .select("visitor_id", F.col("event_id").alias("start_event_id"),
                    F.col("ts").alias("start_ts"), nxt.getField("ts").alias("end_ts"),
                    nxt.getField("event_type").alias("end_type")))


MENU_OPEN_INTERVALS_SQL = """
WITH e AS (SELECT DISTINCT event_id, visitor_id, ts, event_type FROM interactions
           WHERE event_type IN ('menu_toggle', 'menu_link', 'page_load')),
s AS (SELECT *, sum(CASE WHEN event_type <> 'menu_toggle' THEN 1 ELSE 0 END)
                OVER (PARTITION BY visitor_id ORDER BY ts, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM e),
t AS (SELECT *, sum(CASE WHEN event_type = 'menu_toggle' THEN 1 ELSE 0 END)
                OVER (PARTITION BY visitor_id, seg ORDER BY ts, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n,
                lead(ts) OVER (PARTITION BY visitor_id ORDER BY ts, event_id) AS end_ts,
                lead(event_type) OVER (PARTITION BY visitor_id ORDER BY ts, event_id) AS end_type
      FROM s)
SELECT visitor_id, event_id AS start_event_id, ts AS start_ts, end_ts, end_type
FROM t WHERE event_type = 'menu_toggle' AND n % 2 = 1
"""


# -- colour theme ------------------------------------------------------------------

def theme_after_toggle(spark: SparkSession, root: str,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each visitor's theme after every toggle, starting from the system preference."""
    toggles = (_events(spark, root).filter(F.col("event_type") == "theme_toggle")
               .select("event_id", "visitor_id", "ts"))
    seq = Sequence.build(toggles, VISITOR, ORDER, bucket_seconds, dedupe=["event_id"])
    s = seq.scan(counts={"_n": F.lit(True)})
    visitors = read_table(spark, root, "visitors").select("visitor_id", "prefers_dark")
    df = s.df.join(visitors, "visitor_id", "left")
    starts_dark = F.coalesce(F.col("prefers_dark"), F.lit(False))
    dark = starts_dark != ((F.col("_n") % 2) == 1)
    return df.select("event_id", "visitor_id", "ts",
                     F.when(dark, F.lit("dark")).otherwise(F.lit("light")).alias("theme"))


THEME_AFTER_TOGGLE_SQL = """
WITH t AS (SELECT DISTINCT event_id, visitor_id, ts FROM interactions
           WHERE event_type = 'theme_toggle'),
n AS (SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY ts, event_id) AS k FROM t)
SELECT n.event_id, n.visitor_id, n.ts,
       CASE WHEN coalesce(v.prefers_dark, false) <> (n.k % 2 = 1) THEN 'dark' ELSE 'light' END
       AS theme
FROM n LEFT JOIN visitors v ON v.visitor_id = n.visitor_id
"""


# -- FAQ accordion ---------------------------------------------------------------------

def faq_panel_frame(interactions: DataFrame,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """FAQ clicks with the open panel after each: ``event_id, visitor_id, ts,
    target, open_item, page_id``."""
    pick = (F.col("event_type") == "faq_click") & F.col("target").isNotNull()
    events = (interactions.filter(pick | (F.col("event_type") == "page_load"))
              .select("event_id", "visitor_id", "ts", "event_type", "target", "page_id"))
    seq = Sequence.build(events, VISITOR, ORDER, bucket_seconds, dedupe=["event_id"])
    s = exclusive_selection(seq, "target", pick, F.col("event_type") == "page_load")
    return (s.df.filter(F.col("event_type") == "faq_click")
            .select("event_id", "visitor_id", "ts", "target", "open_item", "page_id"))


def faq_open_panel(spark: SparkSession, root: str) -> DataFrame:
    """Which FAQ panel is open after each click (at most one; a page load closes all)."""
    return faq_panel_frame(_events(spark, root)).drop("page_id")


FAQ_OPEN_PANEL_SQL = """
WITH e AS (SELECT DISTINCT event_id, visitor_id, ts, event_type, target FROM interactions
           WHERE (event_type = 'faq_click' AND target IS NOT NULL) OR event_type = 'page_load'),
l AS (SELECT *, lag(event_type) OVER w AS pt, lag(target) OVER w AS pg FROM e
      WINDOW w AS (PARTITION BY visitor_id ORDER BY ts, event_id)),
r AS (SELECT *, sum(CASE WHEN event_type = 'faq_click' AND pt = 'faq_click' AND pg = target
                         THEN 0 ELSE 1 END)
                OVER (PARTITION BY visitor_id ORDER BY ts, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM l),
k AS (SELECT *, row_number() OVER (PARTITION BY visitor_id, run ORDER BY ts, event_id) AS pos
      FROM r)
SELECT event_id, visitor_id, ts, target, CASE WHEN pos % 2 = 1 THEN target END AS open_item
FROM k WHERE event_type = 'faq_click'
"""


def faq_open_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per FAQ trigger: how often it was opened and by how many visitors."""
    df = faq_open_panel(spark, root).filter(F.col("open_item") == F.col("target"))
    return df.groupBy("target").agg(F.count(F.lit(1)).alias("opens"),
                                    F.count_distinct("visitor_id").alias("visitors"))


FAQ_OPEN_COUNTS_SQL = (
    "SELECT target, count(*) AS opens, count(DISTINCT visitor_id) AS visitors FROM ("
    + FAQ_OPEN_PANEL_SQL + ") WHERE open_item = target GROUP BY target")


# -- lightbox ------------------------------------------------------------------------------

def lightbox_frame(interactions: DataFrame,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    events = (interactions.filter(F.col("event_type").isin("lightbox_open", "lightbox_close"))
              .select("event_id", "visitor_id", "ts", "event_type", "target"))
    seq = Sequence.build(events, VISITOR, ORDER, bucket_seconds, dedupe=["event_id"])
    s = open_intervals(seq, "event_type", F.col("event_type") == "lightbox_open")
    nxt = F.col("_next")
    reason = (F.when(nxt.isNull(), F.lit("open"))
              .when(nxt.getField("event_type") == "lightbox_close", F.lit("closed"))
              .otherwise(F.lit("replaced")))
    return (s.df.filter(F.col("_opens"))
            .select("visitor_id", "event_id", F.col("target").alias("item"),
                    F.col("ts").alias("start_ts"), nxt.getField("ts").alias("end_ts"),
                    reason.alias("end_reason")))


def lightbox_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Lightbox openings paired with their end: closed, replaced or still open."""
    return lightbox_frame(_events(spark, root))


LIGHTBOX_INTERVALS_SQL = """
WITH e AS (SELECT DISTINCT event_id, visitor_id, ts, event_type, target FROM interactions
           WHERE event_type IN ('lightbox_open', 'lightbox_close')),
l AS (SELECT *, lead(ts) OVER w AS end_ts, lead(event_type) OVER w AS nt FROM e
      WINDOW w AS (PARTITION BY visitor_id ORDER BY ts, event_id))
SELECT visitor_id, event_id, target AS item, ts AS start_ts, end_ts,
       CASE WHEN nt IS NULL THEN 'open' WHEN nt = 'lightbox_close' THEN 'closed'
            ELSE 'replaced' END AS end_reason
FROM l WHERE event_type = 'lightbox_open'
"""


def lightbox_dwell_by_image(spark: SparkSession, root: str) -> DataFrame:
    """Per image: openings, closings and time spent in closed intervals."""
    df = lightbox_intervals(spark, root).filter(F.col("item").isNotNull())
    closed = F.col("end_reason") == "closed"
    seconds = (F.unix_micros(F.col("end_ts")) - F.unix_micros(F.col("start_ts"))) / F.lit(1e6)
    out = df.groupBy("item").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count(F.when(closed, F.lit(1))).alias("closed"),
        F.coalesce(F.sum(F.when(closed, seconds)), F.lit(0.0)).alias("total_seconds"))
    return out.withColumn(
        "mean_seconds",
        F.when(F.col("closed") > 0, F.col("total_seconds") / F.col("closed")))


LIGHTBOX_DWELL_BY_IMAGE_SQL = (
    "SELECT item, count(*) AS intervals, "
    "count(*) FILTER (WHERE end_reason = 'closed') AS closed, "
    "coalesce(sum(CASE WHEN end_reason = 'closed' THEN "
    "(epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 END), 0.0) AS total_seconds, "
    "sum(CASE WHEN end_reason = 'closed' THEN (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 END)"
    " / nullif(count(*) FILTER (WHERE end_reason = 'closed'), 0) AS mean_seconds "
    "FROM (" + LIGHTBOX_INTERVALS_SQL + ") WHERE item IS NOT NULL GROUP BY item")


# -- first exposures -----------------------------------------------------------------------------

def first_exposure(interactions: DataFrame, event_type: str, threshold: float,
                   extra: list[str] | None = None) -> DataFrame:
    """First event per (visitor, target) whose visible ratio reaches ``threshold``.

    A grouped minimum over an ordering key of ``(ts, event_id)``: hash
    aggregation with map-side partial aggregation, so a hot (visitor, target)
    pair never lands whole in one task, and copies of an event cannot change
    a minimum.
    """
    extra = extra or []
    qualifying = interactions.filter((F.col("event_type") == event_type)
                                     & F.col("target").isNotNull()
                                     & (F.col("ratio") >= threshold))
    key = ordering_key("ts", "event_id")
    out = qualifying.groupBy("visitor_id", "target").agg(
        F.min("ts").alias("first_ts"),
        F.min_by("event_id", key).alias("first_event_id"),
        *[F.min_by(c, key).alias(c) for c in extra])
    return out.select("visitor_id", "target", "first_ts", "first_event_id", *extra)


def first_reveals(spark: SparkSession, root: str) -> DataFrame:
    """First time each visitor revealed each page section."""
    return first_exposure(_events(spark, root), "reveal", REVEAL_THRESHOLD, ["page_id"])


FIRST_REVEALS_SQL = """
SELECT visitor_id, target, min(ts) AS first_ts,
       arg_min_null(event_id, (ts, event_id)) AS first_event_id,
       arg_min_null(page_id, (ts, event_id)) AS page_id
FROM interactions WHERE event_type = 'reveal' AND target IS NOT NULL AND ratio >= 0.2
GROUP BY visitor_id, target
"""


def counter_starts(spark: SparkSession, root: str) -> DataFrame:
    """When each visitor's statistic counters first became visible enough to animate."""
    return first_exposure(_events(spark, root), "counter_view", COUNTER_THRESHOLD)


COUNTER_STARTS_SQL = """
SELECT visitor_id, target, min(ts) AS first_ts,
       arg_min_null(event_id, (ts, event_id)) AS first_event_id
FROM interactions WHERE event_type = 'counter_view' AND target IS NOT NULL AND ratio >= 0.6
GROUP BY visitor_id, target
"""


def section_reach(spark: SparkSession, root: str) -> DataFrame:
    """Visitors per section and first-reveal day."""
    df = first_reveals(spark, root)
    return (df.groupBy("target", _day("first_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("visitors")))


SECTION_REACH_SQL = (
    "SELECT target, CAST(timezone('UTC', first_ts) AS DATE) AS day, count(*) AS visitors FROM ("
    + FIRST_REVEALS_SQL + ") GROUP BY 1, 2")


def approx_section_reach(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per revealed section (HyperLogLog++ sketches)."""
    df = _events(spark, root).filter((F.col("event_type") == "reveal")
                                     & F.col("target").isNotNull()
                                     & (F.col("ratio") >= REVEAL_THRESHOLD))
    return df.groupBy("target").agg(F.approx_count_distinct("visitor_id", rsd).alias("visitors"))


# -- activity counts ----------------------------------------------------------------------------------

def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct visitors per UTC day and event type, replays removed.

    Replays collapse in a hash aggregation keyed by the event (copies agree
    on every column), so the event count is a plain count and only the
    visitor count is distinct.
    """
    events = _events(spark, root).select("event_id", "visitor_id", "ts", "event_type")
    per_event = (events.groupBy(_day("ts").alias("day"), "event_type", "event_id")
                 .agg(F.min("visitor_id").alias("visitor_id")))
    return (per_event.groupBy("day", "event_type")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("visitor_id").alias("visitors")))


DAILY_ACTIVITY_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, event_type,
       count(DISTINCT event_id) AS events, count(DISTINCT visitor_id) AS visitors
FROM interactions GROUP BY 1, 2
"""


def approx_daily_visitors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors (HyperLogLog++) and exact distinct events per UTC day.

    Replays collapse in a hash aggregation keyed by the event first, so the
    exact event count is a plain count and one sketch is built per day.
    """
    events = _events(spark, root).select("event_id", "visitor_id", "ts")
    per_event = (events.groupBy(_day("ts").alias("day"), "event_id")
                 .agg(F.min("visitor_id").alias("visitor_id")))
    return (per_event.groupBy("day")
            .agg(F.approx_count_distinct("visitor_id", rsd).alias("visitors"),
                 F.count(F.lit(1)).alias("events")))


def session_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Per browsing session: visitor, time span, events, pages and page loads.

    Replays collapse in a hash aggregation keyed by (session, event) first,
    so events and loads are plain counts and only visitors and pages need
    distinct counts.
    """
    events = _events(spark, root).select("event_id", "visitor_id", "session_id", "page_id",
                                         "ts", "event_type")
    per_event = events.groupBy("session_id", "event_id").agg(
        F.min("visitor_id").alias("visitor_id"), F.min("page_id").alias("page_id"),
        F.min("ts").alias("ts"),
        F.max((F.col("event_type") == "page_load").cast("int")).alias("is_load"))
    return per_event.groupBy("session_id").agg(
        F.min("visitor_id").alias("visitor_id"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("page_id").alias("pages"),
        F.sum("is_load").cast("long").alias("loads"))


SESSION_SUMMARIES_SQL = """
SELECT session_id, min(visitor_id) AS visitor_id, count(DISTINCT visitor_id) AS visitors,
       min(ts) AS start_ts, max(ts) AS end_ts, count(DISTINCT event_id) AS events,
       count(DISTINCT page_id) AS pages,
       count(DISTINCT CASE WHEN event_type = 'page_load' THEN event_id END) AS loads
FROM interactions GROUP BY session_id
"""


def page_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per captured page: events, loads and distinct visitors, with the capture's url."""
    df = _events(spark, root).filter(F.col("page_id").isNotNull())
    load = F.when(F.col("event_type") == "page_load", F.col("event_id"))
    per_page = df.groupBy("page_id").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct(load).alias("loads"),
        F.count_distinct("visitor_id").alias("visitors"))
    pages = read_table(spark, root, "site_pages").select("page_id", "url")
    return (per_page.join(pages, "page_id", "left")
            .select("page_id", "url", "events", "loads", "visitors"))


PAGE_ENGAGEMENT_SQL = """
SELECT i.page_id, p.url, count(DISTINCT i.event_id) AS events,
       count(DISTINCT CASE WHEN i.event_type = 'page_load' THEN i.event_id END) AS loads,
       count(DISTINCT i.visitor_id) AS visitors
FROM interactions i LEFT JOIN site_pages p ON p.page_id = i.page_id
WHERE i.page_id IS NOT NULL GROUP BY i.page_id, p.url
"""


def late_and_skewed_events(spark: SparkSession, root: str,
                           delay_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Events that arrived over ``delay_seconds`` late or whose client clock ran ahead."""
    df = _events(spark, root).select("event_id", "visitor_id", "ts", "received_at")
    lag_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("ts"))
    kind = (F.when(lag_us > delay_seconds * 1_000_000, F.lit("late"))
            .when(lag_us < 0, F.lit("future")))
    flagged = df.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    return (flagged.dropDuplicates(["event_id"])
            .select("event_id", "visitor_id", "ts", "received_at",
                    (lag_us / F.lit(1e6)).alias("lag_seconds"), "kind"))


LATE_AND_SKEWED_EVENTS_SQL = """
SELECT DISTINCT event_id, visitor_id, ts, received_at,
       (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag_seconds,
       CASE WHEN epoch_us(received_at) - epoch_us(ts) > 3600000000 THEN 'late' ELSE 'future' END
       AS kind
FROM interactions
WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000 OR ts > received_at
"""


def orphan_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Interactions whose visitor or page capture does not exist.

    The unknown ids are found among the distinct ids first (a partial
    aggregation that collapses the hot visitor and page map-side), and the
    events are then semi-joined with that usually small set, which adaptive
    execution broadcasts when its measured size allows, so the event log
    itself is not shuffled by a skewed key for the lookup.
    """
    df = _events(spark, root).select("event_id", "visitor_id", "page_id")
    visitors = read_table(spark, root, "visitors").select("visitor_id")
    pages = read_table(spark, root, "site_pages").select("page_id")
    unknown_visitors = df.select("visitor_id").distinct().join(visitors, "visitor_id", "left_anti")
    unknown_pages = (df.filter(F.col("page_id").isNotNull()).select("page_id").distinct()
                     .join(pages, "page_id", "left_anti"))
    no_visitor = (df.join(unknown_visitors, "visitor_id", "left_semi")
                  .withColumn("kind", F.lit("visitor")))
    no_page = df.join(unknown_pages, "page_id", "left_semi").withColumn("kind", F.lit("page"))
    both = no_visitor.unionByName(no_page)
    return (both.dropDuplicates(["event_id", "kind"])
            .select("event_id", "kind", "visitor_id", "page_id"))


ORPHAN_INTERACTIONS_SQL = """
SELECT DISTINCT event_id, 'visitor' AS kind, visitor_id, page_id FROM interactions i
WHERE NOT EXISTS (SELECT 1 FROM visitors v WHERE v.visitor_id = i.visitor_id)
UNION
SELECT DISTINCT event_id, 'page' AS kind, visitor_id, page_id FROM interactions i
WHERE page_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM site_pages p WHERE p.page_id = i.page_id)
"""


FINISHED_LIGHTBOX_INTERVALS_SQL = (
    "SELECT * FROM (" + LIGHTBOX_INTERVALS_SQL + ") WHERE end_reason <> 'open'")
