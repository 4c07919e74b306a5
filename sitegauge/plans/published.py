"""Prices and in-page links that the captured pages published, over time and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.functions.text import ASCII_WS_CLASS, is_blank, plain_decimal, strip_pattern
from sitegauge.functions.time import ordering_key
from sitegauge.functions.urls import address, resolved
from sitegauge.plans.events import price_grid
from sitegauge.plans.ingest import capture_reason, latest_captures, url_key
from sitegauge.plans.pages import (LD_BLOCKS, PRICING_CARD, click_target_resolution, ld_blocks_frame,
                                   pricing_cards_frame, structured_offers_frame)
from sitegauge.sources.page_scan import Elements, scan_pages
from sitegauge.sources.storage import write_table
from sitegauge.sources.tables import read_table


def price_runs(captures: DataFrame, cards: DataFrame) -> DataFrame:
    """Unbroken runs of captures of an address that list a plan with the same amounts.

    ``captures`` has ``url_key, page_id, fetched_at``, ``cards`` one row per ``page_id, plan``.
    A run is named by its first capture and lasts until the capture after it.
    """
    address = Window.partitionBy("url_key").orderBy("fetched_at", "page_id")
    placed = captures.withColumn("_n", F.row_number().over(address)).withColumn("_next", F.lead("fetched_at").over(address))
    plan = Window.partitionBy("url_key", "plan").orderBy("_n")
    before = F.lag(F.struct("_n", "monthly", "yearly")).over(plan)
    listed = cards.join(placed, "page_id").withColumn("_before", before)
    goes_on = ((F.col("_before._n") == F.col("_n") - 1) & F.col("_before.monthly").eqNullSafe(F.col("monthly"))
               & F.col("_before.yearly").eqNullSafe(F.col("yearly")))
    run = F.sum(F.when(goes_on, 0).otherwise(1)).over(plan)
    return (listed.withColumn("_run", run).groupBy("url_key", "plan", "_run", "monthly", "yearly")
            .agg(F.min_by("page_id", "_n").alias("page_id"), F.min("fetched_at").alias("valid_from"),
                 F.max_by("_next", "_n").alias("valid_to"), F.count("*").alias("captures"))
            .select("url_key", "plan", "page_id", "monthly", "yearly", "valid_from", "valid_to", "captures"))


def price_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The plan prices each page address has listed, with the period each stood there, saved as a table."""
    pages = read_table(spark, root, "site_pages")
    usable = pages.filter(capture_reason(pages).isNull())
    cards = pricing_cards_frame(scan_pages(usable, {"cards": PRICING_CARD})).filter(F.col("plan").isNotNull())
    first = F.min_by(F.struct("monthly", "yearly"), "pos").alias("_card")
    cards = cards.groupBy("page_id", "plan").agg(first).select("page_id", "plan", "_card.*")
    captures = usable.select(url_key(F.col("url")).alias("url_key"), "page_id", "fetched_at")
    return write_table(price_runs(captures, cards), "price_history", root, path)


def published_price_audit(spark: SparkSession, root: str) -> DataFrame:
    """Prices that disagree on the current pages: cards with the price list, offers with the cards beside them.

    Pages are parsed once; the cards and offers found are saved before they are compared.
    """
    found = scan_pages(latest_captures(read_table(spark, root, "site_pages")), {"cards": PRICING_CARD, "scripts": LD_BLOCKS})
    found = write_table(found, "published_price_audit", root)
    cards = pricing_cards_frame(found)
    prices = read_table(spark, root, "plan_prices")
    listed = price_grid(prices).select("plan_id", "cadence", F.col("grid_price").alias("listed"))
    plans = prices.select(F.col("plan_code").alias("plan"), "plan_id").distinct()
    amounts = F.explode(F.create_map(F.lit("monthly"), "monthly", F.lit("yearly"), "yearly")).alias("cadence", "published")
    wrong_cards = (cards.select("page_id", "pos", "plan", amounts).join(plans, "plan").join(listed, ["plan_id", "cadence"], "left")
                   .filter(~F.col("published").eqNullSafe(F.col("listed")))
                   .select("page_id", F.lit("card").alias("source"), F.lit(None).cast("int").alias("block"), "pos",
                           "plan_id", "cadence", "published", "listed"))
    beside = cards.groupBy("page_id").agg(F.array_union(F.collect_set("monthly"), F.collect_set("yearly")).alias("_amounts"))
    offers = structured_offers_frame(ld_blocks_frame(found)).withColumn("published", plain_decimal(F.col("price")))
    wrong_offers = (offers.join(beside, "page_id").filter(F.col("published").isNotNull() & (F.size("_amounts") > 0)
                                                          & ~F.array_contains("_amounts", F.col("published")))
                    .select("page_id", F.lit("offer").alias("source"), "block", F.col("offer_pos").alias("pos"),
                            F.lit(None).cast("long").alias("plan_id"), F.lit(None).cast("string").alias("cadence"),
                            "published", F.lit(None).cast("decimal(12,2)").alias("listed")))
    return wrong_cards.unionByName(wrong_offers)


def broken_nav_links_by_page(spark: SparkSession, root: str) -> DataFrame:
    """How many in-page navigation clicks, by how many visitors, led to a fragment the page does not have."""
    missed = click_target_resolution(spark, root).filter(~F.col("resolved"))
    counts = (missed.groupBy("page_id", F.substring("target", 2, 1 << 30).alias("fragment"))
              .agg(F.count("*").alias("clicks"), F.count_distinct("visitor_id").alias("visitors")))
    urls = read_table(spark, root, "site_pages").select("page_id", "url")
    return counts.join(urls, "page_id").select("page_id", "fragment", "url", "clicks", "visitors")


def site_link_check(spark: SparkSession, root: str) -> DataFrame:
    """How every address that a page links to last answered; no status if it was never captured.

    The latest capture with markup of each address is read, error pages included.  Addresses
    are grouped and joined on narrow columns; only the chosen captures are parsed.
    """
    pages = read_table(spark, root, "site_pages")
    latest = ordering_key("fetched_at", "page_id")
    captured = pages.select("page_id", address(F.col("url")).alias("target"), "fetched_at", "http_status",
                            (~is_blank(F.col("html"))).alias("_readable"))
    last = captured.groupBy("target").agg(F.max_by("http_status", latest).alias("http_status"))
    sources = captured.filter("_readable").groupBy("target").agg(F.max_by("page_id", latest).alias("page_id"))
    chosen = pages.select("page_id", "url", "html").join(sources.select("page_id"), "page_id", "left_semi")
    links = scan_pages(chosen, {"links": Elements("a[href]", attributes=["href"])}, keep=("page_id", "url"))
    href = strip_pattern(F.element_at("attrs", "href"), ASCII_WS_CLASS)
    found = (links.select("page_id", "url", F.inline("links"))
             .select("page_id", "url", address(resolved(href, F.col("url"))).alias("target"))
             .filter(F.col("target").rlike("^https?:") & (F.col("target") != address(F.col("url")))))
    return (found.groupBy("page_id", "target").agg(F.count("*").alias("links")).join(last, "target", "left")
            .select("page_id", "target", "links", "http_status"))
