"""Per-visitor state machines applied event by event in streaming jobs.

The batch jobs compute the same rules with windows; a stream sees each
visitor's events a few at a time, so the rules are written as folds: a small
JSON-able state and ``apply(state, event) -> outputs``.  Events arrive as
dicts with ``event_id, visitor_id, ts_us, event_type, target, value``.
"""

from __future__ import annotations

from pyspark.sql import types as T


class Rule:
    """A fold over one visitor's events in ``(ts, event_id)`` order."""

    event_types: tuple[str, ...] = ()
    output_schema: T.StructType

    def accepts(self, event_type: str | None, target: str | None) -> bool:
        return event_type in self.event_types

    def initial(self) -> dict:
        raise NotImplementedError

    def apply(self, state: dict, event: dict) -> list[dict]:
        raise NotImplementedError


class BillingChanges(Rule):
    """Billing clicks that change the active cadence (which starts monthly)."""

    event_types = ("billing_click",)
    output_schema = T.StructType([
        T.StructField("event_id", T.LongType()), T.StructField("visitor_id", T.LongType()),
        T.StructField("ts", T.TimestampType()), T.StructField("value", T.StringType()),
        T.StructField("previous", T.StringType()),
    ])

    def initial(self) -> dict:
        return {"active": "monthly"}

    def apply(self, state: dict, e: dict) -> list[dict]:
        if e["value"] == state["active"]:
            return []
        out = {"event_id": e["event_id"], "visitor_id": e["visitor_id"], "ts": e["ts_us"],
               "value": e["value"], "previous": state["active"]}
        state["active"] = e["value"]
        return [out]


class CadenceHistory(Rule):
    """Real cadence changes, each with all cadences chosen so far, newest first."""

    event_types = ("billing_click",)
    output_schema = T.StructType([
        T.StructField("event_id", T.LongType()), T.StructField("visitor_id", T.LongType()),
        T.StructField("ts", T.TimestampType()), T.StructField("cadence", T.StringType()),
        T.StructField("recent", T.ArrayType(T.StringType())),
    ])

    def initial(self) -> dict:
        return {"recent": ["monthly"]}

    def apply(self, state: dict, e: dict) -> list[dict]:
        cadence = e["value"]
        if cadence == state["recent"][0]:
            return []
        state["recent"] = [cadence] + [c for c in state["recent"] if c != cadence]
        return [{"event_id": e["event_id"], "visitor_id": e["visitor_id"], "ts": e["ts_us"],
                 "cadence": cadence, "recent": state["recent"]}]


class MenuState(Rule):
    """Mobile menu: a toggle flips it; a menu link or a page load closes it."""

    event_types = ("menu_toggle", "menu_link", "page_load")
    output_schema = T.StructType([
        T.StructField("event_id", T.LongType()), T.StructField("visitor_id", T.LongType()),
        T.StructField("ts", T.TimestampType()), T.StructField("event_type", T.StringType()),
        T.StructField("is_open", T.BooleanType()),
    ])

    def initial(self) -> dict:
        return {"open": False}

    def apply(self, state: dict, e: dict) -> list[dict]:
        kind = e["event_type"]
        state["open"] = (not state["open"]) if kind == "menu_toggle" else False
        if kind == "page_load":
            return []
        return [{"event_id": e["event_id"], "visitor_id": e["visitor_id"], "ts": e["ts_us"],
                 "event_type": kind, "is_open": state["open"]}]


class FaqPanel(Rule):
    """At most one FAQ panel open; a page load closes everything."""

    event_types = ("faq_click", "page_load")
    output_schema = T.StructType([
        T.StructField("event_id", T.LongType()), T.StructField("visitor_id", T.LongType()),
        T.StructField("ts", T.TimestampType()), T.StructField("target", T.StringType()),
        T.StructField("open_item", T.StringType()),
    ])

    def accepts(self, event_type, target) -> bool:
        return event_type == "page_load" or (event_type == "faq_click" and target is not None)

    def initial(self) -> dict:
        return {"open": None}

    def apply(self, state: dict, e: dict) -> list[dict]:
        if e["event_type"] == "page_load":
            state["open"] = None
            return []
        state["open"] = None if state["open"] == e["target"] else e["target"]
        return [{"event_id": e["event_id"], "visitor_id": e["visitor_id"], "ts": e["ts_us"],
                 "target": e["target"], "open_item": state["open"]}]


class LightboxIntervals(Rule):
    """Finished lightbox intervals: an open ends at the next open or close."""

    event_types = ("lightbox_open", "lightbox_close")
    output_schema = T.StructType([
        T.StructField("visitor_id", T.LongType()), T.StructField("event_id", T.LongType()),
        T.StructField("item", T.StringType()), T.StructField("start_ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()), T.StructField("end_reason", T.StringType()),
    ])

    def initial(self) -> dict:
        return {"pending": None}

    def apply(self, state: dict, e: dict) -> list[dict]:
        out = []
        pending = state["pending"]
        if pending is not None:
            reason = "closed" if e["event_type"] == "lightbox_close" else "replaced"
            out.append({"visitor_id": e["visitor_id"], "event_id": pending[0],
                        "item": pending[1], "start_ts": pending[2], "end_ts": e["ts_us"],
                        "end_reason": reason})
        state["pending"] = ([e["event_id"], e["target"], e["ts_us"]]
                            if e["event_type"] == "lightbox_open" else None)
        return out
