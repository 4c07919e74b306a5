"""Form validation, acceptance and payload serialization as column expressions.

The rules follow the HTML standard's constraint validation for the
contact form: values are sanitized first (single-line inputs lose CR and
LF, e-mail inputs also lose surrounding ASCII white space), ``required``
fails only on an empty value, and the e-mail type check applies to
non-empty values.  Trimming happens after validation, when the accepted
record is serialized, so a name of spaces is accepted and sent as ``""``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitegauge.functions.text import (ASCII_WS_CLASS, EMAIL_PATTERN, js_trim, json_object,
                                      normalize_newlines, strip_newlines, strip_pattern)


@dataclass(frozen=True)
class FieldRule:
    """One form control: the field it fills, its kind and whether it is required."""

    field: str
    kind: str
    required: bool = True


# The contact form's controls: name (text), email (email), message (textarea),
# all required.
CONTACT_FORM: tuple[FieldRule, ...] = (
    FieldRule("name", "text"),
    FieldRule("email", "email"),
    FieldRule("message", "textarea"),
)


def sanitized(value: Column, kind: str) -> Column:
    """The value the browser validates for a control of ``kind``."""
    if kind == "textarea":
        return value
    out = strip_newlines(value)
    if kind == "email":
        out = strip_pattern(out, ASCII_WS_CLASS)
    return out


def field_error(value: Column, kind: str, required: Column | bool = True,
                check_type: Column | bool | None = None,
                present: Column | bool = True) -> Column:
    """Error code of one field (``required`` before ``type``), NULL when valid."""
    if check_type is None:
        check_type = kind == "email"
    required = F.lit(required) if isinstance(required, bool) else required
    check_type = F.lit(check_type) if isinstance(check_type, bool) else check_type
    present = F.lit(present) if isinstance(present, bool) else present
    v = sanitized(value, kind)
    empty = v.isNull() | (v == "")
    bad_type = ~empty & ~F.coalesce(v.rlike(EMAIL_PATTERN), F.lit(False))
    code = (F.when(present & required & empty, F.lit("required"))
            .when(present & check_type & bad_type, F.lit("type")))
    return code


def error_structs(rules: tuple[FieldRule, ...], codes: dict[str, Column] | None = None) -> Column:
    """Array of ``struct(field, code)`` for the failing fields, in rule order."""
    codes = codes or {r.field: field_error(F.col(r.field), r.kind, r.required) for r in rules}
    items = [F.when(codes[r.field].isNotNull(),
                    F.struct(F.lit(r.field).alias("field"), codes[r.field].alias("code")))
             for r in rules]
    return F.array_compact(F.array(*items))


def field_errors(df: DataFrame, id_col: str, rules: tuple[FieldRule, ...] = CONTACT_FORM,
                 codes: dict[str, Column] | None = None) -> DataFrame:
    """One row per failing field: ``id, field, code`` (no shuffle)."""
    errs = df.select(id_col, F.explode(error_structs(rules, codes)).alias("e"))
    return errs.select(id_col, "e.field", "e.code")


def with_errors(df: DataFrame, rules: tuple[FieldRule, ...] = CONTACT_FORM) -> DataFrame:
    """Adds ``accepted`` and ``errors`` (sorted ``field:code`` strings)."""
    errs = error_structs(rules)
    labels = F.array_sort(F.transform(errs, lambda e: F.concat(e["field"], F.lit(":"), e["code"])))
    return df.withColumn("errors", labels).withColumn("accepted", F.size("errors") == 0)


def posted_values(rules: tuple[FieldRule, ...] = CONTACT_FORM) -> list[tuple[str, Column]]:
    """Field names with the values the form posts: sanitized, line breaks normalized, trimmed."""
    fields = []
    for r in rules:
        v = sanitized(F.col(r.field), r.kind)
        if r.kind == "textarea":
            v = normalize_newlines(v)
        fields.append((r.field, js_trim(F.coalesce(v, F.lit("")))))
    return fields


def payload(rules: tuple[FieldRule, ...] = CONTACT_FORM) -> Column:
    """JSON body the form posts."""
    return json_object(posted_values(rules))
