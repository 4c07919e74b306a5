"""Column expressions for the text rules browsers apply to form and page values.

All of these are built-in Spark expressions (regular expressions and string
replacement), so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters JavaScript's String.prototype.trim removes: tab, LF, VT, FF, CR,
# every Unicode space separator (Zs), line and paragraph separators, BOM.
JS_TRIM_CLASS = r"[\t\n\x{0B}\f\r\p{Zs}\x{2028}\x{2029}\x{FEFF}]"
# ASCII white space as the HTML standard defines it: tab, LF, FF, CR, space.
ASCII_WS_CLASS = r"[\t\n\f\r ]"

# The HTML standard's valid e-mail address syntax; \z (not $) so that a
# trailing newline cannot slip through.
EMAIL_PATTERN = (
    r"^[a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
    r"(?:\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*\z"
)
# A plain unsigned decimal: digits with an optional fraction.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
# A decimal number with optional sign, fraction and exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_pattern(col: Column, char_class: str) -> Column:
    """Remove leading and trailing characters of ``char_class``."""
    return F.regexp_replace(col, f"^{char_class}+|{char_class}+\\z", "")


def js_trim(col: Column) -> Column:
    """JavaScript ``trim()``: wider than Spark's ``trim``, which strips spaces only."""
    return strip_pattern(col, JS_TRIM_CLASS)


def strip_newlines(col: Column) -> Column:
    """Value sanitization of single-line inputs: every CR and LF removed."""
    return F.regexp_replace(col, "[\r\n]", "")


def normalize_newlines(col: Column) -> Column:
    """Textarea value: CRLF and lone CR become LF."""
    return F.regexp_replace(col, "\r\n?", "\n")


def is_blank(col: Column) -> Column:
    """NULL, empty, or only Unicode white space.

    Searches for the first non-space character, so a large page body is not
    copied and the check usually stops at its first character.
    """
    return col.isNull() | ~col.rlike(r"[^\p{IsWhite_Space}]")


def plain_decimal(col: Column, type_: str = "decimal(12,2)") -> Column:
    """``col`` as a decimal when it is a plain unsigned decimal, else NULL."""
    return F.when(col.rlike(PLAIN_DECIMAL), col.try_cast(type_))


def decimal_number(col: Column) -> Column:
    """``col`` as a double when it is a signed decimal number (exponent allowed)."""
    return F.when(col.rlike(DECIMAL_NUMBER), col.try_cast("double"))


_SHORT_ESCAPES = {"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def json_string(col: Column) -> Column:
    """``col`` as a JSON string literal, escaped the way ``JSON.stringify`` does.

    Quote and backslash are escaped, \\b \\f \\n \\r \\t use their short
    forms, other control characters become ``\\u00xx`` with lower-case hex;
    ``/`` and non-ASCII characters stay as they are.
    """
    out = F.replace(col, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    for ch, escaped in _SHORT_ESCAPES.items():
        out = F.replace(out, F.lit(ch), F.lit(escaped))
    rare = out
    for code in range(0x20):
        ch = chr(code)
        if ch not in _SHORT_ESCAPES:
            rare = F.replace(rare, F.lit(ch), F.lit("\\u%04x" % code))
    # most values hold no control character besides the short-escaped ones,
    # so the 27 rare replacements run only when one is present
    out = F.when(col.rlike(r"[\x00-\x07\x0B\x0E-\x1F]"), rare).otherwise(out)
    return F.concat(F.lit('"'), out, F.lit('"'))


def json_object(fields: list[tuple[str, Column]]) -> Column:
    """A compact JSON object of string fields, keys in the given order."""
    parts: list[Column] = [F.lit("{")]
    for i, (key, value) in enumerate(fields):
        prefix = ("," if i else "") + '"' + key + '":'
        parts.append(F.lit(prefix))
        parts.append(F.coalesce(json_string(value), F.lit("null")))
    parts.append(F.lit("}"))
    return F.concat(*parts)
