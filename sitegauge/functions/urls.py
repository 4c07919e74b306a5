"""Column expressions for web addresses, by RFC 3986."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: scheme, authority, path and query, each with its delimiters; the fragment is left out
PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"


def _parts(url: Column) -> list[Column]:
    return [F.regexp_extract(url, PARTS, k) for k in range(1, 5)]


def without_dots(path: Column) -> Column:
    """An absolute path with its ``.`` and ``..`` segments resolved; other paths as they are."""
    def step(kept: Column, segment: Column) -> Column:
        return (F.when(segment == ".", kept)
                .when(segment == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0))))
                .otherwise(F.array_append(kept, segment)))

    segments = F.split(F.substring(path, 2, 1 << 30), "/", -1)
    kept = F.aggregate(segments, F.array().cast("array<string>"), step)
    ends_in_dots = F.element_at(segments, -1).isin(".", "..")
    kept = F.when(ends_in_dots, F.array_append(kept, F.lit(""))).otherwise(kept)
    return F.when(path.startswith("/"), F.concat(F.lit("/"), F.array_join(kept, "/"))).otherwise(path)


def resolved(reference: Column, base: Column) -> Column:
    """The address that ``reference`` means on the page at ``base``, without its fragment."""
    scheme, authority, path, query = _parts(reference)
    base_scheme, base_authority, base_path, base_query = _parts(base)
    folder = F.when((base_authority != "") & (base_path == ""), F.lit("/")).otherwise(
        F.regexp_replace(base_path, r"(?s)[^/]*\z", ""))
    own = (scheme != "") | (authority != "")
    full_path = (F.when(own | path.startswith("/"), without_dots(path)).when(path == "", base_path)
                 .otherwise(without_dots(F.concat(folder, path))))
    full_query = F.when(own | (path != "") | (query != ""), query).otherwise(base_query)
    return F.concat(F.when(scheme != "", scheme).otherwise(base_scheme),
                    F.when(own, authority).otherwise(base_authority), full_path, full_query)


def address(url: Column) -> Column:
    """``url`` as pages are compared: scheme and host in lower case, no fragment, an empty path as ``/``."""
    scheme, authority, path, query = _parts(url)
    return F.concat(F.lower(scheme), F.lower(authority), F.when(path == "", F.lit("/")).otherwise(path), query)
