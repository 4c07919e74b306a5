"""Scan a page corpus once and extract element data for Spark to work on.

:func:`scan_pages` runs in Python workers through ``mapInArrow``: each page
is parsed once (:mod:`~sitegauge.sources.html_tree`) and every requested
extractor reads the same tree, producing one ``array<struct>`` column per
extractor on a row per page.  There is no shuffle; typing, joins and
aggregation happen afterwards in Spark (``posexplode``, ``try_cast``,
JSON functions, grouped joins).

Extractors return plain Python values only for what the tree alone knows:
element order, nesting, attributes and descendant text.  Descendant text is
computed for matched elements only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from sitegauge.functions.text import is_blank
from sitegauge.sources.html_tree import Document, parse
from sitegauge.sources.selectors import Selector

ATTRS = T.MapType(T.StringType(), T.StringType())


class Extractor:
    """Reads records from one parsed page."""

    schema: T.StructType

    def extract(self, doc: Document) -> list[dict]:
        raise NotImplementedError


def _attrs(el, names: Sequence[str] | None) -> dict[str, str]:
    if names is None:
        return dict(el.attrs)
    return {k: el.attrs[k] for k in names if k in el.attrs}


@dataclass
class Elements(Extractor):
    """Elements matching ``selector``, in document order.

    * ``within``: only descendants of the first element matching this
      selector (no rows when the page has none);
    * ``attributes``: attribute names to keep (``None`` keeps all);
    * ``text``: include all descendant text;
    * ``closest``: also report, for each match, its nearest ancestor (or
      itself) matching this selector: its position among all the page's
      elements matching it, and its ``closest_attributes``.
    """

    selector: str
    attributes: Sequence[str] | None = None
    text: bool = False
    within: str | None = None
    closest: str | None = None
    closest_attributes: Sequence[str] = field(default_factory=tuple)

    def __post_init__(self):
        self._sel = Selector(self.selector)
        self._within = Selector(self.within) if self.within else None
        self._closest = Selector(self.closest) if self.closest else None
        fields = [T.StructField("pos", T.IntegerType()), T.StructField("node", T.IntegerType()),
                  T.StructField("tag", T.StringType()), T.StructField("attrs", ATTRS)]
        if self.text:
            fields.append(T.StructField("text", T.StringType()))
        if self.closest:
            fields += [T.StructField("closest_pos", T.IntegerType()),
                       T.StructField("closest_attrs", ATTRS)]
        self.schema = T.StructType(fields)

    def extract(self, doc: Document) -> list[dict]:
        scope = None
        if self._within is not None:
            scope = self._within.first(doc)
            if scope is None:
                return []
        matches = self._sel.select(doc, scope)
        ranks = None
        if self._closest is not None:
            ranks = {id(el): i for i, el in enumerate(self._closest.select(doc))}
        out = []
        for pos, el in enumerate(matches):
            row = {"pos": pos, "node": el.index, "tag": el.tag,
                   "attrs": _attrs(el, self.attributes)}
            if self.text:
                row["text"] = el.text()
            if ranks is not None:
                anc = self._closest.closest(el)
                row["closest_pos"] = ranks[id(anc)] if anc is not None else None
                row["closest_attrs"] = (_attrs(anc, self.closest_attributes)
                                        if anc is not None else None)
            out.append(row)
        return out


@dataclass
class Records(Extractor):
    """Repeated markup (cards) as records.

    ``container`` selects the records.  ``parts`` names descendant selectors
    whose *first* match supplies values; ``fields`` maps an output name to
    ``(part or None, source)`` where ``source`` is ``"text"`` or an
    attribute name and ``None`` as part means the container itself.  Each
    record lists the parts it lacks in ``missing``; the caller decides which
    parts are required.
    """

    container: str
    parts: dict[str, str]
    fields: dict[str, tuple[str | None, str]]

    def __post_init__(self):
        self._container = Selector(self.container)
        self._parts = {k: Selector(v) for k, v in self.parts.items()}
        self.schema = T.StructType([
            T.StructField("pos", T.IntegerType()),
            T.StructField("values", ATTRS),
            T.StructField("missing", T.ArrayType(T.StringType())),
        ])

    def extract(self, doc: Document) -> list[dict]:
        out = []
        for pos, box in enumerate(self._container.select(doc)):
            found = {}
            for name, sel in self._parts.items():
                hits = sel.select(doc, box)
                found[name] = hits[0] if hits else None
            values = {}
            for name, (part, source) in self.fields.items():
                el = box if part is None else found[part]
                if el is None:
                    continue
                if source == "text":
                    values[name] = el.text()
                elif source in el.attrs:
                    values[name] = el.attrs[source]
            missing = [name for name, el in found.items() if el is None]
            out.append({"pos": pos, "values": values, "missing": missing})
        return out


class Metadata(Extractor):
    """The html element's language, the first title, and meta name/property pairs."""

    schema = T.StructType([
        T.StructField("lang", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("meta", T.ArrayType(T.StructType([
            T.StructField("key", T.StringType()), T.StructField("content", T.StringType())]))),
    ])

    def extract(self, doc: Document) -> list[dict]:
        title = None
        meta = []
        for el in doc.elements:
            if el.tag == "title" and title is None:
                title = el.text()
            elif el.tag == "meta":
                key = el.attrs.get("name", el.attrs.get("property"))
                content = el.attrs.get("content")
                if key is not None and content is not None:
                    meta.append({"key": key, "content": content})
        return [{"lang": doc.root.attrs.get("lang"), "title": title, "meta": meta}]


class References(Extractor):
    """In-page references (fragment hrefs, aria-controls) and elements with an id.

    ``kind`` is ``href``, ``aria-controls`` or ``id``; ``pos`` numbers the
    references, or the elements carrying an id attribute, in document order.
    """

    schema = T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("tag", T.StringType()),
    ])

    def extract(self, doc: Document) -> list[dict]:
        out = []
        refs = ids = 0
        for el in doc.elements:
            href = el.attrs.get("href")
            if href is not None and href.startswith("#") and len(href) > 1:
                out.append({"kind": "href", "pos": refs, "key": href[1:], "tag": el.tag})
                refs += 1
            controls = el.attrs.get("aria-controls")
            if controls is not None:
                out.append({"kind": "aria-controls", "pos": refs, "key": controls, "tag": el.tag})
                refs += 1
            if "id" in el.attrs:
                out.append({"kind": "id", "pos": ids, "key": el.attrs["id"], "tag": el.tag})
                ids += 1
        return out


OUTPUT_PAGES_PER_BATCH = 256


def _scanner(extractors: dict[str, Extractor], keep: list[str], out_schema: T.StructType):
    arrow_types = {f.name: to_arrow_type(f.dataType) for f in out_schema.fields}

    def flush(out: dict[str, list]) -> pa.RecordBatch:
        arrays = [pa.array(out[name], type=arrow_types[name]) for name in arrow_types]
        return pa.RecordBatch.from_arrays(arrays, names=list(arrow_types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {name: batch.column(name) for name in keep + ["html"]}
            out: dict[str, list] = {name: [] for name in arrow_types}
            for i in range(batch.num_rows):
                doc = parse(cols["html"][i].as_py())
                for k in keep:
                    out[k].append(cols[k][i].as_py())
                for name, ex in extractors.items():
                    out[name].append(ex.extract(doc))
                if len(out[keep[0]]) >= OUTPUT_PAGES_PER_BATCH:
                    yield flush(out)
                    out = {name: [] for name in arrow_types}
            if out[keep[0]]:
                yield flush(out)

    return run


def scan_pages(pages: DataFrame, extractors: dict[str, Extractor],
               keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """One row per page with non-blank markup: ``keep`` columns plus one
    ``array<struct>`` column per extractor.

    Blank pages are dropped in the JVM before any markup reaches Python, and
    only ``keep`` and ``html`` are sent to the workers.  A corpus that
    arrives in fewer partitions than the cluster has cores (a single large
    file) is spread round-robin first, since parsing, not I/O, dominates.
    """
    keep = list(keep)
    src = pages.filter(~is_blank(F.col("html"))).select(*keep, "html")
    spark = pages.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if src.rdd.getNumPartitions() < cores:
        src = src.repartition(cores)
    fields = [f for f in src.schema.fields if f.name in keep]
    fields += [T.StructField(name, T.ArrayType(ex.schema)) for name, ex in extractors.items()]
    out_schema = T.StructType(fields)
    return src.mapInArrow(_scanner(extractors, keep, out_schema), out_schema)
