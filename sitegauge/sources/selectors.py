"""CSS selectors over :mod:`sitegauge.sources.html_tree` documents.

Supported: type (``a``, ``*``), ``#id``, ``.class``, ``[attr]``,
``[attr="v"]``, ``[attr^="v"]``, ``[attr$="v"]``, ``[attr*="v"]``,
``[attr~="v"]``, ``:not(...)`` over a compound selector, the descendant
(space) and child (``>``) combinators, and comma-separated lists.  Anything
else raises ``ValueError`` when the selector is compiled, before any page is
read.  Matches are unique and in document order, as ``querySelectorAll``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from sitegauge.sources.html_tree import Document, Element

_IDENT = r"-?[_a-zA-Z -￿][_a-zA-Z0-9 -￿-]*"
_TOKEN = re.compile(
    rf"""\s*(?:
        (?P<comma>,)
      | (?P<child>>)
      | (?P<tag>{_IDENT}|\*)
      | \#(?P<id>{_IDENT})
      | \.(?P<cls>{_IDENT})
      | \[\s*(?P<attr>{_IDENT})\s*(?:(?P<op>[\^$*~]?=)\s*(?:"(?P<dq>[^"]*)"|'(?P<sq>[^']*)'|(?P<bare>{_IDENT})))?\s*\]
      | (?P<not>:not\()
      | (?P<close>\))
    )""",
    re.VERBOSE,
)


@dataclass
class Compound:
    tag: str | None = None
    ids: list[str] = field(default_factory=list)
    classes: list[str] = field(default_factory=list)
    attrs: list[tuple[str, str | None, str | None]] = field(default_factory=list)
    negated: list["Compound"] = field(default_factory=list)

    def matches(self, el: Element) -> bool:
        if self.tag is not None and self.tag != "*" and el.tag != self.tag:
            return False
        a = el.attrs
        for i in self.ids:
            if a.get("id") != i:
                return False
        if self.classes:
            have = el.classes()
            if any(c not in have for c in self.classes):
                return False
        for name, op, value in self.attrs:
            v = a.get(name)
            if v is None:
                return False
            if op is None:
                continue
            if op == "=" and v != value:
                return False
            if op == "^=" and not (value and v.startswith(value)):
                return False
            if op == "$=" and not (value and v.endswith(value)):
                return False
            if op == "*=" and not (value and value in v):
                return False
            if op == "~=" and value not in v.split():
                return False
        return not any(n.matches(el) for n in self.negated)


@dataclass
class Complex:
    parts: list[Compound]
    combinators: list[str]   # combinators[i] joins parts[i] and parts[i + 1]

    def matches(self, el: Element) -> bool:
        return self._match(el, len(self.parts) - 1)

    def _match(self, el: Element, i: int) -> bool:
        if not self.parts[i].matches(el):
            return False
        if i == 0:
            return True
        if self.combinators[i - 1] == ">":
            return el.parent is not None and self._match(el.parent, i - 1)
        anc = el.parent
        while anc is not None:
            if self._match(anc, i - 1):
                return True
            anc = anc.parent
        return False


class Selector:
    """A compiled selector list."""

    def __init__(self, text: str):
        self.text = text
        self.alternatives = _parse(text)

    def matches(self, el: Element) -> bool:
        return any(c.matches(el) for c in self.alternatives)

    def select(self, doc: Document, within: Element | None = None) -> list[Element]:
        """All matches in document order (inside ``within`` when given)."""
        if within is None:
            pool = doc.elements
        else:
            pool = doc.elements[within.index + 1: within.end + 1]
        return [el for el in pool if self.matches(el)]

    def first(self, doc: Document) -> Element | None:
        for el in doc.elements:
            if self.matches(el):
                return el
        return None

    def closest(self, el: Element) -> Element | None:
        """The element itself or its nearest ancestor that matches (DOM ``closest``)."""
        node = el
        while node is not None:
            if self.matches(node):
                return node
            node = node.parent
        return None


def _parse(text: str) -> list[Complex]:
    tokens = []
    pos = 0
    text = text.strip()
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported selector syntax at {text[pos:]!r} in {text!r}")
        gap = bool(re.match(r"\s", text[pos:m.end()])) and pos > 0
        tokens.append((m, gap))
        pos = m.end()
    out: list[Complex] = []
    i = 0

    def compound(i: int, nested: bool) -> tuple[Compound, int]:
        c = Compound()
        start = i
        while i < len(tokens):
            m, gap = tokens[i]
            if i > start and gap:
                break
            kind = m.lastgroup if m.lastgroup not in ("dq", "sq", "bare", "op") else "attr"
            if m.group("comma") or m.group("child") or m.group("close"):
                break
            if m.group("tag"):
                if i > start:
                    raise ValueError(f"type selector must come first in {text!r}")
                c.tag = m.group("tag").lower()
            elif m.group("id"):
                c.ids.append(m.group("id"))
            elif m.group("cls"):
                c.classes.append(m.group("cls"))
            elif m.group("attr"):
                value = m.group("dq")
                if value is None:
                    value = m.group("sq")
                if value is None:
                    value = m.group("bare")
                c.attrs.append((m.group("attr").lower(), m.group("op"), value))
            elif m.group("not"):
                inner, i = compound(i + 1, True)
                if i >= len(tokens) or not tokens[i][0].group("close"):
                    raise ValueError(f"unclosed :not( in {text!r}")
                c.negated.append(inner)
            else:
                raise ValueError(f"unsupported selector {kind!r} in {text!r}")
            i += 1
        if i == start:
            raise ValueError(f"empty compound selector in {text!r}")
        return c, i

    while i < len(tokens):
        parts: list[Compound] = []
        combs: list[str] = []
        part, i = compound(i, False)
        parts.append(part)
        while i < len(tokens) and not tokens[i][0].group("comma"):
            m, gap = tokens[i]
            if m.group("child"):
                combs.append(">")
                i += 1
            elif m.group("close"):
                raise ValueError(f"unbalanced ')' in {text!r}")
            else:
                combs.append(" ")
            part, i = compound(i, False)
            parts.append(part)
        out.append(Complex(parts, combs))
        if i < len(tokens):
            i += 1
            if i >= len(tokens):
                raise ValueError(f"trailing comma in {text!r}")
    if not out:
        raise ValueError("empty selector")
    return out
