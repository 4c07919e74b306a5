"""Document trees from raw markup, built the way the HTML standard builds them.

The standard library's :class:`html.parser.HTMLParser` only tokenizes: it
does not close an open ``p`` when a block starts, end an ``li`` at the next
``li``, or carry an unclosed ``b`` into the next paragraph.  This module
adds the tree-construction rules of the standard's "in body" insertion mode
that real captured pages exercise:

* void elements, and self-closing syntax ignored on non-void elements;
* implied end tags (``p``, ``li``, ``dd``, ``dt``, ``option``...) and the
  element scopes that decide when an end tag applies;
* the list of active formatting elements with reconstruction and the
  adoption agency algorithm (unclosed or misnested ``a``, ``b``, ``i``...);
* raw text (``script``, ``style``...) and escapable raw text (``title``,
  ``textarea``), so markup inside them is text, not elements;
* CR/LF normalization, and a tag cut off by the end of input is dropped.

Table foster-parenting and foreign content (SVG, MathML) are not modelled;
their elements are inserted in place.

The result is an :class:`Element` tree.  ``elements`` lists every element
in document (pre-order) order with ``index`` set to that position.
"""

from __future__ import annotations

import re
from html import unescape
from html.entities import html5
from html.parser import HTMLParser, attrfind_tolerant, tagfind_tolerant

VOID = frozenset("area base basefont bgsound br col embed frame hr image img input keygen "
                 "link meta param source track wbr".split())
RAW_TEXT = frozenset("script style xmp iframe noembed noframes noscript".split())
ESCAPABLE_RAW_TEXT = frozenset(["title", "textarea"])
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
SPECIAL = frozenset((
    "address applet area article aside base basefont bgsound blockquote body br button "
    "caption center col colgroup dd details dir div dl dt embed fieldset figcaption figure "
    "footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img "
    "input keygen li link listing main marquee menu meta nav noembed noframes noscript "
    "object ol p param plaintext pre script search section select source style summary "
    "table tbody td template textarea tfoot th thead title tr track ul wbr xmp").split())
# Start tags that close an open p element first.
CLOSES_P = frozenset((
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer header hgroup main menu nav ol p search section summary ul "
    "pre listing form table hr xmp plaintext").split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# End tags of these close the element only when it is in scope.
BLOCK_END = frozenset((
    "address article aside blockquote button center details dialog dir div dl fieldset "
    "figcaption figure footer header hgroup listing main menu nav ol pre search section "
    "summary ul").split())
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())

_MARKER = None


class Element:
    """One element: lower-case tag, attributes (first duplicate wins), children."""

    __slots__ = ("tag", "attrs", "children", "parent", "index", "end")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent: Element | None = None
        self.index = -1
        self.end = -1

    def append(self, child) -> None:
        if isinstance(child, Element):
            child.parent = self
        elif self.children and isinstance(self.children[-1], str):
            self.children[-1] += child
            return
        self.children.append(child)

    def remove(self, child: "Element") -> None:
        for i, c in enumerate(self.children):
            if c is child:
                del self.children[i]
                child.parent = None
                return

    def text(self) -> str:
        """All descendant text in document order (the DOM's textContent)."""
        out: list[str] = []
        stack = [iter(self.children)]
        while stack:
            for c in stack[-1]:
                if isinstance(c, str):
                    out.append(c)
                else:
                    stack.append(iter(c.children))
                    break
            else:
                stack.pop()
        return "".join(out)

    def classes(self) -> list[str]:
        return [name for name in _CLASS_SEPARATORS.split(self.attrs.get("class", "")) if name]

    def __repr__(self) -> str:
        return f"<{self.tag} #{self.index}>"


class Document:
    """A parsed page: the root ``html`` element and all elements in order."""

    __slots__ = ("root", "elements")

    def __init__(self, root: Element):
        self.root = root
        self.elements: list[Element] = []
        stack = [root]
        while stack:
            el = stack.pop()
            el.index = len(self.elements)
            if el.tag == "template":
                el.children = []  # its contents are a fragment of their own, not part of the page
            self.elements.append(el)
            kids = [c for c in el.children if isinstance(c, Element)]
            stack.extend(reversed(kids))
        # end = index of the last descendant, for descendant range checks
        for el in reversed(self.elements):
            last = el.index
            for c in el.children:
                if isinstance(c, Element) and c.end > last:
                    last = c.end
            el.end = last


# What is left of the input when it ends inside a tag, comment or declaration.
_CUT_OFF = re.compile(r"<[a-zA-Z/!?]")
_COMMENT_END = re.compile(r"--!?>")
_ATTRIBUTE_REFERENCE = re.compile(r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[a-zA-Z][a-zA-Z0-9]*;?)(=?)")
_CLASS_SEPARATORS = re.compile("[\t\n\f\r ]+")


def _attribute_text(raw: str) -> str:
    """An attribute's value with its character references decoded.

    A name without its semicolon stands for itself before ``=`` or a letter or
    digit, so the query string ``?a=1&copy=2`` stays as it is.
    """
    def decode(found: re.Match) -> str:
        name, equals = found.groups()
        if name[0] == "#":
            return unescape("&" + name) + equals
        if name not in html5 or (equals and not name.endswith(";")):
            return found[0]
        return html5[name] + equals
    return _ATTRIBUTE_REFERENCE.sub(decode, raw)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.stack: list[Element] = [self.root]
        self.afe: list = []          # active formatting elements (None = marker)
        self.form: Element | None = None
        self.head: Element | None = None
        self.body: Element | None = None
        self.rcdata: str | None = None

    # -- helpers --------------------------------------------------------------
    @property
    def current(self) -> Element:
        return self.stack[-1]

    def insert(self, tag: str, attrs: dict[str, str]) -> Element:
        el = Element(tag, attrs)
        self.current.append(el)
        if tag not in VOID:
            self.stack.append(el)
        return el

    def in_scope(self, tags, extra=frozenset()) -> bool:
        for el in reversed(self.stack):
            if el.tag in tags:
                return True
            if el.tag in SCOPE_BOUNDARY or el.tag in extra:
                return False
        return False

    def element_in_scope(self, target: Element) -> bool:
        for el in reversed(self.stack):
            if el is target:
                return True
            if el.tag in SCOPE_BOUNDARY:
                return False
        return False

    def generate_implied_end(self, exclude: str | None = None) -> None:
        while self.current.tag in IMPLIED_END and self.current.tag != exclude and len(self.stack) > 1:
            self.stack.pop()

    def pop_until(self, tags) -> None:
        while len(self.stack) > 1:
            el = self.stack.pop()
            if el.tag in tags:
                return

    def close_p(self) -> None:
        if self.in_scope({"p"}, {"button"}):
            self.generate_implied_end("p")
            self.pop_until({"p"})

    def push_formatting(self, el: Element) -> None:
        same = 0
        for i in range(len(self.afe) - 1, -1, -1):
            x = self.afe[i]
            if x is _MARKER:
                break
            if x.tag == el.tag and x.attrs == el.attrs:
                same += 1
                if same == 3:
                    del self.afe[i]
                    break
        self.afe.append(el)

    def reconstruct(self) -> None:
        if not self.afe:
            return
        last = self.afe[-1]
        if last is _MARKER or any(last is s for s in self.stack):
            return
        i = len(self.afe) - 1
        while i > 0:
            e = self.afe[i - 1]
            if e is _MARKER or any(e is s for s in self.stack):
                break
            i -= 1
        for j in range(i, len(self.afe)):
            old = self.afe[j]
            new = self.insert(old.tag, dict(old.attrs))
            self.afe[j] = new

    def _stack_index(self, el: Element) -> int:
        for i, s in enumerate(self.stack):
            if s is el:
                return i
        return -1

    def _afe_index(self, el: Element) -> int:
        for i, s in enumerate(self.afe):
            if s is el:
                return i
        return -1

    def adoption_agency(self, subject: str) -> None:
        cur = self.current
        if cur.tag == subject and self._afe_index(cur) < 0:
            self.stack.pop()
            return
        for _ in range(8):
            fe = None
            for x in reversed(self.afe):
                if x is _MARKER:
                    break
                if x.tag == subject:
                    fe = x
                    break
            if fe is None:
                self.any_other_end(subject)
                return
            fe_i = self._stack_index(fe)
            if fe_i < 0:
                del self.afe[self._afe_index(fe)]
                return
            if not self.element_in_scope(fe):
                return
            furthest = None
            for el in self.stack[fe_i + 1:]:
                if el.tag in SPECIAL:
                    furthest = el
                    break
            if furthest is None:
                del self.stack[fe_i:]
                del self.afe[self._afe_index(fe)]
                return
            common = self.stack[fe_i - 1]
            bookmark = self._afe_index(fe)
            node = last = furthest
            node_i = self._stack_index(furthest)
            inner = 0
            while True:
                inner += 1
                node_i -= 1
                node = self.stack[node_i]
                if node is fe:
                    break
                ai = self._afe_index(node)
                if inner > 3 and ai >= 0:
                    del self.afe[ai]
                    if ai < bookmark:
                        bookmark -= 1
                    ai = -1
                if ai < 0:
                    del self.stack[node_i]
                    continue
                new = Element(node.tag, dict(node.attrs))
                self.afe[ai] = new
                self.stack[node_i] = new
                node = new
                if last is furthest:
                    bookmark = ai + 1
                if last.parent is not None:
                    last.parent.remove(last)
                node.append(last)
                last = node
            if last.parent is not None:
                last.parent.remove(last)
            common.append(last)
            new = Element(fe.tag, dict(fe.attrs))
            for c in list(furthest.children):
                if isinstance(c, Element):
                    c.parent = None
                new.append(c)
            furthest.children = []
            furthest.append(new)
            fi = self._afe_index(fe)
            del self.afe[fi]
            if fi < bookmark:
                bookmark -= 1
            self.afe.insert(min(bookmark, len(self.afe)), new)
            del self.stack[self._stack_index(fe)]
            self.stack.insert(self._stack_index(furthest) + 1, new)

    def any_other_end(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            el = self.stack[i]
            if el.tag == tag:
                self.generate_implied_end(tag)
                del self.stack[i:]
                return
            if el.tag in SPECIAL:
                return

    # -- tokenizer callbacks ----------------------------------------------------
    def handle_starttag(self, tag: str, attr_list) -> None:
        attrs: dict[str, str] = {}
        if any(v and "&" in self.get_starttag_text() for _, v in attr_list):
            attr_list = self._attributes(self.get_starttag_text())
        for k, v in attr_list:
            if k not in attrs:
                attrs[k] = v if v is not None else ""
        self.start(tag, attrs)
        if tag in RAW_TEXT and tag not in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)
        elif tag in ESCAPABLE_RAW_TEXT:
            self.rcdata = tag
            self.set_cdata_mode(tag)

    @staticmethod
    def _attributes(tag_text: str) -> list[tuple[str, str]]:
        """Names and decoded values of the attributes written in a start tag."""
        found, at = [], tagfind_tolerant.match(tag_text, 1).end()
        while at < len(tag_text) and (match := attrfind_tolerant.match(tag_text, at)) and match.end() > at:
            name, _, value = match.group(1, 2, 3)
            if value and len(value) > 1 and value[0] == value[-1] and value[0] in "'\"":
                value = value[1:-1]
            found.append((name.lower(), _attribute_text(value or "")))
            at = match.end()
        return found

    def parse_comment(self, i: int, report: int = 1) -> int:
        """The end of the comment that begins at ``i``; -1 while it is open."""
        for empty in ("<!-->", "<!--->"):
            if self.rawdata.startswith(empty, i):
                return i + len(empty)
        end = _COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else -1

    def handle_startendtag(self, tag: str, attr_list) -> None:
        # Self-closing syntax is ignored on HTML elements: non-void ones stay open.
        self.handle_starttag(tag, attr_list)

    def start(self, tag: str, attrs: dict[str, str]) -> None:
        if tag == "image":
            tag = "img"
        if tag == "html":
            for k, v in attrs.items():
                self.root.attrs.setdefault(k, v)
            return
        if tag == "head":
            if self.head is None and self.body is None:
                self.head = self.insert("head", attrs)
            return
        if tag == "body":
            if self.body is None:
                if self.head is not None and self.current is self.head:
                    self.stack.pop()
                self.body = self.insert("body", attrs)
            else:
                for k, v in attrs.items():
                    self.body.attrs.setdefault(k, v)
            return
        if tag in CLOSES_P:
            if tag == "form" and self.form is not None:
                return
            self.close_p()
            el = self.insert(tag, attrs)
            if tag == "form":
                self.form = el
            return
        if tag in HEADINGS:
            self.close_p()
            if self.current.tag in HEADINGS:
                self.stack.pop()
            self.insert(tag, attrs)
            return
        if tag == "li" or tag in ("dd", "dt"):
            names = {"li"} if tag == "li" else {"dd", "dt"}
            for el in reversed(self.stack):
                if el.tag in names:
                    self.generate_implied_end(el.tag)
                    self.pop_until({el.tag})
                    break
                if el.tag in SPECIAL and el.tag not in ("address", "div", "p"):
                    break
            self.close_p()
            self.insert(tag, attrs)
            return
        if tag == "button":
            if self.in_scope({"button"}):
                self.generate_implied_end()
                self.pop_until({"button"})
            self.reconstruct()
            self.insert(tag, attrs)
            return
        if tag == "a":
            for x in reversed(self.afe):
                if x is _MARKER:
                    break
                if x.tag == "a":
                    self.adoption_agency("a")
                    ai = self._afe_index(x)
                    if ai >= 0:
                        del self.afe[ai]
                    si = self._stack_index(x)
                    if si >= 0:
                        del self.stack[si]
                    break
            self.reconstruct()
            self.push_formatting(self.insert(tag, attrs))
            return
        if tag == "nobr":
            self.reconstruct()
            if self.in_scope({"nobr"}):
                self.adoption_agency("nobr")
                self.reconstruct()
            self.push_formatting(self.insert(tag, attrs))
            return
        if tag in FORMATTING:
            self.reconstruct()
            self.push_formatting(self.insert(tag, attrs))
            return
        if tag in ("applet", "marquee", "object"):
            self.reconstruct()
            self.insert(tag, attrs)
            self.afe.append(_MARKER)
            return
        if tag in ("option", "optgroup"):
            if self.current.tag == "option":
                self.stack.pop()
            self.reconstruct()
            self.insert(tag, attrs)
            return
        if tag in ("base", "basefont", "bgsound", "link", "meta", "param", "source", "track"):
            self.insert(tag, attrs)
            return
        if tag in ("script", "style", "title", "template", "noframes"):
            self.insert(tag, attrs)
            return
        self.reconstruct()
        self.insert(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.rcdata is not None or tag in RAW_TEXT:
            self.rcdata = None
            if self.current.tag == tag:
                self.stack.pop()
                return
        if tag in ("body", "html", "head"):
            if tag == "head" and self.current.tag == "head":
                self.stack.pop()
            return
        if tag in BLOCK_END:
            if not self.in_scope({tag}):
                return
            self.generate_implied_end(tag)
            self.pop_until({tag})
            return
        if tag == "form":
            node, self.form = self.form, None
            if node is None or not self.element_in_scope(node):
                return
            self.generate_implied_end()
            si = self._stack_index(node)
            if si >= 0:
                del self.stack[si]
            return
        if tag == "p":
            if not self.in_scope({"p"}, {"button"}):
                self.insert("p", {})
            self.generate_implied_end("p")
            self.pop_until({"p"})
            return
        if tag == "li":
            if self.in_scope({"li"}, {"ol", "ul"}):
                self.generate_implied_end("li")
                self.pop_until({"li"})
            return
        if tag in ("dd", "dt"):
            if self.in_scope({tag}):
                self.generate_implied_end(tag)
                self.pop_until({tag})
            return
        if tag in HEADINGS:
            if self.in_scope(HEADINGS):
                self.generate_implied_end()
                self.pop_until(HEADINGS)
            return
        if tag in FORMATTING:
            self.adoption_agency(tag)
            return
        if tag in ("applet", "marquee", "object"):
            if self.in_scope({tag}):
                self.generate_implied_end()
                self.pop_until({tag})
                while self.afe:
                    if self.afe.pop() is _MARKER:
                        break
            return
        if tag == "br":
            self.reconstruct()
            self.insert("br", {})
            return
        self.any_other_end(tag)

    def handle_data(self, data: str) -> None:
        if not data:
            return
        if self.rcdata is not None:
            data = unescape(data)
        elif self.cdata_elem is None:
            self.reconstruct()
        self.current.append(data)

    def handle_comment(self, data: str) -> None:
        pass

    def close(self) -> None:
        if self.cdata_elem is None and _CUT_OFF.match(self.rawdata):
            self.rawdata = ""  # a tag or comment that the input never ends is no text
        super().close()
        # raw text cut off by the end of input is still the element's text
        if self.cdata_elem is not None and self.rawdata:
            self.handle_data(self.rawdata)
            self.rawdata = ""

    def handle_decl(self, decl: str) -> None:
        pass

    def unknown_decl(self, data: str) -> None:
        pass

    def handle_pi(self, data: str) -> None:
        pass


def parse(markup: str) -> Document:
    """Build the document tree of ``markup``."""
    text = markup.replace("\r\n", "\n").replace("\r", "\n").replace("\x00", "�")
    builder = _TreeBuilder()
    builder.feed(text)
    builder.close()
    return Document(builder.root)
