"""Tree construction follows the HTML standard on the markup real pages contain."""

from __future__ import annotations

import pytest

from sitegauge.sources.html_tree import parse
from sitegauge.sources.selectors import Selector


def shape(el) -> str:
    """Compact serialization: tags and text, no attributes."""
    out = []
    for c in el.children:
        if isinstance(c, str):
            out.append(c)
        else:
            out.append(f"<{c.tag}>{shape(c)}</{c.tag}>")
    return "".join(out)


def body(markup: str) -> str:
    return shape(parse(markup).root)


def test_unclosed_paragraph_closes_at_block():
    assert body("<p>one<div>two</div>") == "<p>one</p><div>two</div>"


def test_list_items_close_each_other():
    assert body("<ul><li>a<li>b</ul>") == "<ul><li>a</li><li>b</li></ul>"


def test_unclosed_bold_is_reconstructed_in_next_block():
    # the stray </section> is ignored; the heading closes p and b, and the
    # heading's text gets a fresh b from the list of active formatting elements
    assert body("<p>x<b>y</section><h3>T</h3>") == "<p>x<b>y</b></p><h3><b>T</b></h3>"


def test_bold_reconstructed_after_paragraph_end():
    assert body("<p>one<b>bold<div>blk</div>after</p>") == \
        "<p>one<b>bold</b></p><div><b>blk</b></div><b>after<p></p></b>"


def test_misnested_formatting_adoption_agency():
    assert body("<a href=x><b>1</a>2</b>") == "<a><b>1</b></a><b>2</b>"
    assert body("<p>3<a href=y>4<p>5</a>6") == "<p>3<a>4</a></p><p><a>5</a>6</p>"


def test_markup_inside_script_and_comment_is_not_elements():
    doc = parse('<script>var s="</p><a href=\\"#ghost\\">";</script><!-- <a href="#c">x</a> -->')
    assert [e.tag for e in doc.elements] == ["html", "script"]
    assert doc.elements[1].text() == 'var s="</p><a href=\\"#ghost\\">";'


def test_title_is_escapable_raw_text():
    doc = parse("<title>a &amp; <b>b</b></title>")
    assert [e.tag for e in doc.elements] == ["html", "title"]
    assert doc.elements[1].text() == "a & <b>b</b>"


def test_entities_decoded_in_text_and_attributes():
    doc = parse('<a href="/x?a=1&amp;b=2">&copy; 2024&nbsp;co</a>')
    a = doc.elements[1]
    assert a.attrs["href"] == "/x?a=1&b=2"
    assert a.text() == "© 2024\xa0co"


def test_void_and_self_closing():
    assert body("<div/>x") == "<div>x</div>"
    assert body("<p>a<br/>b<img src=x>c</p>") == "<p>a<br></br>b<img></img>c</p>"


def test_truncated_tag_at_end_is_dropped():
    doc = parse("<p>text</p><mai")
    assert [e.tag for e in doc.elements] == ["html", "p"]
    assert doc.root.text() == "text"


def test_duplicate_attribute_first_wins_and_crlf_normalized():
    doc = parse('<div id="a" id="b">x\r\ny\rz</div>')
    assert doc.elements[1].attrs["id"] == "a"
    assert doc.elements[1].text() == "x\ny\nz"


def test_html_lang_merges_onto_root():
    doc = parse('<!DOCTYPE html><html lang="de"><head><title>t</title></head><body></body></html>')
    assert doc.root.attrs["lang"] == "de"


def test_document_order_and_ranges():
    doc = parse("<div><span>a</span><p><span>b</span></p></div><span>c</span>")
    tags = [e.tag for e in doc.elements]
    assert tags == ["html", "div", "span", "p", "span", "span"]
    div = doc.elements[1]
    assert (div.index, div.end) == (1, 4)


@pytest.mark.parametrize("selector,expected", [
    ("nav a, h1", ["h1", "a", "a"]),
    (".card .amount", ["span"]),
    ("[data-x]", ["div"]),
    ('[data-x="1"]', ["div"]),
    ('a[href^="#"]', ["a"]),
    ("div:not(.card)", ["div"]),
    ("nav > a", ["a", "a"]),
    ("#main", ["section"]),
])
def test_selectors(selector, expected):
    doc = parse('<h1>T</h1><nav><a href="#s">x</a><a href="/p">y</a></nav>'
                '<section id="main"><div class="card"><span class="amount"></span></div>'
                '<div data-x="1"></div></section>')
    assert [e.tag for e in Selector(selector).select(doc)] == expected


def test_selector_list_reports_each_element_once():
    doc = parse("<nav><h1>both</h1></nav>")
    assert [e.tag for e in Selector("nav h1, h1").select(doc)] == ["h1"]


@pytest.mark.parametrize("bad", ["a::before", "a ~ b", "a:hover", "", "a,"])
def test_unsupported_selectors_rejected(bad):
    with pytest.raises(ValueError):
        Selector(bad)


def test_closest_includes_self_and_ancestors():
    doc = parse('<a href="#o"><div><span>x</span></div></a><span>y</span>')
    spans = Selector("span").select(doc)
    a = Selector("a")
    assert a.closest(spans[0]).attrs["href"] == "#o"
    assert a.closest(spans[1]) is None


def test_comment_marks_inside_scripts_and_attributes_are_text():
    doc = parse('<script>var a="<!-- ad";</script><p title="<!-- x">t</p><h1>Hi</h1>')
    assert [e.text() for e in doc.elements if e.tag in ("p", "h1")] == ["t", "Hi"]


def test_input_cut_off_inside_a_script_keeps_its_text():
    assert parse("<p>a</p><script>if (a<b").elements[-1].text() == "if (a<b"


def test_cut_off_tags_and_comments_are_dropped():
    for rest in ("<b cla", '<b class="x', "</b", "<!-- b", "<!d"):
        assert parse("<p>a" + rest).root.text() == "a"
    assert parse("<p>x<!-- a --!>y<!-->z").root.text() == "xyz"


def test_references_in_attributes():
    link = parse('<a href="/x?a=1&copy=2&amp;b=3&copy;&#65;&copyx" title=\'"&lt;\'>z</a>').elements[-1]
    assert link.attrs == {"href": "/x?a=1&copy=2&b=3\u00a9A&copyx", "title": '"<'}


def test_template_contents_are_not_part_of_the_page():
    doc = parse("<template><p class='a'>no</p></template><p class='b\u00a0c d'>yes</p>")
    assert [e.classes() for e in doc.elements if e.tag == "p"] == [["b\u00a0c", "d"]]
