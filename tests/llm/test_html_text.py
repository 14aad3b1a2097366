import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.html_text import extract_text, render
from tests.support import assert_rows, create_df

LAYOUT_CASES = {
    "inline runs": ("a<b>b</b> <i> c </i>\n d&amp;e&nbsp;f &copy;", "ab c d&e f ©"),
    "blocks": (
        "x<div>a</div><div><div>b</div></div><p>c</p><h2>d</h2>e",
        "x\na\nb\n\nc\n\nd\n\ne",
    ),
    "breaks": ("<p>a<br>b<br><br>c<br><p>d", "a\nb\n\nc\n\nd"),
    "implied paragraph ends": (
        "<p><b>one<p>two<div>three</div>",
        "one\n\ntwo\n\nthree",
    ),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>f",
        "* a\n  9. b\n     c\n  10. d\n* e\n\nf",
    ),
    "counting down": ("<ol reversed><li>a<li value=7>b<li>c</ol>", "3. a\n7. b\n6. c"),
    "definitions": ("<dl><dt>term<dd>meaning<dt>next</dl>", "term\n  meaning\nnext"),
    "preformatted": ("<p>a</p><pre>\n x  <b>y</b>\n\n  z</pre>", "a\n\n x  y\n\n  z"),
    "aligned cells": (
        "<table><tr><th>name<th>n<tr><td>x<td>100</table>",
        "name  n\nx     100",
    ),
    "implied rows": (
        "<table>lost<caption>title</caption><td>a<td>b</table>",
        "lost\ntitle\na  b",
    ),
    "tall cells": (
        "<table><td>a<br>bbb<td>c<tr><td>東京<td>d</table>",
        "a     c\nbbb\n東京  d",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>f<td>g</table>",
        "a  b  c\n   d  e\nf     g",
    ),
    "nested tables": (
        "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e</table>",
        "a  b  c  e\n   d",
    ),
    "head and scripts": (
        '<head><title>t</title><style>p{}</style><script>"</p><p>"</script><p>a<!-- <p>b -->',
        "a",
    ),
    "hidden elements": (
        "<p hidden>a<p>b<i style='color:red; DISPLAY : none'>c<b>d</b></i><template>e</template>",
        "b",
    ),
    "hidden items end too": (
        "<ul><li hidden>a<li>b</ul><table><td hidden>c<td>d</table>",
        "* b\n\nd",
    ),
    "visible again": (
        "<p style='visibility:hidden'>a<b>b<i style='visibility: visible'>c</i></b><p>d",
        "c\n\nd",
    ),
    "invisible cells stay": (
        "<table><td style=visibility:hidden>a<td>b<tr><td>c<td>d</table>",
        "   b\nc  d",
    ),
    "invisible items count": ("<ol><li style=visibility:hidden>a<li>b</ol>", "2. b"),
    "the last declaration": (
        "<p style='display:none;display:block'>a<p hidden style=display:flex>b",
        "a\n\nb",
    ),
    "important declarations": (
        "<p style='display:none !important;display:block'>a<p style='/*display:none*/'>b",
        "b",
    ),
    "closed details": (
        "<details><summary>a</summary>b</details><details open>c</details><dialog>d</dialog>",
        "a\nc",
    ),
    "awkward markup": (
        "<a title='1 > 0' href=/x>a</a> < b </nope> <3 <svg><path/></svg>c<p class=\"cut",
        "a < b <3 c",
    ),
    "absurd references": ("&#0000000065;&#" + "9" * 5000 + ";", "A\ufffd"),
}
TAGS = "p div b ul ol li table tr td th tbody caption pre dl dd h1 br a select option blockquote".split()


@pytest.mark.parametrize("name", LAYOUT_CASES)
def test_layout(name):
    html, expected = LAYOUT_CASES[name]
    assert render(html) == expected


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.sampled_from(["", "/"]), st.sampled_from(TAGS)), max_size=40)
)
def test_malformed_html_renders_each_word_exactly_once(tags):
    html = "".join(f"<{slash}{tag}> w{i} " for i, (slash, tag) in enumerate(tags))
    words = [word for word in render(html).split() if word.startswith("w")]
    assert sorted(words) == sorted(f"w{i}" for i in range(len(tags)))


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<td colspan=999999999>"]
)
def test_preserves_text_in_deeply_nested_and_wide_pages(opening):
    text = render("<table><td>" + f"{opening}word " * 5000 + "<i hidden>secret</i>")
    assert (text.count("word"), text.count("secret")) == (5000, 0)


def test_extract_text_preserves_other_columns(spark):
    rows = [(1, "<p>a", 0), (1, "<p>a", 0), (None, None, 0), (3, "", 0)]
    pages_df = create_df(spark, rows, "id long, html string, text int")
    assert_rows(
        extract_text(pages_df),
        [(1, "<p>a", "a"), (1, "<p>a", "a"), (None, None, None), (3, "", "")],
    )
    assert extract_text(pages_df.filter("false")).isEmpty()
