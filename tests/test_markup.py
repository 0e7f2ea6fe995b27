"""Test HTML parsing. All pages, including the malformed ones, are synthetic."""

from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from priceflow.functions.text import WHITE_SPACE
from priceflow.pages.markup import scan_options, scan_tables

CELLS = st.text(st.characters(categories=["L", "N", "P", "S", "Zs"]), max_size=8).map(
    lambda t: t.strip(WHITE_SPACE)
)
TABLES = st.lists(st.lists(st.lists(CELLS, max_size=4), max_size=4), max_size=3)
FRAGMENTS = "<table> </table> <tr> </tr> <td </td> <!-- --> <script> <select name=C1> <option = ' \" > < & &#9999999; x"


@pytest.mark.parametrize(
    ("html", "tables"),
    [
        ("<p>No table</p><tr><td>stray", []),
        ("<TABLE><TR><TH>a<TD>b<TR><TR><TD></TABLE>", [[["a", "b"], [], [""]]]),
        (
            "<table><tr><td> a <b>b</b><!-- c -->d&nbsp;</td>outside</tr></table>",
            [[["a b d"]]],
        ),
        (
            "<table><tr><td>x<table><tr><td>in</table>y<td>z</table>",
            [[["x y", "z"]], [["in"]]],
        ),
        (
            '<table><tr><td title="a > <td>" colspan=2>1 < 2 &amp; 3</table>',
            [[["1 < 2 & 3"]]],
        ),
        (
            "<script>'<table>'</script><table><tr><td><style>td{}</style>a</table><!--<table>-->",
            [[["a"]]],
        ),
        ("<table><thead><tr><th>h<tbody><td>v</table>", [[["h"], ["v"]]]),
        ("<table><tr><td>&lt;td&gt;&#x4e2d;<td>cut of", [[["<td>中", "cut of"]]]),
    ],
)
def test_parses_tables(html, tables):
    assert scan_tables(html) == tables


@settings(database=None, deadline=None)
@given(TABLES, st.booleans())
def test_tables_round_trip_with_or_without_end_tags(tables, end_tags):
    def render_element(tag, children):
        return f"<{tag}>{''.join(children)}" + (
            f"</{tag}>" if end_tags or tag == "table" else ""
        )

    html = "".join(
        render_element(
            "table",
            (
                render_element(
                    "tr", (render_element("td", escape(cell)) for cell in row)
                )
                for row in table
            ),
        )
        for table in tables
    )
    assert scan_tables(html) == tables


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from([*FRAGMENTS.split(), " "]), max_size=30).map("".join))
def test_malformed_markup_never_raises(html):
    assert isinstance(scan_tables(html), list)
    assert isinstance(scan_options(html, "C1"), list)


def test_parses_large_page_without_truncation():
    (table,) = scan_tables(
        "<table>" + "".join(f"<tr><td>{number}" for number in range(100_000))
    )
    assert len(table) == 100_000 and table[-1] == ["99999"]


def test_scan_options_reads_only_first_matching_select():
    html = """<!-- <select name="C1"><option value="NO">x</select> --><select name="c1"><option value="NO">x</select>
        <SELECT NAME=C1><option>None<OPTION VALUE=EUR>Euro &amp; co</option>ignored<option value='A&amp;B'>Two</SELECT>
        <select name="C1"><option value="NO">x</select>"""
    assert scan_options(html, "C1") == [
        (None, "None"),
        ("EUR", "Euro & co"),
        ("A&B", "Two"),
    ]
