"""Scanning an HTML page for table cells and select options. This is the only parsing step that runs in Python."""

import re
from collections.abc import Iterator
from html import unescape

from priceflow.functions.text import WHITE_SPACE

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (script|style)(?=[\s/>]) {_ATTRIBUTE_LIST_PATTERN} .*? (?:</\1(?=[\s/>])[^>]*+>? | \Z)
      | (/?[a-z][^\s/>]*+) ({_ATTRIBUTE_LIST_PATTERN}) >?
      | !-- (?:-?> | .*?(?:--!?> | \Z))
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

_ROW_END_TAGS = frozenset(
    {"/tr", "caption", "thead", "/thead", "tbody", "/tbody", "tfoot", "/tfoot"}
)
_OPTION_END_TAGS = frozenset({"/option", "optgroup", "/optgroup"})


def _decode(text: str) -> str:
    """Decode HTML character references. Return the text unchanged if one is too long for Python to parse."""
    try:
        return unescape(text)
    except ValueError:
        return text


def _tokenize_html(html: str) -> Iterator[tuple[str, str | None, str | None]]:
    """Split HTML into (preceding text, tag, attributes) tokens.

    End tags start with a slash. The tag is None for comments, scripts, styles and the end of the page.
    """
    parts = [*_MARKUP_PATTERN.split(html), None, None, None]
    return zip(parts[0::4], [tag and tag.lower() for tag in parts[2::4]], parts[3::4])


def _get_attribute(attributes: str, attr_name: str) -> str | None:
    values = (
        "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        if name.lower() == attr_name
    )
    return next(map(_decode, values), None)


def scan_tables(html: str) -> list[list[list[str]]]:
    """Return cell text nested by table and row, with tables in document order.

    Rows, cells and text belong to their innermost table only. Omitted end tags are implied.
    """
    # End tags implied by the next tag make up a third of all tags and are cheaper to strip than to tokenize.
    html = html.replace("</td><td>", "<td>").replace("</td></tr>", "</tr>")
    tables, table_stack = [], []
    rows = row = cell = None
    for text, tag, _ in _tokenize_html(html):
        if (
            text
            and cell is not None
            and (
                fragment := (_decode(text) if "&" in text else text).strip(WHITE_SPACE)
            )
        ):
            cell.append(fragment)
        if tag == "table":
            table_stack.append((rows, row, cell))
            rows, row, cell = [], None, None
            tables.append(rows)
        elif rows is None:
            continue
        elif tag in {"td", "th"}:
            if row is None:
                rows.append(row := [])
            row.append(cell := [])
        elif tag in {"/td", "/th"}:
            cell = None
        elif tag == "tr":
            rows.append(row := [])
            cell = None
        elif tag in _ROW_END_TAGS:
            row = cell = None
        elif tag == "/table":
            rows, row, cell = table_stack.pop()
    return [[list(map(" ".join, cells)) for cells in table] for table in tables]


def scan_options(html: str, select_name: str) -> list[tuple[str | None, str]]:
    """Return the (value, text) of each option in the first select element named `select_name`."""
    tokens = _tokenize_html(html)
    if not any(
        tag == "select" and _get_attribute(attrs, "name") == select_name
        for _, tag, attrs in tokens
    ):
        return []
    options, fragments = [], None
    for text, tag, attributes in tokens:
        if fragments is not None:
            fragments.append(_decode(text))
        if tag == "option":
            options.append((_get_attribute(attributes, "value"), fragments := []))
        elif tag in _OPTION_END_TAGS:
            fragments = None
        elif tag in ("/select", "select"):
            break
    return [(value, "".join(texts)) for value, texts in options]
