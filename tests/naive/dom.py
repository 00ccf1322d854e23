"""A minimal DOM built with the standard library's HTML tokenizer."""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}
CELLS = {"td", "th"}
SECTIONS = {"thead", "tbody", "tfoot"}
# Maps each start tag to the open elements it implicitly closes within the same table.
IMPLIED_END_TAGS = {
    **dict.fromkeys(CELLS, CELLS),
    "tr": CELLS | {"tr"},
    **dict.fromkeys(SECTIONS, CELLS | {"tr"} | SECTIONS),
}


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict
    start: int = 0
    content_start: int = 0
    content_end: int | None = None
    end: int | None = None
    children: list = field(default_factory=list)

    def elements(self, *tags):
        return [
            c
            for c in self.children
            if isinstance(c, Element) and (not tags or c.tag in tags)
        ]

    def descendants(self):
        for child in self.elements():
            yield child
            yield from child.descendants()

    def text(self):
        return "".join(c.text() if isinstance(c, Element) else c for c in self.children)

    def classes(self):
        return self.attributes.get("class", "").split()

    def is_decoration(self):
        return self.tag == "tr" and bool({"over_header", "thead"} & set(self.classes()))

    def matches(self, selector):
        tag, element_id, class_name = re.fullmatch(
            r"(\w*)(?:#([\w-]+))?(?:\.([\w-]+))?", selector
        ).groups()
        return (
            tag in ("", self.tag)
            and element_id in (None, self.attributes.get("id"))
            and class_name in (None, *self.classes())
        )


class _TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.html = html
        self.line_starts = [0, *(match.end() for match in re.finditer("\n", html))]
        self.open = [Element("", {})]

    def here(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def close_from(self, depth, end):
        for element in self.open[depth:]:
            element.content_end = element.end = self.here()
        self.open[depth].end = end
        del self.open[depth:]

    def handle_starttag(self, tag, attrs):
        table_depth = max(
            (i for i, e in enumerate(self.open) if e.tag == "table"), default=0
        )
        depths_to_close = [
            i
            for i, e in enumerate(self.open)
            if i > table_depth and e.tag in IMPLIED_END_TAGS.get(tag, ())
        ]
        if depths_to_close:
            self.close_from(depths_to_close[0], self.here())
        attributes = {name: value or "" for name, value in reversed(attrs)}
        element = Element(
            tag, attributes, self.here(), self.here() + len(self.get_starttag_text())
        )
        self.open[-1].children.append(element)
        if tag in VOID_TAGS:
            element.content_end = element.end = element.content_start
        else:
            self.open.append(element)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        depths = [i for i, element in enumerate(self.open) if element.tag == tag]
        if depths:
            self.close_from(depths[-1], self.html.index(">", self.here()) + 1)

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


@lru_cache(maxsize=1024)
def parse(html):
    builder = _TreeBuilder(html or "")
    builder.feed(builder.html)
    builder.close()
    return builder.open[0]


def inner_html(html, selector):
    matches = [parse(html)]
    for part in selector.split():
        matches = [
            e for ancestor in matches for e in ancestor.descendants() if e.matches(part)
        ]
    first_match = min(matches, key=lambda element: element.start, default=None)
    return first_match and html[first_match.content_start : first_match.content_end]


def hrefs(html):
    anchors = (e for e in parse(html).descendants() if e.tag == "a")
    return [
        anchor.attributes["href"] for anchor in anchors if "href" in anchor.attributes
    ]


def strip_decoration(html):
    """Remove decorative header rows and return ``(removed row count, cleaned HTML)``."""
    fragments, position, removed_count = [], 0, 0
    for element in parse(html).descendants():
        if element.is_decoration() and element.start >= position:
            fragments.append(html[position : element.start])
            position = element.end or len(html)
            removed_count = removed_count + 1
    return removed_count, html and "".join(fragments) + html[position:]


@lru_cache(maxsize=4096)
def grids(html, with_footer=True):
    """Return ``(header, rows)`` for each table, keyed by table ID."""
    elements_by_id = {}
    for element in parse(html).descendants():
        elements_by_id.setdefault(element.attributes.get("id"), element)
    return {
        element_id: _extract_grid(e, with_footer)
        for element_id, e in elements_by_id.items()
        if element_id and e.tag == "table"
    }


def _extract_grid(table, with_footer):
    rows = {name: [] for name in SECTIONS}
    for child in table.elements("tr", *SECTIONS):
        is_direct_row = child.tag == "tr"
        section, section_rows = (
            ("tbody", [child]) if is_direct_row else (child.tag, child.elements("tr"))
        )
        rows[section] += [
            _cell_texts(row) for row in section_rows if not row.is_decoration()
        ]
    return (rows["thead"] or [[]])[-1], rows["tbody"] + rows["tfoot"] * with_footer


def _cell_texts(row):
    texts = []
    for cell in row.elements(*CELLS):
        colspan = cell.attributes.get("colspan", "")
        texts += [cell.text().strip()] * (
            max(1, int(colspan)) if colspan.isdigit() else 1
        )
    return texts
