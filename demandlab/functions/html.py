"""A forgiving element index over one HTML page, built on ``html.parser``.

This is the per-page helper that Spark tasks call inside ``mapInPandas``; all
grouping, joining and pairing of what it finds happens in Spark.  It keeps, for
every element, its tag, attributes, parent and the span of page text inside it.
Script and style contents are not text and hold no elements.  Unclosed or
stray tags never stop a page: an end tag closes the nearest open element of
that name, table cells and rows close their open siblings, and everything
still open is closed at the end of the page.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}
RAW_TEXT = {"script", "style"}
# An opening tag closes these open elements first (HTML's implied end tags).
IMPLIED_CLOSE = {
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr", "td", "th"}, {"tbody", "thead", "tfoot", "table"}),
    "tbody": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "thead": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "tfoot": ({"tbody", "thead", "tfoot", "tr", "td", "th"}, {"table"}),
    "p": ({"p"}, {"div", "td", "th", "li", "body", "table"}),
    "li": ({"li"}, {"ul", "ol"}),
}

_WS = re.compile(r"^[\s\u00a0\u3000\ufeff]+|[\s\u00a0\u3000\ufeff]+$")


def clean_text(text: str | None) -> str | None:
    """Remove no-break spaces and trim surrounding white space (line breaks, tabs)."""
    if text is None:
        return None
    return _WS.sub("", text.replace("\u00a0", ""))


@dataclass
class Element:
    tag: str
    attrs: dict
    parent: int
    start: int
    end: int = -1
    children: list = field(default_factory=list)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class PageIndex(HTMLParser):
    """Parse a page into a flat list of :class:`Element` in document order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.chunks: list[str] = []
        self.stack: list[int] = []
        self._raw = 0
        try:
            self.feed(html or "")
            self.close()
        except Exception:
            pass
        while self.stack:
            self._pop()

    # -- parser callbacks -------------------------------------------------
    def handle_starttag(self, tag, attrs):
        if self._raw:
            return
        rule = IMPLIED_CLOSE.get(tag)
        if rule:
            closes, boundary = rule
            # Close the outermost such element up to the boundary, with all that is open inside it.
            keep = len(self.stack)
            for depth in range(len(self.stack) - 1, -1, -1):
                top = self.elements[self.stack[depth]].tag
                if top in boundary:
                    break
                if top in closes:
                    keep = depth
            while len(self.stack) > keep:
                self._pop()
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs},
                     self.stack[-1] if self.stack else -1, len(self.chunks))
        self.elements.append(el)
        idx = len(self.elements) - 1
        if el.parent >= 0:
            self.elements[el.parent].children.append(idx)
        if tag in VOID:
            el.end = len(self.chunks)
            return
        self.stack.append(idx)
        if tag in RAW_TEXT:
            self._raw += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack and self.elements[self.stack[-1]].tag == tag:
            self._pop()

    def handle_endtag(self, tag):
        open_tags = [self.elements[i].tag for i in self.stack]
        if tag not in open_tags:
            return
        if self._raw and tag not in RAW_TEXT:
            return
        while self.stack:
            if self._pop() == tag:
                break

    def handle_data(self, data):
        if not self._raw:
            self.chunks.append(data)

    # -- helpers ----------------------------------------------------------
    def _pop(self) -> str:
        idx = self.stack.pop()
        el = self.elements[idx]
        el.end = len(self.chunks)
        if el.tag in RAW_TEXT:
            self._raw = max(0, self._raw - 1)
        return el.tag

    def text(self, idx: int) -> str:
        el = self.elements[idx]
        return "".join(self.chunks[el.start : el.end])

    def ancestors(self, idx: int):
        p = self.elements[idx].parent
        while p >= 0:
            yield p
            p = self.elements[p].parent

    def select(self, tag: str | None, cls: str | None) -> list[int]:
        """Elements matching ``tag.class`` (either part optional), in page order."""
        out = []
        for i, el in enumerate(self.elements):
            if tag and el.tag != tag:
                continue
            if cls and cls not in el.classes():
                continue
            out.append(i)
        return out


def parse_path(path: str) -> list[tuple[str, int | None]]:
    """``table/tr[3]/td`` -> steps of tag and 1-based position, or None for all."""
    steps = []
    for step in path.split("/"):
        tag, _, position = step.partition("[")
        steps.append((tag.strip().lower(), int(position.rstrip("] ")) if position else None))
    return steps


def follow_path(page: PageIndex, start_id: str, path: str) -> list[int]:
    """Elements reached from every element with this id, step by step to children of a tag, in page order."""
    here = {i for i, el in enumerate(page.elements) if el.attrs.get("id") == start_id}
    for tag, position in parse_path(path):
        reached: set[int] = set()
        for i in here:
            same = [c for c in page.elements[i].children if page.elements[c].tag == tag]
            reached.update(same if position is None else same[position - 1 : position])
        here = reached
    return sorted(here)


def parse_selector(selector: str) -> tuple[str | None, str | None, str | None]:
    """``tag.class`` or ``tag.class@attr`` -> (tag, class, attribute or None for text)."""
    attr = None
    if "@" in selector:
        selector, attr = selector.split("@", 1)
    tag, _, cls = selector.partition(".")
    return tag or None, cls or None, attr


def select_values(page: PageIndex, selector: str) -> list[str | None]:
    """Cleaned text, or the raw attribute value, of every element ``selector`` matches."""
    tag, cls, attr = parse_selector(selector)
    out = []
    for i in page.select(tag, cls):
        if attr is None:
            out.append(clean_text(page.text(i)))
        else:
            out.append(page.elements[i].attrs.get(attr))
    return out


def table_cells(page: PageIndex) -> list[tuple]:
    """(table_no, tbody_no, row_no, col_no, text) for every td/th of the page."""
    table_no: dict[int, int] = {}
    tbody_no: dict[int, int] = {}
    for i, el in enumerate(page.elements):
        if el.tag == "table":
            table_no[i] = len(table_no)
        elif el.tag == "tbody":
            tbody_no[i] = len(tbody_no)
    row_pos: dict[int, int] = {}
    rows_in_section: dict[int, int] = {}
    cells_in_row: dict[int, int] = {}
    out = []
    for i, el in enumerate(page.elements):
        if el.tag == "tr":
            section = next(
                (a for a in page.ancestors(i)
                 if page.elements[a].tag in ("tbody", "thead", "tfoot", "table")),
                -1,
            )
            row_pos[i] = rows_in_section.get(section, 0)
            rows_in_section[section] = row_pos[i] + 1
        elif el.tag in ("td", "th"):
            tr = next((a for a in page.ancestors(i) if page.elements[a].tag == "tr"), -1)
            table = next((a for a in page.ancestors(i) if page.elements[a].tag == "table"), -1)
            if tr < 0 or table < 0:
                continue
            body = None
            for a in page.ancestors(tr):
                tag = page.elements[a].tag
                if tag == "tbody":
                    body = tbody_no[a]
                    break
                if tag in ("thead", "tfoot", "table"):
                    break
            col = cells_in_row.get(tr, 0)
            cells_in_row[tr] = col + 1
            out.append((table_no[table], body, row_pos.get(tr, 0), col, clean_text(page.text(i))))
    return out


def board_lists(page: PageIndex) -> dict[str, list]:
    """Parallel lists of a board list page, in page order.

    Titles are ``.article`` elements (with their link and whether they sit in
    a pinned ``tr.board-notice`` row), writers are ``td.p-nick`` and dates
    ``td.td_date``; a date loses one trailing ``.``.  The lists are paired by
    position afterwards, so a page whose last posts lack a writer or date
    cell gives shorter lists.
    """
    titles = page.select(None, "article")
    dates = []
    for d in select_values(page, "td.td_date"):
        dates.append(d[:-1] if d is not None and d.endswith(".") else d)
    return {
        "titles": [clean_text(page.text(i)) for i in titles],
        "hrefs": [page.elements[i].attrs.get("href") for i in titles],
        "notices": [
            any(
                page.elements[a].tag == "tr" and "board-notice" in page.elements[a].classes()
                for a in page.ancestors(i)
            )
            for i in titles
        ],
        "writers": select_values(page, "td.p-nick"),
        "dates": dates,
    }


def board_rows(page: PageIndex) -> list[tuple]:
    """Posts of one page as (post_no, title, writer, date, href, notice), paired by position."""
    lists = board_lists(page)
    out = []
    for n, title in enumerate(lists["titles"]):
        writers, dates = lists["writers"], lists["dates"]
        out.append(
            (
                n + 1,
                title,
                writers[n] if n < len(writers) else None,
                dates[n] if n < len(dates) else None,
                lists["hrefs"][n],
                lists["notices"][n],
            )
        )
    return out
