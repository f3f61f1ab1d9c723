"""Visible text of HTML pages, laid out as a reader would see it.

Tags open and close elements as a browser would have it: a list item ends the
one before, a block ends an open paragraph, a cell ends a cell. Scripts, styles,
the head and whatever is marked hidden are left out; all else is kept, with the
texts that drawings show, one after the other. Blocks
stand on lines of their own, paragraphs and headings apart, list items have
their marks and depth, and table cells are aligned in columns.

Defined cases: a null or empty page gives an empty text; markup that isn't
closed ends with the page; repeated rows are rendered row by row; an empty table
gives an empty result; other columns of the input are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head title script style template noscript datalist iframe object".split())
#: What a drawing doesn't show where it stands, and the elements whose text it shows.
UNDRAWN = set("clippath defs desc marker mask metadata pattern symbol".split())
DRAWN = ("text", "foreignobject")
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
#: What can stand in a head; any other tag or text ends one that is still open.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
BLOCKS = SPACED | set(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer form header "
    "html legend li main menu nav search section summary tr".split()
)
#: What an opening tag closes, and the elements that shield what lies around them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}), "option": ({"option"}, {"select"}),
    **{x: ({"tr", "td", "th", "thead", "tbody", "tfoot", "caption"}, {"table"}) for x in ("thead", "tbody", "tfoot")},
}
#: Cells wider than this don't widen their column.
WIDEST_CELL = 60
_GAPS = re.compile(r"[ \t\n\r\f]+")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.I)


@dataclass
class Flow:
    """Finished lines, and the line that text runs into."""

    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    depth: int = 0
    mark: str = ""

    def text(self, data: str, kept: bool = False) -> None:
        if kept:
            first, *more = data.split("\n")
            self.line.append(first)
            for x in more:
                self.end_line(kept=True)
                self.line.append(x)
            return
        data = _GAPS.sub(" ", data)
        if not self.line or self.line[-1].endswith(" "):
            data = data.lstrip(" ")
        if data:
            self.line.append(data)

    def end_line(self, apart: bool = False, kept: bool = False) -> None:
        text = "".join(self.line).rstrip()
        if text or kept:
            indent = "  " * self.depth
            self.lines.append(f"{indent[:-2]}{self.mark}{text}" if self.mark else indent + text)
            self.mark = ""
        self.line = []
        if apart and self.lines and self.lines[-1]:
            self.lines.append("")

    def all(self) -> str:
        self.end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return "\n".join(self.lines)


@dataclass
class Element:
    tag: str
    hidden: bool
    items: int = 0
    numbered: bool = False
    rows: list[list[str]] = field(default_factory=list)


class Renderer(HTMLParser):
    """Builds the open part of the tree and writes what is closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = [Element("", False)]
        self.depths: Counter[str] = Counter()  # how many of each tag are open
        self.flows = [Flow()]
        self.verbatim = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close({"head"}, set())
        if self.depths["svg"] and tag in BLOCKS:
            self._close({"svg"}, {"foreignobject", "desc"})
        ends, shields = CLOSES.get(tag, (set(), set()))
        if tag in BLOCKS and tag not in ("html", "body"):
            ends, shields = ends | {"p"}, shields or {"table", "td", "th", "li", "button"}
        if ends:
            self._close(ends, shields)
        given = dict(attrs)
        hidden = (
            self.open[-1].hidden or tag in HIDDEN or "hidden" in given or bool(_UNSEEN.search(given.get("style") or ""))
        )
        if self.depths["svg"]:
            unseen = given.get("display") == "none" or given.get("visibility") in ("hidden", "collapse")
            hidden = hidden or tag in UNDRAWN or unseen
        flow = self.flows[-1]
        if not hidden:
            if tag == "br":
                flow.end_line(kept=True)
            elif tag in BLOCKS:
                inner = len(self.open) > 1 and tag in ("ul", "ol") and flow.depth
                flow.end_line(apart=tag in SPACED and not inner)
            if tag == "text" and self.depths["svg"]:
                flow.text(" ")
            elif tag == "li":
                around = self._innermost("ul", "ol", "menu") or self.open[0]
                around.items += 1
                flow.mark = f"{around.items}. " if around.numbered else "- "
            elif tag in ("ul", "ol"):
                flow.depth += 1
            elif tag == "pre":
                self.verbatim += 1
            elif tag in ("td", "th"):
                self.flows.append(Flow())
            elif tag == "tr" and (table := self._innermost("table")):
                table.rows.append([])
        if tag not in VOID:
            self.open.append(Element(tag, hidden, numbered=tag == "ol"))
            self.depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID:
            return
        self._close({tag}, {"table"} if tag not in ("table", "body", "html") else set(), through=True)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and _GAPS.sub("", data):
            self._close({"head"}, set())
        undrawn = self.depths["svg"] and not any(self.depths[t] for t in DRAWN)
        if not self.open[-1].hidden and not undrawn:
            self.flows[-1].text(data, kept=self.verbatim > 0)

    def _innermost(self, *tags: str) -> Element | None:
        if not any(self.depths[t] for t in tags):
            return None
        return next(x for x in reversed(self.open) if x.tag in tags)

    def _close(self, tags: set[str], shields: set[str], through: bool = False) -> None:
        """Close the innermost open element of ``tags`` that no shield encloses,
        with all inside it; without ``through``, all such elements."""
        at, left = None, sum(self.depths[t] for t in tags)
        for i in range(len(self.open) - 1, 0, -1):
            if not left or self.open[i].tag in shields - tags:
                break
            if self.open[i].tag in tags:
                at = i
                left = 0 if through else left - 1
        while at is not None and len(self.open) > at:
            self._leave(self.open.pop())

    def _leave(self, element: Element) -> None:
        tag = element.tag
        self.depths[tag] -= 1
        if element.hidden:
            return
        if tag in ("td", "th"):
            text = self.flows.pop().all()
            table = self._innermost("table")
            if table is None:
                self.flows[-1].text(text + " ")
            else:
                if not table.rows:
                    table.rows.append([])
                table.rows[-1].append(" ".join(text.split()))
            return
        flow = self.flows[-1]
        if tag == "text" and self.depths["svg"]:
            flow.text(" ")
        if tag == "table":
            flow.end_line()
            flow.lines += [" " * 2 * flow.depth + x for x in aligned(element.rows)]
        if tag in ("ul", "ol"):
            flow.end_line()
            flow.depth -= 1
            flow.mark = ""
        elif tag == "pre":
            self.verbatim -= 1
        if tag in BLOCKS:
            flow.end_line(apart=tag in SPACED and not (tag in ("ul", "ol") and flow.depth))

    def result(self) -> str:
        self.close()
        while len(self.open) > 1:
            self._leave(self.open.pop())
        return self.flows[0].all()


def aligned(rows: list[list[str]]) -> list[str]:
    """Rows of cells as lines, each column as wide as its widest ordinary cell."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            if len(cell) <= WIDEST_CELL:
                widths[i] = max(widths[i], len(cell))
    lines = ("  ".join(c.ljust(w) for c, w in zip(row, widths, strict=False)).rstrip() for row in rows)
    return [x for x in lines if x]


def visible_text(html: str | None) -> str:
    renderer = Renderer()
    renderer.feed(html or "")
    return renderer.result()


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id`` and ``text`` for every row of ``pages`` (page_id, html)."""

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [visible_text(x.as_py()) for x in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], pa.array(texts, pa.string())], names=["page_id", "text"])

    return pages.select(F.col("page_id").cast("long"), "html").mapInArrow(render, "page_id long, text string")
