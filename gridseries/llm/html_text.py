"""The visible text of web pages, laid out as a browser would show it.

A tree builder supplies the tags that HTML allows authors to leave out and skips what is not
shown.  Each element is laid out when it closes, so nesting may be of any depth: blocks get
lines of their own, paragraphs blank lines around them, list items their marks, and the
cells of a table line up in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never shown.
UNSEEN = frozenset("head script style template noscript iframe object svg canvas audio video datalist title".split())
# Blocks with a blank line before and after, and blocks without.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr fieldset".split())
PLAIN = frozenset("html body div section article header footer nav main aside address form li dt dd tr td th "
                  "caption figcaption details summary legend center".split())
HEAD_CONTENT = frozenset("base link meta title script style template noscript".split())
# Start tags that close an open element, and the elements beyond which they do not look.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "option": ({"option"}, {"select"}),
}
# No end tag reaches past these, but for their own.
WALLS = frozenset({"table", "td", "th"})
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
_INTEGER = re.compile(r"\s*([+-]?\d{1,9})")
# Lists indented further than this many characters stay at this depth.
MAX_INDENT = 100
# The widest and highest cells that browsers allow.
MAX_COLSPAN, MAX_ROWSPAN = 1000, 65534
_SPACES = re.compile(r"[ \t-\r]+")


def integer(value: str | None, default: int) -> int:
    """The number that an attribute starts with."""
    found = _INTEGER.match(value or "")
    return int(found[1]) if found else default


class Item(NamedTuple):
    """A list item: its mark and its lines, which are indented when the page is complete."""

    mark: str
    lines: list[str | Item]


class Cell(NamedTuple):
    """A table cell and how many columns and rows it covers."""

    text: str
    columns: int
    rows: int


class Block:
    """Lines of text; ``spaced`` asks for a blank line around them."""

    def __init__(self, lines: list[str | Item], spaced: bool):
        self.lines, self.spaced = lines, spaced


class Element:
    """An open element with what has been laid out inside it: strings and blocks.

    A hidden element is left out with all its content; in an invisible one, elements can be visible again.
    """

    def __init__(self, tag: str, hidden: bool = False, invisible: bool = False, keeps_space: bool = False,
                 number: int | None = None, columns: int = 1, rows: int = 1):
        self.tag, self.hidden, self.invisible, self.keeps_space = tag, hidden, invisible, keeps_space
        self.number, self.span = number, (columns, rows)
        self.parts: list[str | Block] = []
        self.rows: list[list[Cell]] = []  # of a table
        self.cells: list[Cell] = []  # of a table row

    def lines(self) -> list[str | Item]:
        """All parts below each other."""
        out: list[str | Item] = []
        inline: list[str] = []
        gap = False

        def flush() -> None:
            nonlocal gap
            text = "".join(inline)
            inline.clear()
            if not self.keeps_space:
                # Line ends stand for <br> here; white space of the source is single spaces.
                text = "\n".join(line.strip(" ") for line in re.sub(" +", " ", text).split("\n"))
            if text.strip():
                if gap and out:
                    out.append("")
                out.extend(text.strip("\n").split("\n"))
                gap = False

        for part in self.parts:
            if isinstance(part, str):
                inline.append(part)
                continue
            flush()
            if part.lines:
                if out and (gap or part.spaced):
                    out.append("")
                out.extend(part.lines)
                gap = part.spaced
        flush()
        return out


def indented(lines: list[str | Item]) -> list[str]:
    """Lines with the marks of list items, and their further lines indented below them."""
    out: list[str] = []
    waiting, mark = [(iter(lines), 0)], ""
    while waiting:
        rest, indent = waiting[-1]
        line = next(rest, None)
        if line is None:
            waiting.pop()
        elif isinstance(line, Item):
            waiting.append((iter(line.lines), indent + len(line.mark)))
            mark += line.mark
        elif line:
            out.append(" " * min(indent - len(mark), MAX_INDENT) + mark + line)
            mark = ""
        else:
            out.append("")
    return out


def placed(rows: list[list[Cell]]) -> list[list[tuple[int, Cell]]]:
    """Each row's cells with their columns, past the cells that reach down from rows above."""
    out = []
    above: list[tuple[int, int, int]] = []  # first column, column after the last, row after the last
    for number, row in enumerate(rows):
        above = sorted(taken for taken in above if taken[2] > number)
        column, passed, cells, reaching = 0, 0, [], []
        for cell in row:
            while passed < len(above) and above[passed][0] <= column:
                column = max(column, above[passed][1])
                passed += 1
            cells.append((column, cell))
            if cell.rows > 1:
                reaching.append((column, column + cell.columns, number + cell.rows))
            column += cell.columns
        above += reaching
        out.append(cells)
    return out


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Table rows with text, their columns padded to equal width."""
    grid = [[(column, cell) for column, cell in row if cell.text] for row in placed(rows)]
    widths: dict[int, int] = {}
    for row in grid:
        for i, (column, cell) in enumerate(row):
            # What stands last in its row, or covers several columns, widens none.
            width = len(cell.text) if i < len(row) - 1 and cell.columns == 1 else 0
            widths[column] = max(widths.get(column, 0), width)
    starts, place = {}, 0
    for column in sorted(widths):
        starts[column] = place
        place += widths[column] + 2 if widths[column] else 0
    lines = []
    for row in grid:
        line = ""
        for column, cell in row:
            line = (line + "  " if line else "").ljust(starts[column]) + cell.text
        lines.append(line)
    return [line for line in lines if line]


class PageReader(HTMLParser):
    """Builds and lays out the tree of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("html")]
        self.n_open = Counter()  # by tag

    def parse_marked_section(self, i, report=1):
        """Sections of other document types are comments in HTML."""
        return self.parse_bogus_comment(i)

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.n_open[element.tag] -= 1
            self._close(element, self.open[-1])

    def _open(self, element: Element) -> None:
        self.open.append(element)
        self.n_open[element.tag] += 1

    def _close(self, element: Element, parent: Element) -> None:
        tag = element.tag
        if element.hidden:
            return
        if tag in ("td", "th") and parent.tag == "tr":
            text = " ".join(line.strip() for line in indented(element.lines()) if line)
            parent.cells.append(Cell(text, *element.span))
        elif tag == "tr":
            if self.n_open["table"]:
                next(e for e in reversed(self.open) if e.tag == "table").rows.append(element.cells)
            else:
                parent.parts.append(Block(aligned([element.cells]), False))
            parent.parts += element.parts
        elif tag == "table":
            parent.parts.append(Block(element.lines() + aligned(element.rows), True))
        elif tag == "li":
            mark = "- " if element.number is None else f"{element.number}. "
            lines = element.lines()
            parent.parts.append(Block([Item(mark, lines)] if lines else [], False))
        elif tag == "option":
            parent.parts += [" ", *element.parts, " "]
        elif tag in SPACED or tag in PLAIN:
            # Lists inside an item follow its text without a blank line.
            nested = tag in ("ul", "ol") and self.n_open["li"] > 0
            parent.parts.append(Block(element.lines(), tag in SPACED and not nested))
        else:
            parent.parts += element.parts

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.n_open["head"] and tag not in HEAD_CONTENT:
            self._close_to(next(i for i, e in enumerate(self.open) if e.tag == "head"))
        elif (tag in SPACED or tag in PLAIN) and self.n_open["p"]:
            tags = [e.tag for e in self.open]
            last = len(tags) - 1 - tags[::-1].index("p")
            if not WALLS.intersection(tags[last:]):
                self._close_to(last)
        if tag in CLOSES and any(self.n_open[closed] for closed in CLOSES[tag][0]):
            closed, ends = CLOSES[tag]
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in ends:
                    break
                if self.open[depth].tag in closed:
                    self._close_to(depth)
                    break
        parent = self.open[-1]
        if tag in ("td", "th") and parent.tag in ("table", "thead", "tbody", "tfoot"):
            self._open(parent := Element("tr", parent.hidden, parent.invisible, parent.keeps_space))
        if tag == "br":
            parent.parts.append("\n")
        elif tag == "hr" and not (parent.hidden or parent.invisible):
            parent.parts.append(Block(["---"], True))
        if tag in VOID or tag == "html":
            return
        values = dict(attrs)
        style = values.get("style") or ""
        hidden = parent.hidden or tag in UNSEEN or "hidden" in values or bool(_NOT_SHOWN.search(style))
        visibility = _VISIBILITY.findall(style)
        invisible = visibility[-1].lower() != "visible" if visibility else parent.invisible
        number, columns, rows = None, 1, 1
        if tag == "ol":
            number = integer(values.get("start"), 1) - 1  # that of the latest item
        elif tag == "li" and parent.tag == "ol":
            number = parent.number = integer(values.get("value"), parent.number + 1)
        elif tag in ("td", "th"):
            columns = min(max(integer(values.get("colspan"), 1), 1), MAX_COLSPAN)
            rows = min(max(integer(values.get("rowspan"), 1), 0), MAX_ROWSPAN) or MAX_ROWSPAN  # 0: all rows below
        self._open(Element(tag, hidden, invisible, parent.keeps_space or tag in ("pre", "textarea"), number, columns, rows))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """The slash in <div/> means nothing in HTML."""
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.n_open[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._close_to(depth)
                return
            if self.open[depth].tag in WALLS and tag not in ("table", "tr", "tbody", "thead", "tfoot"):
                return

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not (element.hidden or element.invisible):
            element.parts.append(data if element.keeps_space else _SPACES.sub(" ", data))

    def text(self) -> str:
        self.close()
        self._close_to(1)
        return "\n".join(indented(self.open[0].lines()))


def visible_text(html: str | None) -> str:
    """The text that a browser shows for ``html``; empty for null."""
    reader = PageReader()
    reader.feed(html or "")
    return reader.text()


def extract_text(pages: DataFrame, id_col: str = "page_id", html: str = "html") -> DataFrame:
    """``id_col`` and ``text``, one row per page; damaged markup gives what can be read of it.

    A null or empty page has an empty text.  Repeated rows, and rows without an id, give a row
    each, and an empty table gives an empty one.
    """
    @F.pandas_udf("string")
    def render(column: pd.Series) -> pd.Series:
        return column.map(visible_text, na_action=None)

    return pages.select(id_col, render(F.coalesce(html, F.lit(""))).alias("text"))
