"""Visible text of HTML pages, laid out as a reader sees it.

A tree builder closes elements that HTML lets authors leave open. Elements that
a browser doesn't show are left out. The rest is rendered in blocks: paragraphs
and headings stand apart, list items carry their marker and indentation, and
table cells are padded so that columns line up.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Generator, Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField

from .tables import replace_column

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset(
    "script style template noscript head title iframe object audio video canvas datalist"
    " desc metadata defs symbol clippath marker mask pattern".split()  # of drawings, whose other text is visible
)
#: Blocks with an empty line before and after them.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr fieldset".split())
BLOCKS = SPACED | frozenset(
    "html body div article section nav header footer main aside address li dt dd tr thead tbody tfoot caption form details summary"
    " figcaption legend option optgroup center text".split()
)
#: An opening tag closes open elements of these kinds, up to the nearest of the second kinds.
IMPLIED_ENDS = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "tr": ("tr td th caption colgroup", "table"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "thead": ("thead tbody tfoot tr td th caption colgroup", "table"),
    "tbody": ("thead tbody tfoot tr td th caption colgroup", "table"),
    "tfoot": ("thead tbody tfoot tr td th caption colgroup", "table"),
    "option": ("option", "select datalist"),
    "optgroup": ("option optgroup", "select"),
    "body": ("head", "html"),
}
IMPLIED_ENDS = {tag: (frozenset(ends.split()), frozenset(within.split())) for tag, (ends, within) in IMPLIED_ENDS.items()}
#: What a head may hold; any other tag, and text, ends an open head.
HEAD_CONTENT = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
#: Elements whose content an open paragraph outside of them doesn't reach.
_SCOPES = frozenset("table td th caption button svg html".split())
_CELLS = ("td", "th", "table")
#: Lists, quotes and tables inside so many others keep their lines and markers, but are not indented or aligned further.
MAX_NESTING = 200

#: Columns and rows that one cell may span, as in browsers.
MAX_COLSPAN, MAX_ROWSPAN = 1000, 65534

_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(hidden|collapse)", re.IGNORECASE)
_SPACE = re.compile(r"[ \t\n\r\f]+")


class Element:
    """A tag with its attributes and its children, which are elements and strings."""

    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes, self.children = tag, attributes, []

    def visible(self) -> bool:
        a = self.attributes
        return not (self.tag in HIDDEN or "hidden" in a or _INVISIBLE.search(a.get("style") or ""))

    def shown(self) -> list[Element | str]:
        """The children, of which closed details show their summary only."""
        if self.tag != "details" or "open" in self.attributes:
            return self.children
        return [child for child in self.children if isinstance(child, Element) and child.tag == "summary"][:1]


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, closing what its tags imply."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.places: dict[str, list[int]] = defaultdict(list, html=[0])  # of the open elements of each tag

    def _last(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element of ``tags``; 0 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def _cut(self, place: int) -> None:
        """Close the open element at a place and all inside it."""
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def _close(self, tags: frozenset[str], within: frozenset[str]) -> None:
        """Close the outermost open element of ``tags`` inside the nearest one of ``within``."""
        found = [at for tag in tags if (at := self.places.get(tag))]
        if not found:
            return
        limit = self._last(within)
        inside = [at[i] for at in found if (i := bisect_right(at, limit)) < len(at)]
        if inside:
            self._cut(min(inside))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if self.open[-1].tag == "head":
            if tag == "head":
                return
            if tag not in HEAD_CONTENT:
                self._cut(len(self.open) - 1)
        if tag in BLOCKS and tag not in ("tr", "td", "th", "thead", "tbody", "tfoot", "caption"):
            self._close(frozenset(["p"]), _SCOPES)
        if tag in IMPLIED_ENDS:
            self._close(*IMPLIED_ENDS[tag])
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self.open[-1].tag == tag and len(self.open) > 1:
            self._cut(len(self.open) - 1)
            return
        place = self._last([tag])
        if tag not in ("tr", "thead", "tbody", "tfoot", "table") and self._last(_CELLS) > place:
            return  # an end tag inside a cell doesn't close what surrounds the table
        if place:
            self._cut(place)

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip(" \t\n\r\f"):
            self._cut(len(self.open) - 1)
        self.open[-1].children.append(data)


def width(text: str) -> int:
    """Columns that a text takes in a fixed-width font."""
    if text.isascii():
        return len(text)
    return sum(0 if unicodedata.combining(c) else 1 + (unicodedata.east_asian_width(c) in "WF") for c in text)


class Layout:
    """Lines of text; white space collapses, and empty lines never pile up."""

    def __init__(self, nesting: int = 0):
        self.nesting = nesting  # layouts around this one
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False  # a blank stands before the next text of this line
        self.spaced = False  # an empty line stands before the next line

    def text(self, data: str) -> None:
        words = _SPACE.sub(" ", data)
        if words.startswith(" "):
            self.gap = True
        if body := words.strip(" "):
            if self.gap and self.line:
                self.line.append(" ")
            self.line.append(body)
            self.gap = words.endswith(" ")

    def end_line(self, keep_empty: bool = False) -> None:
        if self.line or keep_empty:
            self.put(["".join(self.line)])
        self.line, self.gap = [], False

    def put(self, lines: list[str]) -> None:
        if self.spaced and self.lines:
            self.lines.append("")
        self.lines += lines
        self.spaced = False


def finished(step: Generator) -> object:
    """The result of a generator that yields further generators and is sent their results, as calls at any depth."""
    steps, result = [step], None
    while steps:
        try:
            steps.append(steps[-1].send(result))
            result = None
        except StopIteration as end:
            steps.pop()
            result = end.value
    return result


def render(element: Element, out: Layout) -> Generator:
    """Add the visible content of an element to a layout."""
    entered = [(element, iter(element.shown()), False)]  # with whether it is a block of its own
    numbers = [_start(element)]
    while entered:
        parent, children, block = entered[-1]
        for child in children:
            if isinstance(child, str):
                out.text(child)
            elif not child.visible():
                continue
            elif child.tag == "br":
                out.end_line(keep_empty=True)
            elif child.tag == "wbr":
                continue
            elif child.tag == "input":
                shown = (child.attributes.get("type") or "text").lower() in ("button", "submit", "reset", "text")
                out.text(f" {child.attributes.get('value') or ''} " if shown else "")
            elif child.tag in BLOCKS:
                out.end_line()
                spaced = child.tag in SPACED and parent.tag != "li"
                out.spaced |= spaced
                marker = ""
                if child.tag in ("li", "dd", "blockquote"):
                    marker = "  "
                    if child.tag == "li":
                        marker = "- " if numbers[-1] is None else f"{numbers[-1]}. "
                        numbers[-1] = None if numbers[-1] is None else numbers[-1] + 1
                if child.tag == "pre":
                    out.put(_raw(child).strip("\n").split("\n"))
                elif out.nesting < MAX_NESTING and child.tag == "table":
                    out.put((yield table(child, out.nesting + 1)))
                elif out.nesting < MAX_NESTING and marker:
                    if lines := (yield laid_out(child, out.nesting + 1)):
                        out.put([marker + lines[0], *(" " * len(marker) + line if line else "" for line in lines[1:])])
                else:
                    if marker:
                        out.text(marker)
                    entered.append((child, iter(child.shown()), True))
                    numbers.append(_start(child))
                    break
                out.spaced |= spaced
            else:
                entered.append((child, iter(child.shown()), False))
                numbers.append(None)
                break
        else:
            entered.pop()
            numbers.pop()
            if block:
                out.end_line()
                out.spaced |= parent.tag in SPACED and entered[-1][0].tag != "li"


def _start(element: Element) -> int | None:
    """The number of an ordered list's first item; None for other elements."""
    if element.tag != "ol":
        return None
    start = element.attributes.get("start") or ""
    return int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1


def _raw(element: Element) -> str:
    parts, rest = [], element.children[::-1]
    while rest:
        child = rest.pop()
        if isinstance(child, str):
            parts.append(child)
        elif child.tag == "br":
            parts.append("\n")
        elif child.visible():
            rest += reversed(child.shown())
    return "".join(parts).replace("\r\n", "\n")


def laid_out(element: Element, nesting: int = 0) -> Generator:
    """The lines of an element in a layout of its own."""
    out = Layout(nesting)
    yield render(element, out)
    out.end_line()
    return out.lines


class Grid:
    """The cells of a table by row and column, leaving free what taller cells above take."""

    def __init__(self):
        self.rows: list[list[tuple[int, list[str]]]] = []
        self.tall: list[tuple[int, int, int]] = []  # first column, the one after the last, and the last row
        self.column = 0  # the next one of this row
        self.above: Iterator[tuple[int, int, int]] = iter(())
        self.next_taken: tuple[int, int, int] | None = None

    def start_row(self) -> None:
        self.rows.append([])
        self.column = 0
        self.tall = sorted(taken for taken in self.tall if taken[2] >= len(self.rows) - 1)
        self.above = iter(self.tall.copy())
        self.next_taken = next(self.above, None)

    def end_section(self) -> None:
        """Cells don't reach beyond the rows of their head, body or foot."""
        self.tall = []

    def add(self, lines: list[str], columns: int, rows: int) -> None:
        """Put a cell into the next free column. No ``rows`` reach to the end of the section."""
        while self.next_taken and self.next_taken[0] <= self.column:
            self.column = max(self.column, self.next_taken[1])
            self.next_taken = next(self.above, None)
        self.rows[-1].append((self.column, lines))
        first, self.column = self.column, self.column + columns
        if rows != 1:
            last = len(self.rows) + (rows or MAX_ROWSPAN) - 2
            if self.tall and self.tall[-1][1:] == (first, last):  # one entry for neighbours of the same height
                first = self.tall.pop()[0]
            self.tall.append((first, self.column, last))

    def lines(self) -> list[str]:
        """All rows, with the cells of a column below each other. Columns in which no cell begins take no room."""
        widths: dict[int, int] = {}
        for row in self.rows:
            for i, (column, cell) in enumerate(row):
                own = max(map(width, cell)) if i + 1 < len(row) else 0  # nothing follows a last cell
                widths[column] = max(widths.get(column, 0), own)
        places, place = {}, 0
        for column in sorted(widths):
            places[column] = place
            place += widths[column] + 2
        lines = []
        for row in self.rows:
            for k in range(max((len(cell) for _, cell in row), default=0)):
                parts, end = [], 0
                for column, cell in row:
                    if k < len(cell) and cell[k]:
                        parts += [" " * (places[column] - end), cell[k]]
                        end = places[column] + width(cell[k])
                lines.append("".join(parts).rstrip())
        return lines


def _span(cell: Element, name: str, most: int) -> int:
    value = (cell.attributes.get(name) or "").strip()
    return min(int(value), most) if re.fullmatch("[0-9]{1,9}", value) else 1


def table(element: Element, nesting: int) -> Generator:
    """The lines of a table: its other content first, then its rows with aligned cells."""
    grid, above = Grid(), Element("div", {})

    def collect(parent: Element) -> Generator:
        in_row = parent.tag == "tr"
        for child in parent.children:
            if isinstance(child, str) or child.tag not in ("thead", "tbody", "tfoot", "tr", "td", "th", "colgroup"):
                above.children.append(child)
            elif not child.visible():
                continue
            elif child.tag in ("td", "th"):
                if not in_row:  # cells outside a row imply one
                    grid.start_row()
                    in_row = True
                lines = (yield laid_out(child, nesting)) or [""]
                grid.add(lines, max(1, _span(child, "colspan", MAX_COLSPAN)), _span(child, "rowspan", MAX_ROWSPAN))
            else:
                in_row = parent.tag == "tr"
                if child.tag == "tr":
                    grid.start_row()
                else:
                    grid.end_section()
                yield collect(child)

    yield collect(element)
    return (yield laid_out(above, nesting)) + grid.lines()


def page_text(html: str) -> str:
    """The visible text of a page, without empty lines at its ends."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return "\n".join(finished(laid_out(builder.root))).strip("\n")


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the HTML column replaced by the page's visible text.

    A null page stays null; an empty one, and one without visible text, gives
    an empty text. Other columns stay, save one named like the result.
    """

    def compute():
        return lambda pages: pa.array([None if p is None else page_text(p) for p in pages.to_pylist()], pa.string())

    return replace_column(pages, html_col, StructField(text_col, StringType()), compute)
