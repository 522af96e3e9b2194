"""The visible text of web pages, laid out as a reader sees it.

Tags open and close elements on a stack, with the end tags that HTML lets
authors leave out. Every block element gathers its own lines; when it closes,
they go to the block around it: paragraphs with a blank line between them, list
items behind their bullet or number, table rows with aligned columns.

Time and output stay in proportion to the page, whatever it holds: markup is read
once, open elements are found by name, and what would repeat spaces without end
(deep list indents, very wide tables) is written without them.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COMMENT = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>", re.S)
_TAG_START = re.compile(r"</?[a-zA-Z]")
_NAME = r"<(/?)([a-zA-Z][^\s/>]*+)"
# A quote delimits a value only right after the equals sign.
_TAG = re.compile(_NAME + r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)*+)>""")
_TAG_WITHOUT_QUOTES = re.compile(_NAME + r"([^>]*+)>")
_BLANK = re.compile(r"[ \t\n\r\f]+")
_HIDDEN_STYLE = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_HIDDEN_ATTRIBUTE = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)", re.I)
_QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")

RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
HIDDEN = {"head", "script", "style", "template", "title", "noscript", "iframe", "noembed", "noframes", "datalist", "audio", "video", "object"}
# Drawings and formulas: what they hold without showing it, and elements with a place of their own.
DRAWN = {"svg", "math"}
HIDDEN_IN_DRAWN = {"defs", "desc", "metadata", "symbol", "clippath", "mask", "marker", "pattern", "annotation", "annotation-xml"}
_PLACED = re.compile(r"\s[xy]\s*=", re.I)
# Any other tag ends a head that is still open.
HEAD = {"base", "basefont", "bgsound", "link", "meta", "noframes", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "pre", "blockquote", "table", "figure", "hr"}
BLOCKS = SPACED | {
    "html", "body", "address", "article", "aside", "center", "details", "dialog", "dd", "div", "dt", "fieldset", "figcaption", "footer",
    "form", "header", "hgroup", "legend", "li", "main", "nav", "option", "section", "summary", "tbody", "td", "tfoot", "th", "thead", "tr", "caption",
}
# Only the end tags of these reach out of a table cell.
STRUCTURE = {"html", "body", "table", "thead", "tbody", "tfoot", "tr", "td", "th"}
# Opening the element closes an open one of these, unless one of the elements in the second set lies between.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "caption"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    **{part: ({"thead", "tbody", "tfoot", "caption"}, {"table"}) for part in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, set()),
}

CELL_WIDTH = 80  # longer lines of a table cell are wrapped
TABLE_WIDTH = 240  # columns of wider tables are not aligned
INDENTED_LISTS = 16  # lists nested deeper are not indented further
NESTED_TABLES = 8  # in tables nested deeper, cells follow one another like other blocks


class _Block:
    """The lines of a block element, and the text of the line that is being filled."""

    def __init__(self) -> None:
        self.lines: deque[str] = deque()
        self.rows: list[list[list[str]]] = []  # of a table: cells with their lines
        self.items = 0
        self._line: list[str] = []
        self.gap = False

    def text(self, text: str, preserve: bool) -> None:
        if not preserve:
            self._line.append(text)
            return
        first, *rest = text.split("\n")
        self._line.append(first.replace(" ", "\0"))
        for line in rest:
            self.end_line(forced=True)
            self._line.append(line.replace(" ", "\0"))

    def end_line(self, forced: bool = False) -> None:
        line = _BLANK.sub(" ", "".join(self._line)).strip(" ").replace("\0", " ")
        self._line = []
        if line or forced:
            self.add(deque([line]), spaced=False)

    def add(self, lines: deque[str], spaced: bool) -> None:
        if lines:
            if (spaced or self.gap) and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines = _joined(self.lines, lines)
            self.gap = spaced


def _joined(first: deque[str], second: deque[str]) -> deque[str]:
    """Both in order. The shorter one moves, so that deep nesting does not copy all lines at every level."""
    if len(first) < len(second):
        second.extendleft(reversed(first))
        return second
    first.extend(second)
    return first


def _wrapped(lines: Iterable[str]) -> Iterator[str]:
    """Lines broken at the first space from ``CELL_WIDTH`` on; words stay whole."""
    for line in lines:
        start = 0
        while (space := line.find(" ", start + CELL_WIDTH)) >= 0:
            yield line[start:space]
            start = space + 1
        yield line[start:]


def _aligned(rows: list[list[list[str]]]) -> deque[str]:
    """Table rows as lines whose cells start at the same column, unless the table is too wide."""
    widths = [0] * max(map(len, rows), default=0)
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max([widths[i], *map(len, cell)])
    lines = deque()
    aligned = sum(widths) + 2 * len(widths) <= TABLE_WIDTH
    for row in rows:
        height = max(map(len, row), default=0)
        if aligned:
            for k in range(height):
                cells = [(cell[k] if k < len(cell) else "").ljust(width) for cell, width in zip(row, widths)]
                lines.append("  ".join(cells).rstrip())
        elif height == 1:
            lines.append("  ".join(cell[0] for cell in row if cell))
        else:
            lines.extend(line for cell in row for line in cell)
    return lines


def visible_text(page: str | None) -> str:
    """The text a browser would show, without scripts, hidden elements and the page's head."""
    root = _Block()
    # tag, block that takes its text, hidden, white space preserved, part of a drawing or formula
    stack: list[tuple[str, _Block, bool, bool, bool]] = [("", root, False, False, False)]
    open_at: dict[str, list[int]] = defaultdict(list)  # where in the stack each kind of element is open

    def close() -> None:
        tag, block, hidden, *_ = stack.pop()
        open_at[tag].pop()
        parent = stack[-1][1]
        if block is parent or hidden:
            return
        block.end_line()
        if tag in ("td", "th") and len(open_at["table"]) > NESTED_TABLES:
            parent.add(_joined(block.lines, _aligned(block.rows)), spaced=False)
        elif tag in ("td", "th"):
            cell = list(_wrapped(_joined(block.lines, _aligned(block.rows))))
            parent.rows[-1].append(cell) if parent.rows else parent.rows.append([cell])
        elif tag == "tr":
            parent.rows += block.rows
            parent.add(block.lines, spaced=False)
        elif tag in ("thead", "tbody", "tfoot"):
            parent.rows += block.rows
            parent.lines = _joined(parent.lines, block.lines)
        else:
            lines = _joined(block.lines, _aligned(block.rows))
            parent.end_line()
            if tag == "li":
                parent.items += 1
                mark = f"{parent.items}. " if stack[-1][0] == "ol" else "- "
                if lines and lines[0]:
                    lines[0] = mark + lines[0]
                if len(lines) > 1 and len(open_at["li"]) < INDENTED_LISTS:
                    first, indent = lines.popleft(), " " * len(mark)
                    lines = deque([first, *(indent + line if line else line for line in lines)])
            nested = tag in ("ul", "ol") and bool(open_at["li"])
            # A margin at the end of a block reaches through it, but not out of a list item.
            parent.add(lines, spaced=(tag in SPACED or block.gap) and not nested and tag != "li")

    def close_open(tags: set[str], within: set[str]) -> None:
        innermost = max((open_at[tag][-1] for tag in tags if open_at.get(tag)), default=0)
        if innermost > max((open_at[tag][-1] for tag in within if open_at.get(tag)), default=0):
            while len(stack) > innermost:
                close()

    position, page = 0, page or ""
    last_end, tags = page.rfind(">"), _TAG
    while position < len(page):
        end = tag = attributes = text = None
        if match := _COMMENT.match(page, position):
            position = match.end()
        elif position < last_end and _TAG_START.match(page, position):
            match = tags.match(page, position)
            if match is None:  # an open quote hides every later end, so quotes no longer count on this page
                tags = _TAG_WITHOUT_QUOTES
                match = tags.match(page, position)
            position, (end, tag, attributes) = match.end(), match.groups()
        else:
            stop = page.find("<", position + 1) if position < last_end else -1
            stop = len(page) if stop < 0 else stop
            position, text = stop, page[position:stop]
        if stack[-1][0] == "head" and (text.strip(" \t\n\r\f") if text is not None else tag and not end and tag.lower() not in HEAD):
            close()
        _, block, hidden, preserve, drawn = stack[-1]
        if text is not None:
            if not hidden:
                block.text(html.unescape(text), preserve)
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if end:
            if tag == "text" and drawn and not hidden:
                block.text(" ", False)
            close_open({tag}, set() if tag in STRUCTURE else {"td", "th"})
            continue
        if tag in BLOCKS:
            close_open({"p"}, {"td", "th", "li", "div", "table", "blockquote"})
        if tag in IMPLIED_ENDS:
            close_open(*IMPLIED_ENDS[tag])
        _, block, hidden, preserve, drawn = stack[-1]
        if tag in VOID:
            if not hidden and tag in ("br", "hr"):
                block.end_line(forced=tag == "br" and not block._line)
            continue
        if drawn or tag in DRAWN:
            if attributes.endswith("/"):
                continue
            drawn = tag != "foreignobject"
            hidden = hidden or tag in HIDDEN_IN_DRAWN
            if not hidden and (tag == "text" or tag == "tspan" and _PLACED.search(attributes)):
                block.text(" ", False)
        if attributes:
            style = attributes if "style" in attributes.lower() else ""
            hidden = hidden or bool(_HIDDEN_STYLE.search(style) or _HIDDEN_ATTRIBUTE.search(_QUOTED.sub("", attributes)))
        hidden = hidden or tag in HIDDEN
        if tag in RAW:
            stop = re.compile(rf"</{tag}[\s/>]", re.I).search(page, position)
            content = page[position : stop.start() if stop else len(page)]
            if not hidden:
                block.text(html.unescape(content), True)
            close_at = page.find(">", stop.start()) if stop else -1
            position = close_at + 1 if close_at >= 0 else len(page)
            continue
        if tag in BLOCKS:
            if tag not in ("td", "th", "tr", "tbody", "thead", "tfoot"):
                block.end_line()
            block = _Block()
        open_at[tag].append(len(stack))
        stack.append((tag, block, hidden, preserve or tag == "pre", drawn))
    while len(stack) > 1:
        close()
    root.end_line()
    return "\n".join(_joined(root.lines, _aligned(root.rows))).strip("\n")


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Per row: id_col and text. Null and empty pages have an empty text; repeated rows stay; other columns are ignored."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                texts = pa.array([visible_text(page) for page in piece.column(1).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([piece.column(0), texts], names=[id_col, "text"])

    id_type = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, F.col(html_col)).mapInArrow(compute, f"`{id_col}` {id_type}, text string")
