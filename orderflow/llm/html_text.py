"""Visible text of web pages, laid out as a browser would roughly show it.

Start and end tags drive a stack of open elements with the usual implied end
tags. Text is written as elements open and close: blocks on lines of their own,
list items with their marks, table cells in aligned columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HIDDEN = {"head", "script", "style", "template", "noscript", "title", "datalist", "iframe", "object", "svg", "canvas", "audio", "video"}
#: Blocks with an empty line before and after, and blocks that only start a new line.
SPACED = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "blockquote", "pre", "article", "section", "figure", "fieldset"}
BLOCKS = SPACED | {"html", "body", "div", "li", "dt", "dd", "nav", "header", "footer", "main", "aside", "form", "address", "details",
                   "summary", "figcaption", "legend", "caption", "hr", "option", "center", "menu", "dir"}
#: Open elements that a start tag ends, and those that it does not look past.
CELLS, ROW_GROUPS = {"td", "th"}, {"thead", "tbody", "tfoot"}
ENDS = ({tag: ({"li"}, {"ul", "ol", "menu", "dir"} | CELLS) for tag in ("li",)}
        | {tag: ({"dt", "dd"}, {"dl"} | CELLS) for tag in ("dt", "dd")}
        | {tag: (CELLS, {"table"}) for tag in CELLS}
        | {"tr": ({"tr", "caption"}, {"table"})} | {tag: (ROW_GROUPS | {"caption"}, {"table"}) for tag in ROW_GROUPS}
        | {"option": ({"option"}, {"select", "datalist"}), "body": ({"head"}, set())})
ENDS_PARAGRAPH = (BLOCKS - {"option", "html", "body", "caption", "legend"}, {"p"}, CELLS | {"caption", "button", "object"})
SPACE = re.compile(r"[ \t\n\r\f]+")
STYLED_AWAY = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
NESTED = 100       # list items and cells inside so many others start new lines, but aren't indented or aligned any further
MOST_PADDING = 100  # a table whose columns would need this many times its text in spaces is written without them

RAW_TEXT = {"script", "style", "textarea", "title", "iframe", "noframes", "xmp"}
TAG = re.compile(r"""<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.I)
ATTRIBUTE = re.compile(r"""([^\s=/>"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?+""")


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, name or text, attributes)`` with kind ``start``, ``end`` or ``text``.

    Each character is looked at a fixed number of times, however broken the
    markup is. What follows an unfinished tag or comment isn't shown.
    """
    at = 0
    while (opening := html.find("<", at)) >= 0:
        if at < opening:
            yield "text", html[at:opening], ""
        if tag := TAG.match(html, opening):
            slash, name, attributes = tag.groups()
            name, at = name.lower(), tag.end()
            yield "end" if slash else "start", name, attributes
            if name in RAW_TEXT and not slash:
                end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
                yield "text", html[at:end.start() if end else len(html)], ""
                at = end.start() if end else len(html)
        elif re.match(r"</?[a-z]", html[opening:opening + 3], re.I):
            return
        elif html[opening + 1:opening + 2] in ("!", "?", "/"):
            mark = "-->" if html.startswith("<!--", opening) else ">"
            end = html.find(mark, opening + 2)
            if end < 0:
                return
            at = end + len(mark)
        else:
            yield "text", "<", ""
            at = opening + 1
    yield "text", html[at:], ""


class Lines:
    """Text under construction: words flow into the current line until a break."""

    def __init__(self):
        self.lines, self.line, self.gap, self.space, self.mark = [], [], False, False, ""

    def write(self, text: str) -> None:
        """Flowing text, where white space counts once."""
        words = SPACE.sub(" ", text)
        if words.strip(" "):
            if self.line and (self.space or words[0] == " "):
                self.line.append(" ")
            self.start()
            self.line.append(words.strip(" "))
            self.space = words[-1] == " "
        elif words:
            self.space = True

    def start(self) -> None:
        if not self.line:
            if self.gap and self.lines and self.lines[-1]:
                self.lines.append("")
            self.gap = False
            if self.mark:
                self.line.append(self.mark)
                self.mark = ""

    def end_line(self, gap: bool = False) -> None:
        if self.line:
            self.lines.append("".join(self.line))
        self.line, self.space, self.gap = [], False, self.gap or gap

    def break_line(self) -> None:
        """End the line even if it is empty."""
        self.start()
        self.lines.append("".join(self.line))
        self.line, self.space = [], False

    def put(self, lines: list[str]) -> None:
        """Finished lines, kept as they are."""
        for line in lines:
            self.start()
            self.line.append(line)
            self.lines.append("".join(self.line))
            self.line = []

    def result(self) -> list[str]:
        self.end_line()
        return self.lines


@dataclass
class Cell:
    """Text of a table cell, and how many columns and rows it covers."""

    lines: list[str]
    columns: int
    rows: int


class Page:
    """Writes a page's visible text while its tags are read."""

    def __init__(self, html: str):
        self.open: list[tuple] = []              # tag, whether it or anything around it is hidden, columns and rows if it has a text of its own
        self.places = defaultdict(list)          # where the open elements of each tag stand in ``open``
        self.out = [Lines()]                     # the page, and a text for each list item and cell being written
        self.lists: list[int | None] = []        # next number of each open list, None if it has bullets
        self.tables: list[list[list[Cell]]] = []
        for kind, content, attributes in tokens(html):
            if kind == "text":
                self.text(unescape(content))
            elif kind == "end":
                self.end_tag(content)
            else:
                self.start_tag(content, {k.lower(): unescape(v.strip("\"'")) for k, v in ATTRIBUTE.findall(attributes)})
        while self.open:
            self.end_last()

    @property
    def hidden(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def start_tag(self, tag: str, named: dict[str, str]) -> None:
        tags, ended, barrier = ENDS_PARAGRAPH
        if tag in tags:
            self.end_nearest(ended, barrier)
        if tag in ENDS:
            self.end_nearest(*ENDS[tag])
        hidden = self.hidden or tag in HIDDEN or "hidden" in named or bool(STYLED_AWAY.search(named.get("style", "")))
        if tag in VOID:
            if not hidden:
                self.void(tag, named)
        else:
            own_text = not hidden and (tag == "li" or tag in CELLS) and len(self.out) <= NESTED
            self.places[tag].append(len(self.open))
            self.open.append((tag, hidden, (span(named, "colspan"), span(named, "rowspan")) if own_text else None))
            if not hidden:
                self.begin(tag, named)
            if own_text:
                self.out.append(Lines())

    def end_tag(self, tag: str) -> None:
        barrier = set() if tag in ("table", "body", "html") else {"table"} if tag in CELLS | ROW_GROUPS | {"tr"} else CELLS
        self.end_nearest({tag}, barrier)

    def end_nearest(self, tags: set[str], barrier: set[str]) -> None:
        """End the innermost open element of ``tags`` and all inside it, unless a barrier lies between."""
        innermost, between = self.innermost(tags), self.innermost(barrier)
        if innermost >= max(between, 0):
            while len(self.open) > innermost:
                self.end_last()

    def innermost(self, tags: set[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def end_last(self) -> None:
        tag, hidden, spans = self.open.pop()
        self.places[tag].pop()
        if not hidden:
            self.finish(tag, spans)

    def void(self, tag: str, named: dict[str, str]) -> None:
        if tag == "br":
            self.out[-1].break_line()
        elif tag == "hr":
            self.out[-1].end_line(gap=True)
        elif tag == "img" and named.get("alt"):
            self.out[-1].write(named["alt"])

    def begin(self, tag: str, named: dict[str, str]) -> None:
        if tag in BLOCKS:
            self.out[-1].end_line(gap=tag in SPACED and not (tag in ("ul", "ol") and self.lists))
        if tag in ("ul", "ol"):
            start = named.get("start") or "1"
            self.lists.append((int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1) if tag == "ol" else None)
        elif tag == "table":
            self.tables.append([])
        elif tag == "tr" and self.tables:
            self.tables[-1].append([])

    def finish(self, tag: str, spans: tuple[int, int] | None) -> None:
        if (tag == "li" or tag in CELLS) and not spans:
            self.out[-1].end_line()
        elif tag == "li":
            lines, mark = self.out.pop().result(), "- "
            if self.lists and self.lists[-1] is not None:
                mark, self.lists[-1] = f"{self.lists[-1]}. ", self.lists[-1] + 1
            self.out[-1].put([(mark if i == 0 else " " * len(mark)) + line if line else "" for i, line in enumerate(lines)])
        elif tag in CELLS:
            lines = self.out.pop().result()
            if self.tables:
                self.tables[-1] = self.tables[-1] or [[]]
                self.tables[-1][-1].append(Cell(lines, *spans))
            else:
                self.out[-1].put(lines)
        elif tag == "table":
            self.out[-1].put(aligned(self.tables.pop()))
        elif tag in ("ul", "ol"):
            self.lists.pop()
        if tag in BLOCKS:
            self.out[-1].end_line(gap=tag in SPACED and not (tag in ("ul", "ol") and self.lists))

    def text(self, data: str) -> None:
        if not self.hidden:
            if self.places["pre"]:
                *lines, last = data.replace("\r\n", "\n").split("\n")
                self.out[-1].put(lines)
                if last:
                    self.out[-1].start()
                    self.out[-1].line.append(last)
            else:
                self.out[-1].write(data)


def span(named: dict[str, str], attribute: str) -> int:
    """Columns or rows that a cell says it covers, 1 to 1000."""
    number = named.get(attribute, "")
    return min(max(int(number), 1), 1000) if re.fullmatch("[0-9]{1,9}", number) else 1


def placed(rows: list[list[Cell]]) -> list[list[tuple[int, int, Cell]]]:
    """First and last column of each cell, after those that cells of earlier rows still cover."""
    columns, covered, found = max(map(len, rows), default=0), {}, []
    for number, row in enumerate(rows):
        column, places = 0, []
        for cell in row:
            while covered.get(column, 0) > number:
                column += 1
            last = max(column, min(column + cell.columns, columns) - 1)
            places.append((column, last, cell))
            if cell.rows > 1:
                covered.update(dict.fromkeys(range(column, last + 1), number + cell.rows))
            column = last + 1
        found.append(places)
    return found


def aligned(rows: list[list[Cell]]) -> list[str]:
    """Lines of a table whose cells start in the same columns, two spaces apart."""
    rows, starts = placed(rows), [0]
    followed = defaultdict(list)  # cells with another one after them, by their last column
    for places in rows:
        for (first, last, cell), after in zip(places, places[1:]):
            followed[after[0] - 1].append((first, max(map(len, cell.lines), default=0)))
    for column in range(max((places[-1][0] for places in rows if places), default=0)):
        starts.append(max([starts[-1], *(starts[first] + width + 2 for first, width in followed[column])]))
    n_lines = sum(max(len(cell.lines) for *_, cell in places) for places in rows if places)
    if starts[-1] * n_lines > MOST_PADDING * (10_000 + sum(len(line) for places in rows for *_, cell in places for line in cell.lines)):
        starts = [0] * len(starts)
    lines = []
    for places in rows:
        for k in range(max((len(cell.lines) for *_, cell in places), default=0)):
            parts, length = [], 0
            for first, _, cell in places:
                gap = max(starts[first] - length, 2 if first else 0)
                text = cell.lines[k] if k < len(cell.lines) else ""
                parts += [" " * gap, text]
                length += gap + len(text)
            lines.append("".join(parts).rstrip(" "))
    return lines


def page_text(html: str | None) -> str:
    """Visible text of one page; null and empty pages have none."""
    return "\n".join(Page(html or "").out[0].result()).strip("\n")


def visible_text(html: Column | str) -> Column:
    """Visible text of a column of HTML; broken markup is read the way browsers mend it.

    Null and empty pages give an empty text. Pages are read whole, however long
    they are and however deeply their elements are nested.
    """
    def render(pages: pd.Series) -> pd.Series:
        return pd.Series([page_text(p) for p in pages], dtype=object)
    return F.pandas_udf(render, "string")(html)
