"""Visible text of web pages, laid out the way a browser would place it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vellum.llm.tables import table
from vellum.llm.text import slices

# Quotes delimit a value only after an equals sign; within them, < and > are plain text.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/<>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>
    | <[!?/][^<>]*+>""", re.VERBOSE | re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
BLANKS = re.compile(r"[ \t\n\r\f]+")

RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
UNSEEN = {"script", "style", "title", "head", "template", "noscript", "iframe", "noembed", "noframes",
          "datalist", "object", "audio", "video", "canvas", "defs", "desc", "metadata", "annotation", "annotation-xml"}
# Formulas and drawings, inside which a tag that ends in a slash has no content.
FOREIGN = {"svg", "math"}
IN_HEAD = {"html", "head", "base", "link", "meta", "title", "style", "script", "noscript", "template"}
# Blocks begin a line of their own; the number is the blank lines kept around them.
BLOCKS = {
    **dict.fromkeys(("p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "menu", "dl", "pre", "blockquote",
                     "table", "figure", "xmp"), 1),
    **dict.fromkeys(("address", "article", "aside", "body", "center", "dd", "details", "dialog", "div", "dt",
                     "fieldset", "figcaption", "footer", "form", "header", "hgroup", "hr", "legend", "li",
                     "main", "nav", "option", "search", "section", "summary", "caption", "tr", "td", "th"), 0),
}
LISTS = {"ul", "ol", "menu"}
SECTIONS = {"thead", "tbody", "tfoot"}
# A start tag ends open elements of these names, up to the nearest container.
IMPLIED_ENDS = {
    "li": ({"li"}, LISTS), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}), **dict.fromkeys(SECTIONS, (SECTIONS | {"tr", "caption"}, {"table"})),
}
CELLS = {"td", "th", "caption"}
# Cells are padded up to this width; longer ones push the rest of their line.
PADDED = 40
# Lists nested deeper than this are not indented further.
DEEPEST = 20


@dataclass
class Flow:
    """Lines of text that grow downwards: the page, or the inside of a table cell."""

    lines: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    gap: int = 0
    indents: list[str] = field(default_factory=list)
    marker: str = ""

    def write(self, text: str, as_is: bool) -> None:
        if as_is:
            first, *rest = text.replace("\r\n", "\n").split("\n")
            self.parts.append(first)
            for line in rest:
                self.end_line(keep=True)
                self.parts.append(line)
            return
        text = BLANKS.sub(" ", text)
        if not self.parts or self.parts[-1].endswith(" "):
            text = text.removeprefix(" ")
        if text:
            self.parts.append(text)

    def end_line(self, gap: int = 0, keep: bool = False) -> None:
        """End the line, if it has text, and ask for ``gap`` blank lines before the next."""
        line = "".join(self.parts).rstrip(" ")
        self.parts = []
        if line or keep:
            self.lines += [""] * (self.gap if self.lines else 0)
            outer = len(self.indents) - bool(self.marker)
            indent = "".join(self.indents[:min(outer, DEEPEST)]) + self.marker
            self.lines.append((indent + line).rstrip(" "))
            self.gap, self.marker = 0, ""
        self.gap = max(self.gap, gap)

    def indent(self, width: int) -> None:
        self.indents.append(" " * width if len(self.indents) < DEEPEST else "")

    def block(self, lines: list[str]) -> None:
        """Lines that are laid out already."""
        self.end_line()
        for line in lines:
            self.parts = [line]
            self.end_line(keep=True)


@dataclass
class Element:
    name: str
    hidden: bool
    flow: Flow
    rows: list[list[str]] | None = None
    items: int | None = None
    indented: bool = False


def _aligned(rows: list[list[str]]) -> list[str]:
    """Table rows as lines, with each column starting at one position where its cells allow."""
    widths: Counter[int] = Counter()
    for row in rows:
        for i, cell in enumerate(row):
            for line in cell.split("\n"):
                if len(line) <= PADDED:
                    widths[i] = max(widths[i], len(line))
    lines = []
    for row in rows:
        cells = [cell.split("\n") for cell in row]
        for i in range(max(map(len, cells), default=0)):
            lines.append("  ".join((cell[i] if i < len(cell) else "").ljust(widths[k])
                                   for k, cell in enumerate(cells)).rstrip())
    return lines


class Page:
    """Builds the open elements of a page tag by tag and writes visible text as it comes."""

    def __init__(self):
        self.flow = Flow()
        self.open = [Element("", False, self.flow)]
        self.count: Counter[str] = Counter()

    def start(self, name: str, attributes: str) -> None:
        if self.count["head"] and name not in IN_HEAD:
            self.end("head")
        if name in BLOCKS and self.count["p"] and name not in CELLS | {"tr", "option"}:
            self._end_open({"p"}, CELLS | {"table", "button"})
        if name in IMPLIED_ENDS:
            self._end_open(*IMPLIED_ENDS[name])
        top = self.open[-1]
        named = {}
        if "hid" in attributes.lower() or "display" in attributes.lower() or "span" in attributes.lower() \
                or "start" in attributes.lower():
            named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
        style = named.get("style", "").replace(" ", "").lower()
        hidden = (top.hidden or name in UNSEEN or "hidden" in named
                  or "display:none" in style or "visibility:hidden" in style)
        if name == "br" and not top.hidden:
            top.flow.end_line(keep=True)
        if name in VOID:
            if name == "hr" and not hidden:
                top.flow.end_line()
            return
        if attributes.endswith("/") and any(self.count[outer] for outer in FOREIGN):
            return
        element = Element(name, hidden, top.flow)
        self.open.append(element)
        self.count[name] += 1
        if hidden:
            return
        if name in BLOCKS and name not in CELLS:
            top.flow.end_line(BLOCKS[name] if name not in LISTS or not self._in_list() else 0)
        if name == "table":
            element.rows = []
        elif name == "tr" and (owner := self._table()):
            owner.rows.append([])
        elif name in CELLS and (owner := self._table()):
            if name == "caption" or not owner.rows:
                owner.rows.append([])
            element.flow = Flow()
            width = named.get("colspan", "1")
            element.items = min(int(width), 100) if width.isdecimal() else 1
        elif name in LISTS:
            first = named.get("start", "1")
            element.items = int(first) - 1 if name == "ol" and first.isdecimal() else 0
        elif name == "li":
            owner = next((e for e in reversed(self.open) if e.name in LISTS), None)
            marker = "- "
            if owner and owner.name == "ol":
                owner.items = (owner.items or 0) + 1
                marker = f"{owner.items}. "
            top.flow.marker = marker
            top.flow.indent(len(marker))
            element.indented = True
        elif name in ("dd", "blockquote"):
            top.flow.indent(2)
            element.indented = True

    def _in_list(self) -> bool:
        return self.count["li"] > 0

    def _table(self) -> Element | None:
        return next((e for e in reversed(self.open) if e.rows is not None), None) if self.count["table"] else None

    def _end_open(self, names: set[str], within: set[str]) -> None:
        """Close the outermost open element of ``names`` inside the nearest one of ``within``."""
        if not any(self.count[name] for name in names):
            return
        found = None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name in within:
                break
            if self.open[i].name in names:
                found = i
        while found and len(self.open) > found:
            self._close()

    def end(self, name: str) -> None:
        if not self.count[name]:
            return
        within = set() if name in CELLS | SECTIONS | {"table", "tr", "body", "html"} else CELLS | {"table"}
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name == name:
                while len(self.open) > i:
                    self._close()
                return
            if self.open[i].name in within:
                return

    def _close(self) -> None:
        element = self.open.pop()
        self.count[element.name] -= 1
        if element.hidden:
            return
        flow, outer = element.flow, self.open[-1].flow
        if element.name in BLOCKS:
            flow.end_line(BLOCKS[element.name] if element.name not in LISTS or not self._in_list() else 0)
        if element.indented:
            flow.indents.pop()
            flow.marker = ""
        if flow is not outer and (owner := self._table()):
            owner.rows[-1] += ["\n".join(flow.lines), *[""] * ((element.items or 1) - 1)]
        if element.rows:
            outer.gap = max(outer.gap, 1)
            outer.block([line for line in _aligned(element.rows) if line])
            outer.gap = 1

    def text(self, data: str) -> None:
        if self.count["head"] and self.open[-1].name == "head" and data.strip():
            self.end("head")
        top = self.open[-1]
        if not top.hidden and data:
            top.flow.write(unescape(data), as_is=bool(self.count["pre"] or self.count["xmp"]
                                                      or self.count["textarea"]))

    def finish(self) -> str:
        while len(self.open) > 1:
            self._close()
        self.flow.end_line()
        return "\n".join(self.flow.lines).strip("\n")


def visible_text(html: str | None) -> str:
    """The text that a reader of the page sees.

    Missing end tags are implied as browsers do. Blocks start new lines,
    paragraphs, lists and tables have blank lines around them, list items
    their mark and indent, and table cells stand in columns. Scripts, styles,
    the head and elements marked as hidden are left out; the text of formulas
    and drawings is kept. A tag that never ends is text.
    """
    page, at, html = Page(), 0, html or ""
    while match := TAG.search(html, at):
        page.text(html[at:match.start()])
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        if match["end"]:
            page.end(name)
            continue
        page.start(name, match["attributes"] or "")
        if name in RAW:
            close = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
            page.text(html[at:close.start() if close else len(html)])
            at = close.start() if close else len(html)
    page.text(html[at:])
    return page.finish()


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, text): the visible text of every row's ``html``; null and empty pages give empty text."""
    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "html"):
            yield pa.record_batch([piece.column("page_id"), pa.array(
                [visible_text(html.as_py()) for html in piece.column("html")], pa.string())],
                names=["page_id", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "html").mapInArrow(extracted, f"page_id {kind}, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_pages(table(spark, base, "pages"))
