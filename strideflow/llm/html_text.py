"""The visible text of HTML pages, laid out as a reader sees it.

A tree is built first, with the tags that HTML leaves out; rendering then walks it: blocks
start lines, paragraphs are set apart, list items get their marks, table cells are aligned.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from strideflow.llm.texts import scan

#: Comments, declarations and tags; whatever is open at the end of the page ends there.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"'] | "[^"]*(?:"|\Z) | '[^']*(?:'|\Z))*+)(?:>|\Z)""", re.S | re.X)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
SPACE = re.compile(r"[ \t\n\r\f]+")

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title noscript iframe noembed noframes xmp".split())
#: Elements that show nothing.
HIDDEN = frozenset("""head script style title template noscript iframe noembed noframes object datalist
    desc defs metadata symbol annotation annotation-xml""".split())
#: Elements that start and end lines.
BLOCK = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search
    section summary table ul caption tr""".split())
#: Blocks set apart by an empty line.
APART = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table figure".split())
#: A start tag ends these open elements, looked for up to the nearest of the second set.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption", "colgroup"}, {"table"}),
    "body": ({"head"}, set()),
}
LISTS = ("ul", "ol", "menu", "dir")
ROW_GROUPS = ("thead", "tbody", "tfoot")
CELLS = ("td", "th")
#: Tables within more tables than this are not aligned.
DEEPEST_TABLE = 10
#: Deeper lists are not indented any further.
WIDEST_INDENT = 60
#: What may stand in the head; anything else begins the body.
IN_HEAD = frozenset("base link meta script style title noscript template".split())


@dataclass(slots=True)
class Node:
    tag: str
    shown: bool = True
    start: int = 1           # first number of an ordered list
    columns: int = 1         # that a table cell covers
    rows: int = 1
    folded: bool = False     # shows nothing but its summary
    visible: bool = True     # whether text directly in it shows; elements inherit this
    children: list[Node | str] = field(default_factory=list)


def _number(text: str | None, lowest: int, highest: int) -> int:
    """A whole number of at least ``lowest``, cut to ``highest``; 1 for anything else."""
    found = re.match(r"\s*([+-]?[0-9]{1,9})", text or "", re.A)
    return min(int(found[1]), highest) if found and int(found[1]) >= lowest else 1


def _element(tag: str, attributes: str, visible: bool) -> Node:
    """An element by its start tag, within an element whose text is visible or not."""
    if not attributes.strip(" /\n\t"):
        return Node(tag, tag not in HIDDEN and tag != "dialog", folded=tag == "details", visible=visible)
    values = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)}
    style = re.sub(r"\s", "", values.get("style", "").lower())
    shown = not (tag in HIDDEN or "hidden" in values or "display:none" in style
                 or (tag == "input" and values.get("type", "").lower() == "hidden")
                 or (tag == "dialog" and "open" not in values))
    if own := re.search("visibility:(visible|hidden|collapse)", style):
        visible = own[1] == "visible"
    node = Node(tag, shown, _number(values.get("start"), -10**9, 10**9), folded=tag == "details" and "open" not in values, visible=visible)
    if tag in CELLS:
        node.columns = _number(values.get("colspan"), 1, 1000)
        # 0 stands for all rows that follow
        node.rows = _number(values.get("rowspan"), 0, 65534) or 65534
    return node


def parse(page: str) -> Node:
    """The element tree of a page; missing start and end tags are implied, stray end tags ignored."""
    root = Node("html")
    stack = [root]
    open_count: dict[str, int] = {"html": 1}

    def close(place: int) -> None:
        for node in stack[place:]:
            open_count[node.tag] -= 1
        del stack[place:]

    def end(tags: set[str], limits: set[str]) -> None:
        """Close the outermost open element of ``tags`` within the nearest of ``limits``."""
        found, left = None, sum(open_count.get(t, 0) for t in tags)
        for place in range(len(stack) - 1, 0, -1):
            if not left or stack[place].tag in limits:
                break
            if stack[place].tag in tags:
                found = place
                left -= 1
        if found:
            close(found)

    at = 0
    while at < len(page):
        tag = TOKEN.search(page, at)
        if text := page[at:tag.start() if tag else len(page)]:
            if open_count.get("head") and text.strip():
                end({"head"}, set())
            if stack[-1].visible:
                stack[-1].children.append(html.unescape(text))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if name == "p" and not open_count.get("p"):
                stack[-1].children.append(Node("p"))
            elif name not in ("html", "body"):
                end_at = {"table"} if name not in ("table", "body") else set()
                if open_count.get(name):
                    for place in range(len(stack) - 1, 0, -1):
                        if stack[place].tag == name:
                            close(place)
                            break
                        if stack[place].tag in end_at:
                            break
            continue
        if name == "html" or (name == "body" and open_count.get("body")):
            continue
        if open_count.get("head") and name not in IN_HEAD and name != "head":
            end({"head"}, set())
        if name in BLOCK:
            end({"p"}, {"table", "td", "th", "li", "dd", "blockquote", "button"})
        if name in IMPLIED_END:
            end(*IMPLIED_END[name])
        node = _element(name, tag[3], stack[-1].visible)
        stack[-1].children.append(node)
        if name in RAW:
            stop = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(page, at)
            body = page[at:stop.start() if stop else len(page)]
            if node.visible:
                node.children.append(html.unescape(body) if name in ("textarea", "title") else body)
            at = stop.end() if stop else len(page)
        elif name not in VOID and not (tag[3].endswith("/") and (open_count.get("svg") or open_count.get("math"))):
            stack.append(node)
            open_count[name] = open_count.get(name, 0) + 1
    return root


class _Page:
    """Lines of text under construction; spaces and empty lines are held back until text follows."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.space = self.gap = False
        self.width = 0    # of the marks of all open list items
        self.indent = ""  # of lines within them
        self.mark = ""    # of the list item that begins with the next text
        self.pre = 0

    def write(self, text: str) -> None:
        if self.pre:
            head, *rest = text.expandtabs().split("\n")
            self.add(head)
            for line in rest:
                self.end_line(force=True)
                self.add(line)
            return
        body = SPACE.sub(" ", text)
        self.space |= body[:1] == " "
        if words := body.strip(" "):
            self.add((" " if self.space and self.parts else "") + words)
            self.space = body[-1:] == " "

    def add(self, text: str) -> None:
        if text:
            if not self.parts:
                if self.gap and self.lines:
                    self.lines.append("")
                self.gap = False
                self.parts.append(self.mark or self.indent)
                self.mark = ""
            self.parts.append(text)

    def end_line(self, gap: bool = False, force: bool = False) -> None:
        """End the current line, if there is one; ``gap`` sets apart what follows."""
        if self.parts or force:
            self.lines.append("".join(self.parts).rstrip())
            self.parts = []
        self.space = False
        self.gap |= gap

    def begin_item(self, mark: str) -> None:
        self.mark = self.indent + mark
        self.width += len(mark)
        self.indent = " " * min(self.width, WIDEST_INDENT)

    def end_item(self, width: int) -> None:
        self.mark = ""
        self.width -= width
        self.indent = " " * min(self.width, WIDEST_INDENT)

    def text(self) -> str:
        self.end_line()
        return "\n".join(self.lines).strip("\n")


def _around_cells(table: Node) -> set[int]:
    """The elements of a table, by identity, that have rows or cells somewhere below them."""
    found = {id(table)}
    above: dict[int, Node] = {}
    todo = [table]
    while todo:
        node = todo.pop()
        for child in node.children:
            if isinstance(child, str) or not child.shown or child.tag == "table":
                continue
            above[id(child)] = node
            if child.tag == "tr" or child.tag in CELLS:
                outer = node
                while id(outer) not in found:
                    found.add(id(outer))
                    outer = above[id(outer)]
            if child.tag not in CELLS:
                todo.append(child)
    return found


def _table_parts(table: Node) -> tuple[list[list[Node]], list[Node | str]]:
    """Cells of each row, and all that stands outside cells; a nested table is one part of its place.

    Cells without a row form one. Elements that wrap rows or cells, such as forms, are looked through.
    """
    around = _around_cells(table)
    rows: list[list[Node]] = [[]]
    loose: list[Node | str] = []
    todo: list[Node | str | None] = list(reversed(table.children))
    while todo:
        item = todo.pop()
        if item is None:  # a row or a group of rows begins or ends
            rows.append([])
        elif isinstance(item, str):
            loose.append(item if item.strip() else " ")
        elif not item.shown:
            continue
        elif item.tag in CELLS:
            rows[-1].append(item)
        elif item.tag == "tr" or item.tag in ROW_GROUPS:
            todo += [None, *reversed(item.children), None]
        elif id(item) in around:
            todo += reversed(item.children)
        else:
            loose.append(item)
    return [r for r in rows if r], loose


def _placed(rows: list[list[Node]]) -> list[list[tuple[int, Node]]]:
    """Each row's cells with their columns; cells that reach down from above keep theirs."""
    out: list[list[tuple[int, Node]]] = []
    above: list[tuple[int, int, int]] = []  # first column, end and last row of what reaches down, by column
    for n, row in enumerate(rows):
        column, k, placed, new = 0, 0, [], []
        for cell in row:
            while k < len(above) and above[k][0] <= column:
                column = max(column, above[k][1])
                k += 1
            placed.append((column, cell))
            if cell.rows > 1:
                new.append((column, column + cell.columns, n + cell.rows - 1))
            column += cell.columns
        out.append(placed)
        above = sorted([a for a in above if a[2] > n] + new)
    return out


def _write_rows(cells: list[list[Node]], page: _Page, depth: int) -> None:
    """Rows as lines, with the cells of a column one below the other."""
    rows = [[(column, cell, render(cell, depth + 1).split("\n")) for column, cell in row] for row in _placed(cells)]
    widths = {column: 0 for row in rows for column, _, _ in row}
    wide = []
    for row in rows:
        for k, (column, cell, lines) in enumerate(row):
            if k < len(row) - 1 or cell.rows > 1:  # what ends a line needs no width
                if cell.columns == 1:
                    widths[column] = max(widths[column], *map(len, lines))
                else:
                    wide.append((column, column + cell.columns, max(map(len, lines))))
    columns = sorted(widths)
    for first, end, width in wide:  # a cell over several columns widens the last of them if it has to
        covered = columns[bisect_left(columns, first):bisect_left(columns, end)]
        widths[covered[-1]] += max(0, width - sum(widths[c] + 2 for c in covered) + 2)
    begins = dict(zip(columns, accumulate((widths[c] + 2 for c in columns), initial=0)))
    for row in rows:
        for n in range(max(len(lines) for _, _, lines in row)):
            line = ""
            for column, _, lines in row:
                if n < len(lines) and lines[n]:
                    line = line.ljust(begins[column]) + lines[n]
            page.add(line.rstrip())
            page.end_line()


def render(root: Node, depth: int = 0) -> str:
    """The visible text below a node.

    Elements wait on a list, not on Python's stack, so they may nest to any depth. Tables
    within more than DEEPEST_TABLE others are written without alignment.
    """
    page = _Page()
    lists: list[list] = []  # [tag, next number] of the lists around the current place
    todo: list = list(reversed(root.children))
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            page.write(item)
        elif isinstance(item, list):  # the rows of a table
            page.end_line()
            _write_rows(item, page, depth)
        elif isinstance(item, tuple):  # the end of an element
            tag, width = item
            page.end_line(gap=tag in APART and not lists)
            if tag in LISTS:
                lists.pop()
            elif tag == "li":
                page.end_item(width)
            elif tag == "pre":
                page.pre -= 1
        elif not item.shown:
            continue
        elif item.tag == "br":
            page.end_line(force=True)
        elif item.tag not in BLOCK:
            if item.tag in (*CELLS, "text"):
                page.write(" ")
            todo += reversed(item.children)
        else:
            page.end_line(gap=item.tag in APART and not lists)
            width = 0
            if item.tag in LISTS:
                lists.append([item.tag, item.start])
            elif item.tag == "li":
                kind = lists[-1] if lists else ["ul", 1]
                mark = f"{kind[1]}. " if kind[0] == "ol" else "- "
                kind[1] += 1
                width = len(mark)
                page.begin_item(mark)
            elif item.tag == "pre":
                page.pre += 1
            todo.append((item.tag, width))
            if item.folded:
                summary = next((c for c in item.children if not isinstance(c, str) and c.tag == "summary"), None)
                todo += [summary] if summary else []
            elif item.tag == "table" and depth < DEEPEST_TABLE:
                # captions and text outside cells come first
                rows, loose = _table_parts(item)
                todo += [rows, *reversed(loose)]
            else:
                todo += reversed(item.children)
    return page.text()


def visible_text(page: str) -> str:
    return render(parse(page))


def extract(pages: DataFrame, keep: list[str], html_column: str = "html") -> DataFrame:
    """The visible text of each page, as ``row`` (the kept columns) and ``found`` with ``text``.

    Null, empty and invisible pages give an empty text.
    """
    found = StructType([StructField("text", StringType())])
    return scan(pages, html_column, keep, found,
                lambda texts: [pa.array([visible_text(t) for t in texts.to_pylist()], pa.string())])
