"""Rendering web pages as plain text, as a reader would see them.

A page becomes a tree with the tags that HTML implies, and the tree becomes
text: blocks are set apart, list items carry their marks, table cells are
aligned in columns, and what a browser would hide is left out.
"""

from __future__ import annotations

import bisect
import html
import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that a browser does not show.
HIDDEN = frozenset("head title script style template noscript iframe noembed noframes datalist object svg canvas audio video".split())
#: Blocks set apart by a blank line, and those that only begin a new line.
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr fieldset".split())
LINED = frozenset(
    "html body div article section nav aside header footer main address form li dt dd tr caption figcaption details"
    " summary legend option center menu dir thead tbody tfoot hgroup search".split()
)
#: Elements that may stand in the head; anything else ends it.
IN_HEAD = frozenset("title meta link style script base template noscript basefont bgsound noframes".split())
#: What an opening tag closes first, and the elements that stop the search for it.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, {"body"}),
}
CLOSES_PARAGRAPH = (SPACED | LINED) - {"option", "caption", "tr", "thead", "tbody", "tfoot", "legend"}
PARAGRAPH_STOPS = {"td", "th", "table", "button", "caption", "object"}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.DOTALL
)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
DECLARATION = re.compile(r"\s*(display|visibility)\s*:\s*([\w-]+)\s*(!\s*important)?\s*", re.IGNORECASE)
#: Form fields whose value a browser shows as text.
SHOWN_FIELDS = frozenset(
    "text search email url tel number date month week time datetime-local submit reset button".split()
)
COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
STYLE_PIECE = re.compile(r"([^{};]*)([{};]|\Z)")
SIMPLE_SELECTOR = re.compile(r"([.#]?)([\w-]+)")
LENGTH = re.compile(r"(\d+(?:\.\d+)?|\.\d+)(px|r?em|)")
COMPARISON = re.compile(r"\s*([<>]=?|=)\s*")
COMPARE = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge, "=": operator.eq}
#: The ordinary screen that style rules are read for.
SCREEN_SIZES = {"width": 1280.0, "height": 800.0, "device-width": 1280.0, "device-height": 800.0}
SCREEN_TRAITS = {
    "orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine",
    "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference", "scripting": "enabled",
}
BLANKS = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Node:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Node | str] = field(default_factory=list)


def _attributes(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def parse(page: str) -> Node:
    """Build the element tree; missing end tags are supplied and stray ones ignored."""
    root = Node("#root")
    stack = [root]

    def close(tags: set[str], stops: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                del stack[depth:]
                return
            if stack[depth].tag in stops:
                return

    def add_text(text: str) -> None:
        text = html.unescape(text)
        if stack[-1].tag == "head" and text.strip(" \t\n\r\f"):
            stack.pop()
        stack[-1].children.append(text)

    at = 0
    while match := MARKUP.search(page, at):
        if match.start() > at:
            add_text(page[at : match.start()])
        at = match.end()
        slash, tag, rest = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if slash:
            if tag in VOID:
                continue
            # An end tag inside a cell does not reach beyond its table.
            close({tag}, {"table"} if tag not in ("table", "body", "html") else set())
            continue
        if stack[-1].tag == "head" and tag not in IN_HEAD:
            if tag in ("html", "head"):
                continue
            stack.pop()
        if tag in CLOSES_PARAGRAPH:
            close({"p"}, PARAGRAPH_STOPS)
        if tag in CLOSED_BY:
            close(*CLOSED_BY[tag])
        node = Node(tag, _attributes(rest) if rest.strip(" /\n\t") else {})
        stack[-1].children.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.IGNORECASE).search(page, at)
            stop = end.start() if end else len(page)
            node.children.append(html.unescape(page[at:stop]) if tag in ("textarea", "title") else page[at:stop])
            at = stop
            stack.append(node)
        elif tag not in VOID:
            stack.append(node)
    if at < len(page):
        add_text(page[at:])
    return root


def _size(text: str) -> float | None:
    """Pixels of a length or of the screen's own measure."""
    if text in SCREEN_SIZES:
        return SCREEN_SIZES[text]
    found = LENGTH.fullmatch(text)
    return float(found[1]) * (16 if found[2].endswith("em") else 1) if found else None


def _has_feature(feature: str) -> bool | None:
    """Whether an ordinary screen has a media feature; None if it is not known."""
    name, colon, value = (part.strip() for part in feature.partition(":"))
    if colon:
        if name in SCREEN_TRAITS:
            return SCREEN_TRAITS[name] == value
        sign = {"min-": ">=", "max-": "<="}.get(name[:4])
        feature = f"{name[4:]}{sign}{value}" if sign else f"{name}={value}"
    elif name in SCREEN_TRAITS or name in SCREEN_SIZES or name == "color":
        return SCREEN_TRAITS.get(name) != "no-preference"
    parts = COMPARISON.split(feature.strip())
    sizes = [_size(part) for part in parts[::2]]
    if len(sizes) < 2 or None in sizes:
        return None
    return all(COMPARE[sign](a, b) for a, sign, b in zip(sizes, parts[1::2], sizes[1:]))


def on_screen(media: str) -> bool:
    """Whether a list of media queries applies to an ordinary screen."""

    def holds(query: str) -> bool | None:
        query = query.strip()
        if query.startswith("not ") or query.startswith("not("):
            inner = None if query[3:].strip().startswith("not") else holds(query[3:])
            return None if inner is None else not inner
        for word, decides in ((" or ", True), (" and ", False)):
            if word in query:
                found = [holds(part) for part in query.split(word)]
                return decides if decides in found else None if None in found else not decides
        if query.startswith("("):
            return _has_feature(query.strip("() "))
        return query in ("all", "screen")

    queries = BLANKS.sub(" ", media.lower().replace(")and", ") and").replace("and(", "and (")).strip()
    return not queries or any(holds(query.strip().removeprefix("only ")) for query in queries.split(","))


def _screen_rules(css: str) -> Iterator[tuple[str, str]]:
    """(selectors, declaration) of all rules that apply to an ordinary screen."""
    open_blocks = [("", True)]
    for text, end in STYLE_PIECE.findall(COMMENT.sub(" ", css)):
        selectors, applies = open_blocks[-1]
        text = text.strip()
        if end == "{":
            if text[:6].lower() == "@media":
                open_blocks.append((selectors, applies and on_screen(text[6:])))
            else:
                open_blocks.append(("" if text.startswith("@") else text, applies))
            continue
        if applies and selectors and text:
            yield selectors, text
        if end == "}" and len(open_blocks) > 1:
            open_blocks.pop()


#: The deciding values of display and visibility, by selector: (kind, name) -> property -> (rank, value).
Rules = dict[tuple[str, str], dict[str, tuple[tuple, str]]]


def _style_rules(root: Node) -> Rules:
    """What the page's own rules say of classes (.), ids (#) and tags.

    As in a browser, important declarations outrank others, ids outrank classes
    and those tags, and of equal rules the later wins.
    """
    rules: Rules = {}
    order, todo = 0, [root]
    while todo:
        node = todo.pop()
        if node.tag == "style" and on_screen(node.attributes.get("media", "")):
            for selectors, text in _screen_rules("".join(c for c in node.children if isinstance(c, str))):
                if not (told := DECLARATION.fullmatch(text)):
                    continue
                order += 1
                for selector in selectors.split(","):
                    if match := SIMPLE_SELECTOR.fullmatch(selector.strip()):
                        rank = (bool(told[3]), ("", ".", "#").index(match[1]), order)
                        values = rules.setdefault(match.groups(), {})
                        values[told[1].lower()] = max(values.get(told[1].lower(), ((), "")), (rank, told[2].lower()))
        todo += [c for c in reversed(node.children) if isinstance(c, Node)]
    return rules


def _look(node: Node, rules: Rules) -> tuple[str | None, str | None]:
    """The display and visibility that are set for an element itself."""
    if node.tag in HIDDEN:
        return "none", None
    told = []
    if rules:
        names = [("", node.tag), ("#", node.attributes.get("id", ""))]
        names += [(".", name) for name in node.attributes.get("class", "").split()]
        told = [rules[name] for name in names if name in rules]
    if node.attributes.get("style"):
        for k, text in enumerate(node.attributes["style"].split(";")):
            if found := DECLARATION.fullmatch(text):
                told.append({found[1].lower(): ((bool(found[3]), 3, k), found[2].lower())})
    if "hidden" in node.attributes:
        told.append({"display": ((False, -1, 0), "none")})
    if not told:
        return None, None
    display, visibility = (max((v[p] for v in told if p in v), default=((), None))[1] for p in ("display", "visibility"))
    return display, visibility


class Writer:
    """Collects text, collapsing white space and keeping at most one blank line."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks = 0  # line breaks owed before the next text
        self.space = False

    def line(self, breaks: int = 1) -> None:
        self.breaks = max(self.breaks, breaks)

    def text(self, text: str, exact: bool = False) -> None:
        if not exact:
            text = BLANKS.sub(" ", text)
            if text == " " or not text:
                self.space |= bool(text)
                return
            lead, text, trail = text[0] == " ", text.strip(" "), text[-1] == " "
        else:
            lead = trail = False
        if self.breaks:
            if self.parts:
                self.parts.append("\n" * self.breaks)
        elif (self.space or lead) and self.parts and not self.parts[-1].endswith((" ", "\n")):
            self.parts.append(" ")
        self.breaks, self.space = 0, trail
        self.parts.append(text)

    def result(self) -> str:
        return "".join(self.parts)


@dataclass
class Cell:
    text: str
    across: int = 1
    down: int = 1


def _span(text: str | None, most: int) -> int:
    return min(int(text), most) or 1 if text and re.fullmatch(r"[0-9]{1,9}", text) else 1


def _table(rows: list[list[Cell]]) -> str:
    """Lines of cells, each column as wide as its widest cell of one line.

    Cells over several columns or rows keep their places, so that the others stay aligned.
    """
    placed: list[list[tuple[int, int, str]]] = []
    covered: dict[int, int] = {}
    for row in rows:
        line, at = [], 0
        below = {column: left - 1 for column, left in covered.items() if left > 1}
        for cell in row:
            while at in covered:
                at += 1
            line.append((at, at + cell.across, cell.text))
            if cell.down > 1:
                below |= dict.fromkeys(range(at, at + cell.across), cell.down - 1)
            at += cell.across
        covered = below
        if any(text for _, _, text in line):
            placed.append(line)
    columns = sorted({start for line in placed for start, _, _ in line})
    number = {start: k for k, start in enumerate(columns)}
    widths = [0] * len(columns)
    sized = [
        (bisect.bisect_left(columns, end) - number[start], number[start], len(text))
        for line in placed
        if not any("\n" in text for _, _, text in line)
        for start, end, text in line[:-1]
    ]
    # Cells over several columns widen the last of them where the others leave too little room.
    for count, k, length in sorted(sized):
        taken = sum(widths[k : k + count - 1]) + 2 * (count - 1)
        widths[k + count - 1] = max(widths[k + count - 1], length - taken)
    offsets = [0]
    for width in widths:
        offsets.append(offsets[-1] + width + 2)
    lines = []
    for line in placed:
        if any("\n" in text for _, _, text in line):
            lines.append("\n".join(text for _, _, text in line if text))
            continue
        parts, length = [], 0
        for start, _, text in line:
            if text:
                gap = max(offsets[number[start]] - length, 2 if parts else 0)
                parts += [" " * gap, text]
                length += gap + len(text)
        lines.append("".join(parts))
    return "\n".join(lines)


def render(page: str | None) -> str:
    """The visible text of a page; a null or empty page has none."""
    if not page:
        return ""
    root = parse(page)
    rules = _style_rules(root)
    out = Writer()
    writers = [out]
    tables: list[list[list[Cell]]] = []
    visible = [True]
    lists: list[int | None] = []
    pre = 0
    todo: list[tuple[Node | str, bool]] = [(root, True)]
    while todo:
        node, entering = todo.pop()
        if isinstance(node, str):
            if visible[-1]:
                writers[-1].text(node, exact=pre > 0)
            continue
        tag = node.tag
        apart = 2 if tag in SPACED else 1 if tag in LINED else 0
        if entering:
            display, visibility = _look(node, rules)
            if display == "none":
                continue
            seen = visible[-1] if visibility in (None, "inherit") else visibility not in ("hidden", "collapse")
            if tag == "br":
                writers[-1].line(writers[-1].breaks + 1 if writers[-1].breaks else 1)
                continue
            if tag in ("img", "input"):
                kind = "image" if tag == "img" else node.attributes.get("type", "text").lower()
                shown = node.attributes.get("alt" if kind == "image" else "value", "")
                if seen and shown and (kind == "image" or kind in SHOWN_FIELDS):
                    writers[-1].text(shown)
                continue
            # A list inside an item follows it without a blank line.
            apart = 1 if tag in ("ul", "ol") and lists else apart
            if apart:
                writers[-1].line(apart)
            if tag in VOID:
                continue
            if tag in ("ul", "ol"):
                start = node.attributes.get("start", "1")
                lists.append(int(start) if tag == "ol" and re.fullmatch(r"-?\d{1,9}", start) else 1 if tag == "ol" else None)
            elif tag == "li":
                count = lists[-1] if lists else None
                mark = "- " if count is None else f"{count}. "
                if count is not None:
                    lists[-1] = count + 1
                if seen:
                    writers[-1].text("  " * (len(lists) - 1) + mark, exact=True)
            elif tag == "pre":
                pre += 1
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in ("td", "th", "caption") and tables:
                writers.append(Writer())
            visible.append(seen)
            todo.append((node, False))
            todo += [(child, True) for child in reversed(node.children)]
            continue
        visible.pop()
        if tag in ("ul", "ol"):
            lists.pop()
            apart = 1 if lists else apart
        elif tag == "pre":
            pre -= 1
        elif tag == "caption" and tables:
            tables[-1].append([Cell(writers.pop().result())])
            continue
        elif tag in ("td", "th") and tables:
            if not tables[-1]:
                tables[-1].append([])
            look = node.attributes
            spans = _span(look.get("colspan"), 1000), _span(look.get("rowspan"), 65534)
            tables[-1][-1].append(Cell(writers.pop().result(), *spans))
            continue
        elif tag == "table":
            text = _table(tables.pop())
            if text:
                writers[-1].line(apart)
                writers[-1].text(text, exact=True)
        if apart:
            writers[-1].line(apart)
    return out.result()


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [render(page.as_py()) for page in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Render every page as (id, text).

    Null and empty pages give an empty text.  Pages are rendered one by one, so
    repeated rows and null ids stay as they are, and other columns are ignored.
    """
    work = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
    kind = work.schema["id"].dataType.simpleString()
    return work.mapInArrow(_render, f"id {kind}, text string").withColumnRenamed("id", id_col)
