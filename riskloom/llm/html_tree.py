"""A lenient HTML tree builder that keeps only the content a browser would render.

It follows the parts of the HTML standard that determine which text is visible and which block contains it:
implied end tags, scopes, implied table rows and cells, and raw text. It runs in linear time on any input.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, from the parsing and rendering sections of the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer"
    )
    | _tag_set(
        "form header hgroup hr legend li listing main nav p pre search section summary table xmp"
    )
)
_VOID_TAGS = _tag_set(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_NON_RENDERED_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template"
)
_NON_RENDERED_TAGS |= _tag_set("title video")
_DEFAULT_SCOPE = CELL_TAGS | _tag_set("applet caption marquee object table template")
_TABLE_SCOPE = _tag_set("table template")
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption colgroup tr")
_ITEM_SCOPE = _DEFAULT_SCOPE | (BLOCK_TAGS - _tag_set("address div p"))
# Maps a start tag to (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _ITEM_SCOPE),
    "a": (_tag_set("a"), _DEFAULT_SCOPE | BLOCK_TAGS),
    "button": (_tag_set("button"), _DEFAULT_SCOPE),
    "option": (_tag_set("option"), _tag_set("datalist select")),
    "optgroup": (_tag_set("optgroup option"), _tag_set("select")),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _tag_set("ruby"))),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+) (?P<rest>(?:=\s*+"[^"]*+"? | =\s*+'[^']*+'? | [^>])*+) >?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S*))["']?)?"""
)
_CSS_DECLARATION_PATTERN = re.compile(
    r"/\*.*?(?:\*/|\Z)|(?<![\w-])([\w-]++)\s*+:\s*+([\w-]++)\s*+(!\s*+important)?",
    re.DOTALL,
)
_VISIBILITY = {"visible": True, "initial": True, "hidden": False, "collapse": False}
# Browsers also limit nesting depth. The content of deeper elements is flattened into the ancestor at this depth.
MAX_DEPTH = 128


@dataclass
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    visible: bool = True


def parse(html: str) -> Element:
    """Parse a page into a tree of its visible content and return the root element."""
    builder = _TreeBuilder()
    for token_type, value, raw_attrs in _tokenize(
        html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "")
    ):
        if token_type == "text":
            builder.text(value)
        elif token_type == "start":
            builder.start(value, raw_attrs)
        else:
            builder.end(value)
    return builder.stack[0]


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    pos = int(html.startswith("\ufeff"))
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield "text", _decode_entities(html[pos : match.start()]), ""
        pos = match.end()
        if tag := (match["name"] or "").lower():
            yield "end" if match["end"] else "start", tag, match["rest"]
            if tag in _RAW_TEXT_TAGS and not match["end"]:
                end_match = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                    html, pos
                )
                raw_text = html[pos : end_match.start() if end_match else None]
                pos += len(raw_text)
                yield "text", (
                    _decode_entities(raw_text) if tag == "textarea" else raw_text
                ), ""
    yield "text", _decode_entities(html[pos:]), ""


def _decode_entities(text: str) -> str:
    """Decode character references, truncating overlong numbers, which Python rejects and are out of range anyway."""
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


def _parse_inline_style(element: Element) -> dict[str, str]:
    """Map inline style properties to keywords. ``!important`` declarations take precedence, then the last one."""
    if "style" not in element.attributes:
        return {}
    declarations = _CSS_DECLARATION_PATTERN.findall(element.attributes["style"].lower())
    return {
        name: value
        for name, value, _ in sorted(
            declarations, key=lambda declaration: bool(declaration[2])
        )
    }


def _is_hidden(element: Element, display: str | None) -> bool:
    hidden_by_default = "hidden" in element.attributes or (
        element.tag == "dialog" and "open" not in element.attributes
    )
    return element.tag in _NON_RENDERED_TAGS or (
        display == "none" if display else hidden_by_default
    )


class _TreeBuilder:
    """Builds the tree using a stack of open elements. Hidden elements are pushed but never attached to a parent.

    An element that only has ``visible=False`` stays in the tree without its text, and its descendants can
    override that visibility.
    """

    def __init__(self):
        self.stack = [Element("body")]
        self.depths: dict[str, list[int]] = defaultdict(list)

    def text(self, text: str) -> None:
        if text and self.stack[-1].visible:
            self.stack[-1].children.append(text)

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in ("html", "head", "body") or (
            tag in _TABLE_PART_TAGS and not self._prepare_table(tag)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _DEFAULT_SCOPE | {"button"})
        if tag in HEADING_TAGS and self.stack[-1].tag in HEADING_TAGS:
            self._pop_to(len(self.stack) - 1)
        if tag == "table":
            self._close(("table",), _DEFAULT_SCOPE)
        attributes = [
            (name.lower(), "".join(values))
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        ]
        self._open(Element(tag, dict(reversed(attributes))))
        if tag in _VOID_TAGS or (
            raw_attrs.endswith("/") and self._innermost(("svg", "math"))
        ):
            self._pop_to(len(self.stack) - 1)

    def end(self, tag: str) -> None:
        if self.stack[-1].tag == tag and len(self.stack) > 1:
            self._pop_to(len(self.stack) - 1)
        elif tag == "br" or (
            tag == "p" and not self._close(("p",), _DEFAULT_SCOPE | {"button"})
        ):
            self.stack[-1].children.append(Element(tag))
        elif tag in _TABLE_PART_TAGS or tag in _TABLE_SCOPE:
            self._close((tag,), _TABLE_SCOPE if tag != "template" else ())
        elif tag != "p":
            scope_tags = (
                _DEFAULT_SCOPE
                if tag in BLOCK_TAGS or tag in _NON_RENDERED_TAGS
                else _DEFAULT_SCOPE | LIST_TAGS
            )
            self._close(HEADING_TAGS if tag in HEADING_TAGS else (tag,), scope_tags)

    def _prepare_table(self, tag: str) -> bool:
        """Close the cells and rows that ``tag`` ends and open a row if a cell needs one. Return False outside a table."""
        table_depth = self._innermost(_TABLE_SCOPE)
        if not table_depth:
            return False
        parent_tags = (
            ROW_GROUP_TAGS | {"tr"}
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS if tag == "tr" else ()
        )
        self._pop_to(max(table_depth, self._innermost(parent_tags)) + 1)
        if tag in CELL_TAGS and self.stack[-1].tag != "tr":
            self._open(Element("tr"))
        return True

    def _open(self, element: Element) -> None:
        siblings = self.stack[-1].children
        style = _parse_inline_style(element)
        element.visible = _VISIBILITY.get(
            style.get("visibility"), self.stack[-1].visible
        )
        if not _is_hidden(element, style.get("display")):
            if len(self.stack) <= MAX_DEPTH or element.tag in _VOID_TAGS:
                siblings.append(element)
            else:
                element.children = siblings
                self._mark_edge(element)
        self.depths[element.tag].append(len(self.stack))
        self.stack.append(element)

    def _mark_edge(self, flattened: Element) -> None:
        if flattened.tag in BLOCK_TAGS or flattened.tag in _TABLE_PART_TAGS:
            flattened.children.append(Element("div"))

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0
        )

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost of ``tags`` and its descendants, unless one of ``scope_tags`` is open inside it."""
        depth = self._innermost(tags)
        if not depth or self._innermost(scope_tags) > depth:
            return False
        self._pop_to(depth)
        return True

    def _pop_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            element = self.stack.pop()
            self.depths[element.tag].pop()
            if len(self.stack) > MAX_DEPTH:
                self._mark_edge(element)
