"""Parse HTML into an element tree, inferring optional and missing tags."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories of the HTML standard.
VOID_TAGS = tag_set(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr"
)
RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
HEADING_TAGS = tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = tag_set("dir menu ol ul")
CELL_TAGS = tag_set("td th")
ROW_GROUP_TAGS = tag_set("thead tbody tfoot")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | tag_set("caption col colgroup tr")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hgroup hr legend li listing main nav p pre search section summary table xmp"
)

_DOCUMENT_TAGS = tag_set("html head body")
_FOREIGN_TAGS = tag_set("svg math")
_FORMATTING_TAGS = tag_set(
    "a b big code em font i nobr s small span strike strong tt u"
)
_SCOPE_TAGS = CELL_TAGS | tag_set("applet caption marquee object table template")
_TABLE_SCOPE_TAGS = tag_set("table template")
_TABLE_CONTAINER_TAGS = ROW_GROUP_TAGS | tag_set("table tr")
_STRUCTURAL_TAGS = BLOCK_TAGS | _SCOPE_TAGS

# Start tag -> (tags to close, scope boundaries). The innermost match is closed unless a boundary is open inside it.
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _SCOPE_TAGS | LIST_TAGS),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), _SCOPE_TAGS | {"ruby"})),
    "option": (tag_set("option"), _SCOPE_TAGS),
    "optgroup": (tag_set("optgroup"), _SCOPE_TAGS),
    "button": (tag_set("button"), _SCOPE_TAGS),
    "a": (tag_set("a"), _STRUCTURAL_TAGS),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element with a tag name, unparsed attribute text and child nodes (elements or strings)."""

    __slots__ = ("tag", "attribute_text", "children")

    def __init__(self, tag: str, attribute_text: str = ""):
        self.tag = tag
        self.attribute_text = attribute_text
        self.children: list[Element | str] = []

    def attributes(self) -> dict[str, str]:
        """Return attribute values keyed by lowercase name, keeping the first occurrence of a duplicate name."""
        matches = reversed(_ATTRIBUTE.findall(self.attribute_text))
        return {
            name.lower(): _decode_entities(double or single or unquoted)
            for name, double, single, unquoted in matches
        }


def parse_html(html: str) -> tuple[Element, list[Element]]:
    """Parse any string as HTML in linear time and return the root element and the style elements.

    The html, head and body elements are merged into a single root, since head content is never rendered.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.text(_decode_entities(html[position : markup.start()]))
        position = markup.end()
        is_end_tag, tag, attribute_text = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif builder.start(tag, attribute_text) and tag in RAW_TEXT_TAGS:
            end_match = _RAW_TEXT_END[tag].search(html, position)
            content = html[position : end_match.start()]
            position = end_match.end()
            builder.text(_decode_entities(content) if tag == "textarea" else content)
            builder.end(tag)
    builder.text(_decode_entities(html[position:]))
    return builder.open[0], builder.style_sheets


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text


class _TreeBuilder:
    """Builds the tree using a stack of open elements. `depths` indexes the stack by tag to avoid linear scans."""

    def __init__(self):
        self.open = [Element("body")]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.style_sheets: list[Element] = []

    def text(self, text: str) -> None:
        if self.open[-1].tag not in _TABLE_CONTAINER_TAGS or text.strip():
            self._append(text, fits_table=False)

    def start(self, tag: str, attribute_text: str = "") -> bool:
        """Handle a start tag and return whether its element remains open."""
        if tag in _DOCUMENT_TAGS:
            if tag != "head":
                self.open[0].attribute_text += attribute_text
            return False
        if tag in TABLE_PART_TAGS:
            if tag in ("col", "colgroup") or not self._make_room_in_table(tag):
                return False
        elif tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close(("p",), _SCOPE_TAGS)
            if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
                self._close_from(len(self.open) - 1)
            elif tag == "table" and self.open[-1].tag in _TABLE_CONTAINER_TAGS:
                self.end("table")

        element = Element(tag, attribute_text)
        self._append(element, fits_table=tag in TABLE_PART_TAGS)
        if tag == "style" and not self.depths.get("template"):
            self.style_sheets.append(element)
        if (
            tag in VOID_TAGS
            or attribute_text.endswith("/")
            and (tag in _FOREIGN_TAGS or self._innermost(_FOREIGN_TAGS))
        ):
            return False
        self.depths[tag].append(len(self.open))
        self.open.append(element)
        return True

    def end(self, tag: str) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag == self.open[-1].tag:
            self._close_from(len(self.open) - 1)
        elif tag == "br":
            self.start("br")
        elif tag == "p":
            if not self._close(("p",), _SCOPE_TAGS):
                self._append(Element("p"), fits_table=False)
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._close((tag,), _TABLE_SCOPE_TAGS)
        elif tag in _STRUCTURAL_TAGS:
            self._close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                () if tag == "template" else _SCOPE_TAGS,
            )
        elif self.depths.get(tag):
            # A formatting tag without attributes does not affect the output, so it can stay open around an unclosed block.
            is_plain_formatting = (
                not self.open[self.depths[tag][-1]].attribute_text
                and tag in _FORMATTING_TAGS
            )
            self._close(
                (tag,), _STRUCTURAL_TAGS if is_plain_formatting else _SCOPE_TAGS
            )

    def _make_room_in_table(self, tag: str) -> bool:
        """Close elements and open implied parents so a table part can be inserted. Return False outside a table."""
        table_depth = self._innermost(_TABLE_SCOPE_TAGS)
        if self.open[table_depth].tag != "table":
            return False
        parent_tags, implied_tag = (
            (("tr",), "tr")
            if tag in CELL_TAGS
            else (ROW_GROUP_TAGS, "tbody") if tag == "tr" else ((), None)
        )
        if implied_tag and self._innermost(parent_tags) < table_depth:
            self.start(implied_tag)
        self._close_from(max(table_depth, self._innermost(parent_tags)) + 1)
        return True

    def _append(self, node: Element | str, fits_table: bool) -> None:
        """Append a node to the current element, reparenting table content outside any cell to the table itself."""
        is_misplaced = not fits_table and self.open[-1].tag in _TABLE_CONTAINER_TAGS
        self.open[self.depths["table"][-1] if is_misplaced else -1].children.append(
            node
        )

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element matching any of `tags`, or 0 if there is none."""
        depth = 0
        for depths in filter(None, map(self.depths.get, tags)):
            depth = max(depth, depths[-1])
        return depth

    def _close(self, tags, boundary_tags) -> bool:
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(boundary_tags):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()
