"""Extract lines of text from HTML using only native Spark functions.

`html_text` builds a page's tree and renders its layout. This module only strips markup and splits the text into
lines, which is enough for comparing pages. Text is kept unless a regular expression can reliably tell it is hidden.
"""

from __future__ import annotations

import json
from html import unescape
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from formcast.llm.html_tree import BLOCK_TAGS, TABLE_PART_TAGS, VOID_TAGS

# A hidden element is recognised only if elements with the same tag are nested inside it at most this deep.
MAX_HIDDEN_NESTING = 8

_TAG_NAME_END = r"(?=[\s/>])"
_QUOTED_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+')"""
_TAG_REST = rf"(?:[^>=]++|{_QUOTED_VALUE}|=)*+(?:>|\z)"
_LINE_TAG = (
    rf"/?(?:{'|'.join(sorted(BLOCK_TAGS | TABLE_PART_TAGS | {'br'}))}){_TAG_NAME_END}"
)

_NON_TEXT_MARKUP = rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style|title|template|noscript){_TAG_NAME_END}.*?(?:</\1\s*>|\z))"
_LINE_BREAK = rf"(?i)<{_LINE_TAG}{_TAG_REST}"
_OTHER_TAG = rf"<[a-zA-Z/!?]{_TAG_REST}"
_HIDDEN_ATTRIBUTE = r"""\shidden(?=[\s/>=])|\sstyle\s*+=\s*+["']?[^"'>]*?(?<![\w-])display\s*+:\s*+none"""
# These two patterns start with a plain character so Java can skip ahead to it. A single space needs no replacement.
_PRE_TAG_BOUNDARY = r"<(?i)(?=/?pre[\s>])"
_COLLAPSIBLE_WHITESPACE = r"\s(?:\s++|(?<! ))"
_CHAR_REFERENCE = r"\A([a-zA-Z][a-zA-Z0-9]*+|#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6});"


def extract_text_lines(
    html: Column, max_hidden_nesting: int = MAX_HIDDEN_NESTING
) -> Column:
    """Extract a page's text as one trimmed line per block, removing scripts, styles, comments, hidden elements and tags.

    Whitespace, including line breaks, is collapsed except in preformatted text. Character references are decoded if
    they end in a semicolon. An element is hidden if it has the `hidden` attribute or an inline `display: none`.
    """
    visible_html = F.regexp_replace(
        F.regexp_replace(html, _NON_TEXT_MARKUP, ""),
        _build_hidden_element_pattern(max_hidden_nesting),
        "",
    )
    collapsed_html = F.array_join(
        F.transform(F.split(visible_html, _PRE_TAG_BOUNDARY), _collapse_whitespace), "<"
    )
    text = _decode_entities(
        F.regexp_replace(
            F.regexp_replace(collapsed_html, _LINE_BREAK, "\n"), _OTHER_TAG, ""
        )
    )
    return F.array_join(
        F.array_remove(F.transform(F.split(text, "\n"), trimmed), ""), "\n"
    )


def trimmed(line: Column) -> Column:
    """Strip leading and trailing whitespace from a line."""
    return F.btrim(line, F.lit(" \t\x0b\x0c\r"))


def _build_hidden_element_pattern(max_nesting: int) -> str:
    """Build a regex matching a hidden element through its end tag, or to the end of its line if an optional one is omitted."""
    hidden_lookahead = rf"(?=[^\s>]++(?!>)(?:[^\s>=]++|{_QUOTED_VALUE}|(?!{_HIDDEN_ATTRIBUTE})[^>])*+(?:{_HIDDEN_ATTRIBUTE}))"
    content = flat_content = rf"[^<]++|<(?!/?\1{_TAG_NAME_END})"
    for _ in range(max_nesting):
        content = rf"{flat_content}|<\1{_TAG_NAME_END}(?:{content})*+</\1\s*+>"
    closed = rf"(?!(?:{'|'.join(sorted(VOID_TAGS))}){_TAG_NAME_END})([^\s/>]++)(?:{content})*+</\1\s*+>"
    unclosed = rf"(?:p|li|dd|dt|td|th){_TAG_NAME_END}(?:[^<]++|<(?!{_LINE_TAG}))*+"
    return rf"(?i)<(?=[a-z]){hidden_lookahead}(?:{closed}|{unclosed})"


def _collapse_whitespace(part: Column, place: Column) -> Column:
    """Collapse whitespace in an HTML fragment unless it is preformatted. The fragment excludes its leading `<`."""
    is_preformatted = (place > 0) & ~part.startswith("/")
    return F.when(is_preformatted, part).otherwise(
        F.regexp_replace(part, _COLLAPSIBLE_WHITESPACE, " ")
    )


def _decode_entities(text: Column) -> Column:
    """Decode HTML entities, handling each ampersand-delimited segment separately to avoid double decoding."""

    def decode_segment(segment: Column, place: Column) -> Column:
        name = F.regexp_extract(segment, _CHAR_REFERENCE, 1)
        character = F.when(
            name != "",
            F.coalesce(
                F.try_element_at(_build_entity_map(), name),
                _decode_numeric_entity(name),
            ),
        )
        decoded = F.concat(character, F.substr(segment, F.length(name) + 2))
        return F.when(place == 0, segment).otherwise(
            F.coalesce(decoded, F.concat(F.lit("&"), segment))
        )

    return F.array_join(F.transform(F.split(text, "&"), decode_segment), "")


def _build_entity_map() -> Column:
    """Build a lookup map of named HTML entities and numeric references up to the no-break space.

    Not all of those numbers decode to their own code point. Spark scans maps linearly, so the HTML 4 names come first.
    """
    names = [
        *sorted(name2codepoint, key=name2codepoint.get),
        *[f"#{number}" for number in range(0xA1)],
    ]
    names += [name.rstrip(";") for name in html5]
    entity_map = {name: unescape(f"&{name};").replace("\xa0", " ") for name in names}
    return F.from_json(F.lit(json.dumps(entity_map)), "map<string, string>")


def _decode_numeric_entity(name: Column) -> Column:
    """Decode a numeric reference such as #8217 or #x2019, returning U+FFFD for an invalid code point."""
    decimal = F.substr(name, F.lit(2))
    hexadecimal = F.conv(F.substr(name, F.lit(3)), 16, 10)
    code_point = F.coalesce(decimal.try_cast("int"), hexadecimal.cast("int"))
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    return F.when(name.startswith("#"), F.when(is_valid, character).otherwise("�"))
