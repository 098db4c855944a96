"""Parse the CSS rules of a page that affect what is displayed and can be matched against an element in isolation."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

from formcast.llm.html_tree import Element

_DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)")
_RELEVANT_PROPERTY = re.compile(
    r"(?:display|visibility|white-space)\s*:", re.IGNORECASE
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_SIMPLE_SELECTOR = re.compile(r"([a-zA-Z][\w-]*)?([.#][\w-]+)?")


def parse_declarations(text: str) -> dict[str, str]:
    """Extract the display, visibility and white-space values from a CSS declaration block."""
    return dict(_DECLARATION.findall(text.lower()))


class StyleRules:
    """Rules from a page's embedded style sheets whose selector is a tag, class or id, or a tag with one class or id.

    Rules that depend on surrounding elements, element state or media queries are not applied.
    """

    def __init__(self, sheets: list[Element]):
        self.rules: dict[tuple[str, str], dict[str, tuple]] = defaultdict(dict)
        screen_sheets = [
            sheet
            for sheet in sheets
            if sheet.attributes().get("media", "all") in ("all", "screen")
        ]
        css_texts = ["".join(sheet.children) for sheet in screen_sheets]
        for rule_index, (selectors, body) in enumerate(
            _iter_top_level_rules(
                "\n".join(filter(_RELEVANT_PROPERTY.search, css_texts))
            )
        ):
            for selector in filter(
                None,
                map(_SIMPLE_SELECTOR.fullmatch, map(str.strip, selectors.split(","))),
            ):
                tag = (selector[1] or "").lower()
                qualifier = selector[2] or ""
                precedence = (
                    qualifier.startswith("#"),
                    bool(qualifier),
                    bool(tag),
                    rule_index,
                )
                for name, value in parse_declarations(body).items():
                    self.rules[tag, qualifier][name] = precedence, name, value

    def __bool__(self) -> bool:
        return bool(self.rules)

    def style_of(self, tag: str, attributes: Mapping[str, str]) -> dict[str, str]:
        """Resolve an element's style by specificity, then source order. Its inline style overrides all rules."""
        qualifiers = [f".{name}" for name in attributes.get("class", "").split()] + [
            f"#{attributes.get('id', '')}"
        ]
        selectors = [
            (tag, ""),
            *[
                (selector_tag, qualifier)
                for qualifier in qualifiers
                for selector_tag in ("", tag)
            ],
        ]
        matching_rules = sorted(
            rule
            for selector in selectors
            for rule in self.rules.get(selector, {}).values()
        )
        return {name: value for _, name, value in matching_rules} | parse_declarations(
            attributes.get("style", "")
        )


def _iter_top_level_rules(sheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each top-level rule, skipping at-rules and their contents."""
    depth, selectors = 0, ""
    for text, brace in re.findall(r"([^{}]*+)([{}]|\Z)", _COMMENT.sub("", sheet)):
        if brace == "{":
            selectors = text.rpartition(";")[2] if depth == 0 else ""
            depth = depth + 1
        elif depth:
            depth -= 1
            if depth == 0 and selectors.strip():
                yield selectors, text
