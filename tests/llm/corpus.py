"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Column names the operators use internally, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "digest",
    "key",
    "row",
    "size",
    "count",
    "part",
    "node",
    "bucket",
    "taken",
    "words",
    "host",
    "kept",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Ünï çödé 雨 𝔸\xa0b \x00 \x1c",
    "<|endoftext|> </s> <s>",
    "x",
    None,
)

_SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu")


def random_words(
    rng: random.Random, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    """Generate words of one to four random syllables."""
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate a string of random words separated by single spaces."""
    return " ".join(random_words(rng, n_words, syllables))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def reference_html_lines(html: str) -> list[str]:
    """Extract the non-blank text lines of a simple page using the standard library HTML parser."""
    parts, open_tags = [], set()

    class LineParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            self.handle_endtag(tag)
            open_tags.add(tag)

        def handle_endtag(self, tag):
            open_tags.discard(tag)
            parts.append("" if tag in ("a", "b", "i", "span", "code") else "\n")

        def handle_data(self, text):
            if not open_tags & {"script", "style", "title"}:
                parts.append(
                    text if "pre" in open_tags else re.sub(r"[ \t\n]+", " ", text)
                )

    LineParser().feed(html + "<br>")
    return [line.strip() for line in "".join(parts).split("\n") if line.strip()]


def make_corpus(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with `CONFLICTING_COLUMNS` added to expose name collisions."""
    return (
        table(spark, schema, rows)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
    )
