"""Small test corpora. All texts, labels and sites are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

SYLLABLES = {
    "en": ("th", "er", "ing", "wh", "ou", "sh", "ly", "ed", "an", "st"),
    "fr": ("eau", "é", "oi", "que", "è", "ment", "ç", "ai", "elle", "eux"),
    "ru": ("ст", "но", "то", "на", "ен", "ов", "ни", "ра", "во", "ко"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "12 345",
    "two  words ",
    "\x00 nul \x0b\x0c\xa0 \u2028\x85 end",
    "𝔠𝔞𝔣é ▁ 日本語のテキスト 👩‍👩‍👧 İẞ",
    "a" * 3000,
)

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "doc",
    "variant",
    "_doc",
    "_variant",
    "_fields",
    "_kept",
    "_digest",
    "bucket",
    "a.b",
)


def prose(chance: random.Random, words: int, lang: str = "en") -> str:
    """Generate random words from the syllables of one language."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(chance.choices(syllables, k=chance.randint(1, 4))) for _ in range(words)
    )


def junk(chance: random.Random, words: int) -> str:
    """Generate low-quality text using one of three noise patterns."""
    text = prose(chance, words)
    noisy_variants = (
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        "| " * words,
    )
    return chance.choice(noisy_variants)


def replace_random_words(chance: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text``."""
    words = text.split(" ")
    for index in chance.sample(range(len(words)), num_edits):
        words[index] = prose(chance, 1, "fr")
    return " ".join(words)


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs and add edge-case texts, a duplicate row, and duplicate, null and extreme IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]))
    first_text = rows[0][1]
    return [
        *rows,
        rows[1],
        (2, "another text under one id"),
        (None, first_text),
        (-(2**62), rows[3][1]),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, any extra columns and ``COLLIDING_COLUMNS``."""
    df = spark.createDataFrame(
        rows, f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}"
    )
    return df.coalesce(3).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, lit("untouched"))
    )


def collect_checked_rows(df: DataFrame) -> list:
    """Collect rows, asserting that column names are unique and ``COLLIDING_COLUMNS`` are intact."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == "untouched" for row in rows for name in COLLIDING_COLUMNS)
    return rows


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders null IDs last."""
    return float("inf") if doc_id is None else doc_id


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def find_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict[Hashable, set]:
    """Map each node to its connected component by comparing all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
