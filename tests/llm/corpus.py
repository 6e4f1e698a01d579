"""Synthetic text, and the edge-case rows that every operator must handle."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import make_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ta ti tu ma mi na no".split(),
    "bb": "str ung sch erz ölf ber cht ein".split(),
    "cc": "да ро ми же ст ку ля по".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "\x00\x00 \x00",
    "É é É 😀",
    "12 + 34",
]
# Column names that the operators use internally, and one that needs quoting.
COLLIDING_COLUMNS = [
    "node",
    "count",
    "key",
    "digest",
    "score",
    "document",
    "salt",
    "kept",
    "a.b",
]


def generate_text(num_words: int, seed: int, language: str = "aa") -> str:
    rng = Random(seed)
    syllable_counts = rng.choices((1, 2, 3, 4), k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=n)) for n in syllable_counts
    )


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words in the text with new ones."""
    words = text.split()
    for i in Random(seed).sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and the colliding columns."""
    return with_colliding_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("theirs")))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def collect_by_doc_id(data: DataFrame | pa.Table) -> dict[int, dict]:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return {row["doc_id"]: row for row in table.to_pylist()}


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
