"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from revtally.sources.inputs import create_small_dataframe

Document = tuple[int | None, str | None]

SYLLABLES = ("ka", "lo", "mi", "ner", "tus")

# Column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "salt",
        "salts",
        "doc",
        "block",
        "group",
        "start",
        "end",
        "value",
        "kind",
        "count",
    ),
    *(
        "leader",
        "root",
        "rank",
        "number",
        "chunk",
        "part",
        "pair",
        "side",
        "list",
        "with.dot",
    ),
)


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate random words of two to five syllables. Different seeds share no long passage."""
    rng = Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 5)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


LONG_TEXT = generate_text(0, 60_000)

# Nulls, blanks, duplicate rows, a duplicate ID, special characters, and very long texts and words.
EDGE_CASE_DOCUMENTS: list[Document] = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f"),
    (None, None),
    (None, generate_text(901, 30)),
    (904, generate_text(901, 30)),
    (904, generate_text(901, 30)),
    (905, generate_text(902, 30)),
    (905, generate_text(903, 30)),
    (-906, "Ünï\u00a0çode 😀 \0 ▁ İ 工作\u2003e\u0301"),
    (907, LONG_TEXT),
    (908, f"{LONG_TEXT} end"),
    (909, "a" * 200_000),
]


def make_corpus(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id``, ``text`` and the conflicting columns."""
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("own") for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)}
    )


def collect_and_check_columns(df: DataFrame) -> list[dict]:
    """Collect rows, asserting that conflicting columns are intact and no internal columns leak."""
    assert len(set(df.columns)) == len(df.columns)
    assert not [name for name in df.columns if name.startswith("_")]
    rows = df.toArrow().to_pylist()
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return rows


def to_sorted_tuples(rows: Iterable[dict], *columns: str) -> list[tuple]:
    """Return the given columns as sorted tuples for order-independent comparison."""
    return sort_rows(tuple(row[name] for name in columns) for row in rows)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0
