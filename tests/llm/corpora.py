"""Small test corpora. All words and languages are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pa", "ti"],
    "bb": ["str", "öng", "ver", "sch", "eit", "ung"],
    "cc": ["да", "ны", "ко", "ри", "ше", "му"],
}

# Names that the operators use for temporary columns, and some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "row_no",
        "block",
        "hash",
        "part",
        "slot",
        "prefix",
        "first",
        "root",
        "identity",
    ),
    *(
        "group",
        "rest",
        "token",
        "place",
        "has_text",
        "text_sha256",
        "cells_0",
        "_salt",
        "a.b",
    ),
)


def make_random_text(n_words: int, seed: int, language: str = "aa") -> str:
    """Generate random text in one language, with about twelve words per line."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + ("\n" if rng.random() < 1 / 12 else " ") for word in words
    ).strip()


def make_edge_case_rows() -> list[Row]:
    """Build rows with nulls, blanks, exact/near/partial duplicates, repeated ids and long texts."""
    original = make_random_text(400, 1)
    shared_passage = make_random_text(60, 2)
    repeated_passage = make_random_text(40, 3)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "Two words\x1c here "),
        (6, "12 345 !?"),
        (7, "İstanbul ΟΔΟΣ it's <|endoftext|> 漢字 😀 é\x00"),
        (20, original),
        (10, original),
        (-5, original.replace(" ", " \t ")),
        (21, original.upper()),
        (22, original + " tail"),
        (30, f"{make_random_text(50, 4)} {shared_passage} {make_random_text(50, 5)}"),
        (31, f"{shared_passage}\n{make_random_text(80, 6, 'bb')}"),
        (2**40, f"{make_random_text(70, 7, 'cc')}  {shared_passage}"),
        (33, f"{repeated_passage} between {repeated_passage}"),
        (40, make_random_text(90, 8)),
        (40, make_random_text(90, 8)),
        (40, make_random_text(90, 9, "bb")),
        (None, make_random_text(90, 9, "bb")),
        (None, make_random_text(45, 10, "cc")),
        (None, make_random_text(45, 10, "cc")),
        (None, None),
        (50, make_random_text(25_000, 11)),
        (51, "x" * 3000),
        (52, "ha " * 2000 + "x" * 70),
        *(
            (100 + seed, make_random_text(10 + 7 * seed, 100 + seed, "bb"))
            for seed in range(20)
        ),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row], n_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": i, "text": text} for i, text in rows], schema
    )
    return spark.createDataFrame(table).coalesce(n_partitions)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, plus a non-orderable map column."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    return docs.withColumns(
        extra_columns | {"tags": F.create_map(F.lit("key"), F.lit(1))}
    )


def preserves_conflicting_columns(rows: list) -> bool:
    """Return whether the columns added by ``with_conflicting_columns`` are intact in all rows."""
    return all(
        row.tags == {"key": 1} and row[n] == "mine"
        for row in rows
        for n in CONFLICTING_COLUMN_NAMES
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing A-Z."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def nulls_last_key(doc_id: int | None) -> tuple:
    """Return a sort key that orders nulls last."""
    return doc_id is None, doc_id or 0
