"""Synthetic test documents with nulls, duplicates, very long texts and conflicting column names."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """_key __key _salt _slice _slot _prints _digest key id row hash content digest keep_id group_size kept
    fingerprint component_id leader size position target label labels rank draw fold toxic Toxicity language secrets
    Slot shard token_ids decoded term _word _bits _cut wanted stays loses epoch""".split()


def prose(seed: object, words: int = 60) -> str:
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 5))) for _ in range(words)
    )


LONG_TEXT = prose("long", 300_000)

EDGE_CASE_ROWS = [
    (1, prose(1), "en", "web"),
    (2, prose(1).upper(), "en", "news"),
    (3, None, "en", "web"),
    (4, "", None, "web"),
    (5, " \t\n\x0b\x0c\r", "de", None),
    (6, "Él dijo: ÑANDÚ \U0001f600 x", "es", None),
    (7, "él dijo: ñandú \U0001f600 x", "es", "～"),
    (8, LONG_TEXT, "en", "\U0001f600"),
    (9, LONG_TEXT + " end", "en", "news"),
    (10, prose(10), "en", "web"),
    (10, prose(10), "en", "web"),
    (11, prose(11), "en", ""),
    (11, prose("the same id"), "en", ""),
    (None, prose(11), "en", "web"),
    (None, prose("no id"), None, "web"),
    (None, None, None, None),
    (-(2**63), "one", "en", "web"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame from (doc_id, text[, lang[, source]]) tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row)) for row in full_rows], pa.schema(COLUMNS)
    )
    return spark.createDataFrame(table)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of `CLASHING_NAMES`, a column with a dotted name and a non-comparable map column."""
    extra_columns = {name: F.lit(name) for name in CLASHING_NAMES}
    return df.withColumns(
        extra_columns
        | {"odd.name": F.lit(1), "properties": F.create_map(F.lit("a"), F.lit(1))}
    )


def assert_preserves_columns(result: DataFrame, *replaced: str) -> None:
    """Assert that each `with_clashing_columns` column appears once and is unchanged, except those in `replaced`."""
    names = [name.lower() for name in result.columns]
    assert len(names) == len(set(names))
    row = result.first().asDict()
    preserved = [name for name in CLASHING_NAMES if name.lower() not in replaced]
    assert [row[name] for name in (*preserved, "odd.name", "properties")] == [
        *preserved,
        1,
        {"a": 1},
    ]
