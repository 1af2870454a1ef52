"""Tests for shard lookup table balance and stability, and for shard output files."""

from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from shoptrail.llm import queries, sharding
from tests.comparison import assert_same_rows, get_physical_plan, query
from tests.llm.made_up import EDGE_CASE_ROWS, assert_preserves_columns

NAMES = [f"{number:03}" for number in range(50)]


def expected_slot(key):
    hashed = xxh64_intdigest(b"" if key is None else str(key).encode(), 42)
    return (hashed - 2**64 * (hashed >= 2**63)) % sharding.TABLE_SIZE


def test_assigns_slots_round_robin_in_preference_order():
    def get_preferred_slots(name):
        offset = xxh64_intdigest(name.encode(), 0) % 11
        step = xxh64_intdigest(name.encode(), 1) % 10 + 1
        return [(offset + i * step) % 11 for i in range(11)]

    shard_by_slot = {}
    for name in "abcabcabcab":
        shard_by_slot[
            next(
                slot for slot in get_preferred_slots(name) if slot not in shard_by_slot
            )
        ] = name
    assert sharding.build_lookup_table(["c", "a", "b"], 11) == [
        shard_by_slot[slot] for slot in range(11)
    ]


def test_slots_are_balanced_and_few_are_remapped_on_shard_removal():
    before = sharding.build_lookup_table(NAMES)
    after = sharding.build_lookup_table(NAMES[:20] + NAMES[21:])
    assert set(Counter(before).values()) == {1310, 1311}
    assert sum(
        old not in (new, NAMES[20]) for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("names", "size"),
    [("ab", 9), ("ab", 2**31 - 1), ("", 7), ("aa", 7), ("abc", 2), ([""], 7)],
)
def test_rejects_invalid_shard_names_or_table_size(names, size):
    with pytest.raises(ValueError, match="must be"):
        sharding.build_lookup_table(list(names), size)


def test_edge_case_rows_are_assigned_without_shuffle_and_written_intact(
    odd_docs, tmp_path
):
    assert ") Exchange" not in get_physical_plan(
        sharding.assign_shards(odd_docs, NAMES)
    )
    table = sharding.build_lookup_table(NAMES)
    written_df = sharding.write_shards(odd_docs, str(tmp_path / "shards"), NAMES)
    expected = [
        (key, text, expected_slot(key), table[expected_slot(key)])
        for key, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        written_df.select("doc_id", "text", "slot", "shard").collect(), expected
    )
    assert_preserves_columns(written_df, "slot", "shard")


def test_corpus_output_is_partitioned_by_shard(spark, corpus_dir, tmp_path):
    table = sharding.build_lookup_table(queries.SHARDS)
    ids = query(corpus_dir, "SELECT doc_id FROM documents")
    actual = queries.document_shards(spark, corpus_dir, str(tmp_path)).collect()
    assert_same_rows(
        actual, [(key, expected_slot(key), table[expected_slot(key)]) for (key,) in ids]
    )
    assert {folder.name for folder in tmp_path.glob("shards/*=*")} == {
        f"shard={name}" for name in queries.SHARDS
    }


def test_empty_input_returns_no_rows(no_docs, tmp_path):
    assert (
        sharding.write_shards(no_docs, str(tmp_path / "shards"), NAMES).collect() == []
    )
