import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from plumecast.llm import jobs
from plumecast.llm.sharding import (
    assign_shards,
    find_moved_rows,
    rendezvous_shard,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    spark_hash,
    write_tables,
)
from tests.support import collect_sorted_tuples


def group_slots_by_shard(rows) -> dict[int, list[int]]:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    return {shard: sorted(slots) for shard, slots in slots_by_shard.items()}


def test_slots_are_contiguous_and_adding_shard_moves_rows_only_to_new_shard(
    spark, tmp_path
):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(0, 100_000), *["copy"] * 4000])
    )
    rows += [rows[3], (None, "no id"), (None, None)]

    result_df = jobs.shard_assignments(spark, write_tables(tmp_path, documents=rows))
    actual = result_df.collect()

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(row[:4] for row in actual) == Counter(
        (doc_id, len(data) + 16, zlib.crc32(data), "key") for doc_id, data in encoded
    )
    slots_by_shard = group_slots_by_shard(actual)
    assert sorted(slots_by_shard) == list(range(40))
    assert all(
        slots == list(range(len(slots))) and 60 < len(slots) < 140
        for slots in slots_by_shard.values()
    )
    assert all(row.grown_shard in (row.shard, 40) for row in actual)
    assert 60 < sum(row.grown_shard == 40 for row in actual) < 140
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row.doc_id for row in actual}
    )
    assert "Python" not in get_physical_plan(result_df)


def test_shards_and_slots_match_reference_rendezvous_hashing(spark):
    weights = [1, 0, 2.5, 4]
    keys_by_shard = defaultdict(list)

    def compute_score(key: int, shard: int) -> float:
        hash_value = spark_hash("i q", shard, spark_hash("i q", 7, key)) % 2**64
        return -weights[shard] / math.log(((hash_value >> 12) + 0.5) / 2**52)

    for key in sorted(
        range(-500, 500), key=lambda key: spark_hash("4s i q", b"slot", 7, key)
    ):
        keys_by_shard[
            max(range(len(weights)), key=lambda shard: compute_score(key, shard))
        ].append(key)
    strided_keys = {
        shard: [key for offset in range(8) for key in keys[offset::8]]
        for shard, keys in keys_by_shard.items()
    }
    expected = sorted(
        (key, shard, slot)
        for shard, keys in strided_keys.items()
        for slot, key in enumerate(keys)
    )
    actual_df = assign_shards(spark.range(-500, 500).toDF("doc_id"), weights, seed=7)
    assert collect_sorted_tuples(actual_df, "doc_id", "shard", "slot") == expected


def test_write_shards_preserves_input_column_named_part(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(3).selectExpr("id AS doc_id", "'own' AS Part"), [1]),
        f"{tmp_path}/shards",
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "Part"
    ) == [(n, "own") for n in range(3)]


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        collect_sorted_tuples(
            spark.range(40_000).groupBy(rendezvous_shard("id", [1, 0, 3, 4])).count()
        )
    )
    assert counts == pytest.approx({0: 5_000, 2: 15_000, 3: 20_000}, rel=0.04)


def test_removing_shard_moves_only_its_rows(spark):
    moved_df = find_moved_rows(
        spark.range(2000), [1, 1, 1, 1], [1, 0, 1, 1], key_column="id"
    )
    assert set(collect_sorted_tuples(moved_df, "from_shard", "to_shard")) == {
        (1, 0),
        (1, 2),
        (1, 3),
    }


def test_colocates_keys_spreads_duplicates_and_writes_in_slot_order(spark, tmp_path):
    df = spark.range(1000).selectExpr("id % 500 AS doc_id", "'one host' AS host")
    write_shards(
        assign_shards(df, [1] * 5, key_column="host"),
        f"{tmp_path}/shards",
        rows_per_file=400,
    )
    (shard_dir,) = tmp_path.glob("shards/shard=*")
    written = [
        row
        for file in sorted(shard_dir.glob("*/*.parquet"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [row["slot"] for row in written] == list(range(1000))
    assert all(
        len({row["doc_id"] for row in written[start : start + 100]}) == 100
        for start in range(900)
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        rendezvous_shard("id", weights)
