from collections import Counter

import pytest
from pyspark.sql.functions import lit

from plumecast.llm import frames, jobs, mixing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_shuffled_columns,
    spark_hash,
    split_words,
    write_tables,
)
from tests.support import table, collect_sorted_tuples


def test_mix_meets_capped_and_redistributed_targets(spark, tmp_path):
    n_docs = {"B": 20, "a": 400, "é": 300, "\U0001f600": 100, None: 180}
    rows = [
        (source, generate_text(n, 5 + 10 * (n % 2)))
        for source, count in n_docs.items()
        for n in range(count)
    ]
    rows = [(n, text, source) for n, (source, text) in enumerate(rows)] + [
        (-1, None, "a"),
        (-2, " ", None),
    ]

    result_rows = jobs.source_mix(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()

    # The 15,000-word budget is split by weights 5, 2, 1, 5, 2. Three sources are capped at twice their size,
    # leaving 9,000 words for the other two.
    targets = {"B": 400, "a": 6000, "é": 3000, "\U0001f600": 2000, None: 3600}
    assert {row.source: row.target for row in result_rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in result_rows} == {
        source: 10 * n for source, n in n_docs.items()
    }
    assert sorted(row[:2] for row in result_rows) == sorted(
        (n, len(split_words(text))) for n, text, _ in rows
    )
    words_by_source = Counter()
    for row in result_rows:
        assert row.taken == row.n_copies * row.size <= 2 * row.size
        words_by_source[row.source] += row.taken
    assert words_by_source == pytest.approx(targets, abs=15)
    assert 15_000 - 15 < words_by_source.total() <= 15_000
    assert {row.n_copies for row in result_rows if row.source == "a" and row.size} == {
        1,
        2,
    }


def test_every_mix_prefix_follows_source_weights_regardless_of_partitioning(spark):
    docs_df = documents(
        spark, [(n, generate_text(n, 1 + n % 7), "abc"[n % 3]) for n in range(900)]
    )
    weights_df = table(spark, "source string, weight double", ("a", 3.0), ("b", 1.0))

    mixes = [
        mixing.plan_mix(
            mixing.compute_document_sizes(docs_df.repartition(n)), weights_df, 2000
        )
        for n in (1, 7)
    ]

    assert collect_sorted_tuples(mixes[0].schedule) == collect_sorted_tuples(
        mixes[1].schedule
    )
    words_by_source = Counter()
    for offset, source, text in collect_sorted_tuples(
        mixes[0].documents(docs_df, "offset"), "offset", "source", "text"
    ):
        assert offset == words_by_source.total()
        words_by_source[source] += len(text.split())
        assert abs(words_by_source["a"] / 3 - words_by_source["b"]) <= 7
    assert "c" not in words_by_source and words_by_source.total() > 1990


def reference_fair_queue(
    rows: list[tuple], targets: dict[str, float], seed: int
) -> list[tuple]:
    samples = []
    for source, target in targets.items():
        source_docs = [
            (n, size) for n, doc_source, size in rows if doc_source == source
        ]
        queue, cumulative_size = (
            sorted(
                (e, spark_hash("i i q", seed, e, n), n, size)
                for e in (0, 1)
                for n, size in source_docs
            ),
            0,
        )
        while queue:
            if (
                cumulative_size + queue[0][3] > target
                and target - cumulative_size > 0.01 * target
            ):
                queue = [
                    entry for entry in queue if cumulative_size + entry[3] <= target
                ] or queue
            epoch, _, doc_id, size = queue.pop(0)
            cumulative_size += size
            samples += [(cumulative_size / target, source, doc_id, epoch, size)] * (
                cumulative_size <= 1.01 * target
            )
    schedule, offset = [], 0
    for _, _, doc_id, epoch, size in sorted(samples):
        schedule += [(offset, doc_id, epoch)] * (offset + size <= sum(targets.values()))
        offset += size
    return schedule


@pytest.mark.parametrize("seed", range(3))
def test_schedule_matches_reference_queue_that_skips_oversized_documents(spark, seed):
    rows = [(n, "a", 100) for n in range(300)] + [(-1, "a", 40_000), (-2, "a", 54_000)]
    rows += [(n, "b", 1 + n % 400) for n in range(1000, 1400)]
    sizes_df = table(spark, "doc_id long, source string, size long", *rows)
    targets = {"a": 55_000, "b": 110_000}

    mix = mixing.plan_mix(
        sizes_df,
        table(spark, "source string, weight int", ("a", 1), ("b", 2)),
        165_000,
        seed=seed,
    )

    assert collect_sorted_tuples(
        mix.schedule, "offset", "doc_id", "epoch"
    ) == reference_fair_queue(rows, targets, seed)
    assert dict(
        collect_sorted_tuples(mix.report().groupBy("source").sum("taken"))
    ) == pytest.approx(targets, rel=0.01)


@pytest.mark.parametrize("broadcast_bytes", [0, frames.MAX_BROADCAST_BYTES])
def test_mixed_rows_match_schedule(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (n, generate_text(n, 900 if n % 40 == 0 else n % 7), ("a", "b", None)[n % 3])
        for n in range(600)
    ]
    rows += [
        rows[1],
        (1, "same id", "a"),
        (None, "no id", "a"),
        (None, None, "b"),
        (700, "no weight", "c"),
    ]
    documents(spark, rows).withColumn("_end", lit("own")).write.parquet(
        f"{tmp_path}/docs"
    )
    docs_df = spark.read.parquet(f"{tmp_path}/docs")
    weights_df = table(
        spark, "source string, weight int", ("a", 2), ("b", 1), (None, 9)
    )

    mix = mixing.plan_mix(
        mixing.compute_document_sizes(docs_df), weights_df, 9000, seed=5
    )

    n_copies = Counter(map(tuple, mix.schedule.select("doc_id", "source").collect()))
    mixed_df = mix.documents(docs_df)
    expected = Counter(
        (*row, "own") for row in rows for _ in range(n_copies[row[0], row[2]])
    )
    assert (
        Counter(
            map(tuple, mixed_df.select("doc_id", "text", "source", "_end").collect())
        )
        == expected
    )
    assert mixed_df.columns == docs_df.columns and set(n_copies.values()) == {1, 2}
    assert ("text" in get_shuffled_columns(mixed_df)) == (broadcast_bytes == 0)


def test_report_includes_edge_case_and_duplicate_rows(spark):
    rows = [
        (n, text, "s")
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)])
    ]
    rows += [(3, "one", "s"), (None, "no id", None), (None, "no id", None)]
    result_rows = (
        jobs.plan_default_mix(documents(spark, rows), budget_share=5).report().collect()
    )
    expected = Counter((doc_id, 2 * len(split_words(text))) for doc_id, text, _ in rows)
    assert Counter((row.doc_id, row.taken) for row in result_rows) == expected
