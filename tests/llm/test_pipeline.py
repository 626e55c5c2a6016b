from collections import Counter

import pytest

import corpus_pipeline
from plumecast.llm import frames, jobs
from plumecast.sources.files import Location
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    brute_force_components,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    write_tables,
)
from tests.support import table, collect_sorted_tuples


def test_each_stage_processes_previous_stage_output(spark, small_dir, tmp_path):
    rows, items = read_sample_rows(small_dir, "documents"), read_sample_rows(
        small_dir, "benchmark"
    )
    labels = read_sample_rows(small_dir, "labels")
    injected_texts = {
        1001: generate_text("original", 300),
        1002: generate_text("original", 290),
        1003: f"{generate_text('leak', 100)} {items[0][1]}",
        1004: "$$$ ".join(generate_text("junk", 200).split()),
        1005: generate_text("long", 30_000),
    }
    rows += [
        (n, text, None)
        for n, text in [
            *injected_texts.items(),
            (1001, injected_texts[1001]),
            *enumerate(EDGE_CASE_TEXTS, 2000),
        ]
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[*rows, (None, generate_text("no id", 50))],
        labels=labels,
        benchmark=items,
    )

    docs_df, id_counts_by_stage = (
        jobs.read_corpus_table(spark, data_dir, "documents"),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs_df.dtypes
            == jobs.read_corpus_table(spark, data_dir, "documents").dtypes
        )
        stage(spark, docs_df, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id"))
        )
    filtered, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage

    assert {n: filtered[n] for n in filtered if n and n > 1000} == {
        1001: 2,
        1002: 1,
        1003: 1,
        1005: 1,
    }
    assert not any(filtered[n] for n, quality in labels if not quality)
    components = brute_force_components(
        {row[0]: row[1] for row in rows if filtered[row[0]]}, 5
    )
    assert deduplicated == Counter(
        {None, *(component_id for _, component_id in components.values())}
    )
    leaked_ids = {
        row[0] for row in rows if row[1] and any(item in row[1] for _, item in items)
    }
    assert 1003 in leaked_ids and set(decontaminated) == set(deduplicated) - leaked_ids
    # The long document raises the budget enough for all other sources to be sampled twice, but is itself dropped
    # because it exceeds its source's target.
    assert mixed == Counter(dict.fromkeys(decontaminated.keys() - {1005}, 2))
    assert (
        sharded == mixed
        and len(set(collect_sorted_tuples(docs_df, "shard", "slot"))) == mixed.total()
    )
    assert set(
        collect_sorted_tuples(
            docs_df.where("doc_id IS NOT NULL"), "doc_id", "text", "source"
        )
    ) <= {row[:3] for row in rows}


@pytest.mark.parametrize("job", [corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, job):
    assert (
        job(spark, write_tables(tmp_path, **dict.fromkeys(SCHEMAS, []))).collect() == []
    )


@pytest.mark.parametrize("max_bytes", [0, frames.MAX_BROADCAST_BYTES])
def test_id_filters_return_same_rows_with_broadcast_and_shuffle_joins(
    spark, monkeypatch, max_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_bytes)
    ids = [(None,), (-(2**63),), (-65,), (-1,), (0,), (63,), (64,), (2**63 - 1,)]
    df = table(spark, "id long", *ids)
    ids_df = table(spark, "id long", *ids[::2], *ids[::2])
    filtered_df = frames.filter_by_ids(df, "id", ids_df)
    assert ("BroadcastHashJoin" in get_physical_plan(filtered_df)) == bool(max_bytes)
    assert (
        collect_sorted_tuples(filtered_df),
        collect_sorted_tuples(frames.exclude_by_ids(df, "id", ids_df)),
    ) == (ids[::2], ids[1::2])


def test_operator_deletes_intermediate_tables_not_read_by_its_result(spark):
    input_df = frames.materialize(spark.range(3))
    intermediate_dfs = []

    @frames.releasing_tables
    def double_ids(df):
        intermediate_dfs.append(frames.materialize(df))
        return frames.materialize(intermediate_dfs[-1].selectExpr("2 * id AS id"))

    result_df = frames.releasing_tables(lambda df: double_ids(double_ids(df)))(input_df)

    assert (collect_sorted_tuples(input_df), collect_sorted_tuples(result_df)) == (
        [(0,), (1,), (2,)],
        [(0,), (4,), (8,)],
    )
    assert not any(
        Location(spark, file).exists()
        for df in intermediate_dfs
        for file in df.inputFiles()
    )


def test_table_with_too_few_files_is_repartitioned_without_losing_rows(
    spark, small_dir, monkeypatch
):
    original_df = jobs.read_corpus_table(spark, small_dir, "documents")
    monkeypatch.setattr(jobs, "_MIN_TASK_BYTES", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 5)
    repartitioned_df = jobs.read_corpus_table(spark, small_dir, "documents")
    assert [df.rdd.getNumPartitions() for df in (original_df, repartitioned_df)] == [
        1,
        5,
    ]
    assert collect_sorted_tuples(repartitioned_df) == collect_sorted_tuples(original_df)
