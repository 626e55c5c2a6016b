import random

import pyarrow as pa
import pytest

from plumecast.llm import jobs, near_duplicates
from plumecast.llm.components import connected_components
from plumecast.llm.near_duplicates import (
    SimilaritySettings,
    TensoredBanding,
    _cluster_lsh_buckets,
    _compute_sketches,
    drop_near_duplicates,
)
from plumecast.llm.shingles import Words, sorted_unique_hashes
from plumecast.runtime import distribute_package
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    generate_text,
    read_sample_rows,
    build_shingles,
    generate_words,
    write_tables,
)
from tests.support import table, collect_sorted_tuples


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> str:
    edited = list(words)
    for position in random.Random(seed).sample(range(len(edited)), n_edits):
        edited[position] = f"edit{seed}"
    return " ".join(edited)


def test_components_match_brute_force(spark, small_dir, tmp_path):
    long_words = generate_words("long", 60_000)
    sliding_words = generate_words("drift", 300)
    threshold_words = generate_words("edge", 103)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "é É\u00a0x \U0001f600\u0085y", "a b c", "a  b\tc", "a b c d"),
        *(
            " ".join(long_words),
            apply_random_edits(long_words, 1, 500),
            " ".join(long_words[:40_000]),
        ),
        *(
            " ".join(sliding_words[start : start + 100])
            for start in (40, 0, 64, 16, 48, 8, 32, 56, 24)
        ),
        *(
            " ".join(threshold_words),
            " ".join(threshold_words[:83]),
            " ".join(threshold_words[21:]),
        ),
        *(
            apply_random_edits(generate_words("group", 150), seed, seed % 6)
            for seed in range(120)
        ),
        *[generate_text("copy", 50)] * 100,
    ]
    rows = read_sample_rows(small_dir, "documents") + [
        (-5 - 1_000_003 * n, text) for n, text in enumerate(texts)
    ]
    expected = brute_force_components({row[0]: row[1] for row in rows}, 4)
    rows += [rows[0], rows[-1], (None, generate_text("copy", 50))]

    result_df = jobs.near_duplicates(spark, write_tables(tmp_path, documents=rows))

    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    ids = sorted(row[0] for row in rows[:-1])
    assert collect_sorted_tuples(result_df) == [
        (None, 47, None, True),
        *((n, *expected[n], expected[n][1] == n) for n in ids),
    ]


def test_finds_edges_between_non_hub_bucket_members(spark):
    passage = generate_words("passage", 120)
    texts = [generate_text("an unrelated hub", 80)]
    texts += [
        apply_random_edits(generate_words("group", 150), seed, 1 + seed % 4)
        for seed in range(80)
    ]
    texts += [" ".join(passage + generate_words(seed, 3 + seed)) for seed in range(60)]
    docs_df = table(spark, "id long, text string", *enumerate(texts))
    distribute_package(spark)

    sketches_df = _compute_sketches(
        docs_df, SimilaritySettings(4, 80), TensoredBanding()
    )
    labels_df = _cluster_lsh_buckets(
        docs_df.selectExpr("id", "0 AS key"),
        docs_df,
        sketches_df,
        SimilaritySettings(4, 80),
    )

    expected = brute_force_components(dict(enumerate(texts)), 4)
    assert collect_sorted_tuples(labels_df) == [
        (n, component_id)
        for n, (_, component_id) in expected.items()
        if component_id != n
    ]
    assert 2 < len({component_id for _, component_id in expected.values()}) < 100


def test_templated_documents_match_brute_force_with_few_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    template = generate_words("form", 300)
    compared_pairs = []
    texts = [
        " ".join(
            w + str(rng.randrange(4)) * (i % 15 == 7) for i, w in enumerate(template)
        )
        for _ in range(400)
    ]

    def record_pairs(pairs_df, *args, original_links=near_duplicates._links):
        compared_pairs.extend(collect_sorted_tuples(pairs_df, "id", "hub"))
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", record_pairs)
    monkeypatch.setattr(near_duplicates, "_MEMBERS_PER_SALT", 40)
    rows = [
        (0, texts[0], "z"),
        *((n, text, "a") for n, text in enumerate(texts)),
        (0, texts[0], "y"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, "doc_id long, text string, source string", *rows),
        SimilaritySettings(4, 80),
    )

    component_ids = sorted(
        {
            component_id
            for _, component_id in brute_force_components(
                dict(enumerate(texts)), 4
            ).values()
        }
    )
    assert (
        collect_sorted_tuples(deduplicated_df, "doc_id", "source")
        == [(n, "a") for n in component_ids]
        and len(component_ids) < 380
    )
    assert len(compared_pairs) == len(set(compared_pairs)) < len(texts)


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(30), 30)
    edges = [
        *zip(path, path[1:], strict=False),
        *((200, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    labels_df = connected_components(table(spark, "a long, b long", *edges))
    assert collect_sorted_tuples(labels_df) == [(n, 0) for n in range(1, 30)] + [
        (n, 100) for n in range(101, 201)
    ]


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_hashes_preserve_intersection_sizes(width):
    texts = [
        "",
        "a",
        " a b ",
        "a b a b a b a b",
        "A\x0bB\x0cc d e f",
        generate_text(0, 40),
        "",
        "b a",
    ]
    batch = Words.of(pa.array(texts))
    hash_sets = [
        set(hashes.tolist())
        for hashes in sorted_unique_hashes(*batch.shingle_hashes(width))
    ]
    shingle_sets = [
        build_shingles(text.encode().lower().split(), width) for text in texts
    ]
    assert [batch.shingle_set(row, width) for row in range(len(texts))] == shingle_sets
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_lsh_miss_rate_matches_theoretical_probability():
    banding, n_pairs = TensoredBanding(), 3000
    texts = [
        " ".join(generate_words(seed, 80)[offset:][:60])
        for seed in range(n_pairs)
        for offset in (0, 20)
    ]
    keys = banding.half_keys(*Words.of(pa.array(texts)).shingle_hashes(1))
    key_matches = (keys[0::2] == keys[1::2]).reshape(
        n_pairs, banding.grids, 2, banding.side
    )
    miss_rate = 1 - key_matches.any(axis=3).all(axis=2).any(axis=1).mean()
    assert miss_rate == pytest.approx(banding.miss_probability(0.5), abs=0.02)
    assert banding.miss_probability(0.8) < 2e-6
