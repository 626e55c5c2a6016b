import re

import pytest

from plumecast.llm import jobs
from plumecast.llm.decontamination import find_leaks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
    build_shingles,
    generate_words,
    write_tables,
)
from tests.support import table, collect_sorted_tuples


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


@pytest.mark.parametrize("sieve_bytes", [2**12, 2**25])
def test_leaks_match_brute_force_across_item_lengths_and_prefilter_sizes(
    spark, small_dir, sieve_bytes
):
    lengths = [1, 3, 4, 5, 6, 9, 14, 19, 20, 35, 36, 54, 104, 900]
    items = read_sample_rows(small_dir, "benchmark") + [
        (100 + n, generate_text(("item", n), n)) for n in lengths
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(("item", 3), 3)]
    for n in lengths:
        item, min_words = generate_words(("item", n), n), 4 - (4 - n) * 4 // 5
        variants = [
            item,
            item[:min_words],
            item[: min_words - 1],
            item[: n // 2 + 4] + generate_words("gap", 3000) + item[n // 2 :],
        ]
        texts += [
            f"{generate_text(k, 7 * k)} {' '.join(variant)} {generate_text(-k, 40)}"
            for variant in variants
            for k in range(8)
        ]
        texts.append(f"{generate_text(n, 20_000)} “{'!! '.join(item).upper()}”")
    rows = read_sample_rows(small_dir, "documents") + list(enumerate(texts, 1000))

    benchmark_df = table(spark, "item_id long, text string", *items)
    leaks_df = find_leaks(documents(spark, rows), benchmark_df, sieve_bytes=sieve_bytes)

    item_shingles = [
        (item_id, min(len(words), 5), build_shingles(words, 5))
        for item_id, text in items
        for words in [split_normalized_words(text)]
    ]
    doc_shingles = (
        (
            row[0],
            {
                width: build_shingles(split_normalized_words(row[1]), width)
                for width in (1, 3, 4, 5)
            },
        )
        for row in rows
    )
    pairs = [
        (doc_id, n, len(shingles_by_width[width] & item), len(item))
        for doc_id, shingles_by_width in doc_shingles
        for n, width, item in item_shingles
    ]
    assert collect_sorted_tuples(leaks_df) == sorted(
        pair for pair in pairs if 100 * pair[2] >= 80 * pair[3]
    )


def test_verbatim_leaks_match_substring_search(spark):
    # Synthetic benchmark questions, in writing systems with and without spaces between words.
    items = [
        "Who wrote the Iliad?",
        generate_text("item", 12),
        "下列哪一项最能说明光合作用在生态系统能量流动中的作用呢？",
        "ใครเป็นคนเขียนเรื่องนี้",
    ]
    templates = [
        "{} {{}} {}",
        "{} Q:{{}}.Answer:{}",
        "{}老师今天问我们{{}}大家都没有答对{}",
        '{}\n"question":"{{}}",{}',
    ]
    texts = [
        template.format(generate_text(1, 200), generate_text(2, 200)).format(item)
        for template in templates
        for item in items
    ]
    texts += [f"{generate_text(3, 50)} {item[: len(item) // 2]}" for item in items]

    benchmark_df = table(spark, "item_id long, text string", *enumerate(items))
    leaks_df = find_leaks(documents(spark, list(enumerate(texts))), benchmark_df)

    expected = [
        (n, k)
        for n, text in enumerate(texts)
        for k, item in enumerate(items)
        if item in text
    ]
    assert (
        collect_sorted_tuples(leaks_df, "doc_id", "item_id") == expected
        and len(expected) == 16
    )


def test_report_has_one_row_per_input_row(spark, tmp_path):
    item = generate_text("item", 20)
    rows = [
        (1, f"a {item} b"),
        (1, f"a {item} b"),
        (2, None),
        (3, generate_text(3, 50)),
        (4, "?!"),
        (None, item),
    ]
    items = [(7, item), (7, item), (None, item), (8, None), (9, ""), (10, "?!")]
    report_df = jobs.benchmark_contamination(
        spark, write_tables(tmp_path, documents=rows, benchmark=items)
    )
    clean_rows = [(doc_id, False, 0, None) for doc_id in (2, 3, 4)]
    assert collect_sorted_tuples(report_df) == [
        (None, True, 2, 1.0),
        (1, True, 2, 1.0),
        (1, True, 2, 1.0),
        *clean_rows,
    ]
