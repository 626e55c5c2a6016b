from collections import Counter

import numpy as np

from plumecast.llm import jobs
from plumecast.llm.decision_list import Condition, Rule, learn_rules
from plumecast.llm.quality import (
    drop_low_quality_documents,
    evaluate_quality,
    learn_quality_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    split_words,
    write_tables,
)
from tests.support import get_sample_dir, collect_sorted_tuples


def reference_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_brute_force_reference(spark, small_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "a a a a a",
            "a a a a a a",
            "x\n \n \nx\nx \n\nx",
            "<#*$%&|>",
            generate_text(0, 9),
            generate_text(0, 10),
        ),
        *(
            f"a b c d e {generate_text(1, n_between)} a b c d e"
            for n_between in (39, 40)
        ),
        f"{generate_text(2, 80_000)}\n{generate_text(2, 700)}",
    ]
    rows = read_sample_rows(small_dir, "documents") + list(enumerate(texts, 1000))
    rows += [rows[0], (None, "no id")]
    labels = [
        *read_sample_rows(small_dir, "labels"),
        (None, 0),
        (0, None),
        (1000, 0),
        (1000, 1),
        (99_999, 0),
    ]

    actual = jobs.quality_verdicts(
        spark, write_tables(tmp_path, documents=rows, labels=labels)
    ).collect()

    assert Counter(row[:7] for row in actual) == Counter(
        (row[0], *reference_base_counts(row[1])) for row in rows
    )
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None) for row in actual
    )
    assert any(row.rejected_by and not row.base_failed for row in actual)


def test_rules_generalize_to_held_out_documents(spark):
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, get_sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id < 600"))
    held_out = (
        evaluate_quality(docs_df.where("doc_id >= 600"), rules)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        np.mean([(row.rejected_by is None) == bool(row.quality) for row in held_out])
        >= 0.97
    )
    assert 1 <= len(rules) <= 6


def test_learn_rules_finds_conjunctions_and_prunes_noise():
    rng = np.random.default_rng(0)
    examples = {name: rng.random(4000) for name in "abcd"}
    true_labels = ((examples["a"] > 0.7) & (examples["b"] <= 0.4)) | (
        examples["c"] > 0.9
    )
    rules = learn_rules(examples, true_labels ^ (rng.random(4000) < 0.02))
    assert (
        np.mean(
            np.any([rule.covers(examples) for rule in rules], axis=0) == true_labels
        )
        > 0.985
    )
    assert len(rules) <= 5 and max(len(rule.conditions) for rule in rules) <= 5


def test_learn_rules_returns_no_rules_for_degenerate_input():
    for labels in ([], [True, True], [False, False], [True, False]):
        assert learn_rules({"a": np.zeros(len(labels))}, np.array(labels, bool)) == []


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("n_words", True, 30),)),
        Rule((Condition("n_words", True, 20),)),
    ]
    evaluated_df = evaluate_quality(
        documents(spark, [(n, generate_text(n, n)) for n in (20, 30, 40)]), rules
    )
    assert collect_sorted_tuples(evaluated_df, "doc_id", "rejected_by") == [
        (20, None),
        (30, "n_words > 20"),
        (40, "n_words > 30"),
    ]


def test_filter_computes_counts_once_without_python_udf_or_shuffle(spark, small_dir):
    rules = [
        Rule(
            (
                Condition("capital_share", True, 0.5),
                Condition("symbols_per_word", True, 1),
            )
        )
    ]
    plan = get_physical_plan(
        drop_low_quality_documents(
            jobs.read_corpus_table(spark, small_dir, "documents"), rules
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("Lu}") == 1
