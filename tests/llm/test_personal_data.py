"""Tests for personal data (PII) detection. All addresses, numbers and identifiers are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from plumecast.llm import jobs
from plumecast.llm.personal_data import (
    BootstrapSettings,
    find_mentions,
    score_graph,
    compute_pattern_weights,
    with_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    write_tables,
)
from tests.support import collect_sorted_tuples


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [*"a_@.-+ (\n0é\U0001f600", "a@b.c", "1.2", "255.", "256"]
FRAGMENTS += ["4111 1111-1111 1111", "+1 (555) 010-0199", "0000"]


def find_seed_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (regex, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(regex, text or "")
        if is_valid(match[0])
    ]


def test_seed_spans_match_reference_regexes(spark, small_dir, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.256.4.5.6",
        "0" * 30 + "1.2.3.4",
        "9" * 30 + ".1.1.1",
        "1 " * 20_000,
    ]
    texts += [
        "to a@b.example " * 5000,
        *("".join(rng.choices(FRAGMENTS, k=12)) for _ in range(1500)),
    ]
    rows = read_sample_rows(small_dir, "documents") + list(enumerate(texts, 1000))
    rows += [(1007, "a@b.c_d@e.f"), (None, "10.0.0.1")]
    expected = [(row[0], find_seed_spans(row[1])) for row in rows] + [
        (-1, ["email:600001:600006"])
    ]
    rows.append((-1, "a" * 300_000 + "7" * 300_000 + " a@b.c"))

    result_df = jobs.personal_data_spans(spark, write_tables(tmp_path, documents=rows))
    result_rows = result_df.collect()

    def summarize_spans(spans: list[str]) -> tuple:
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_FORMATS
        )
        return (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            ",".join(spans),
        )

    actual = Counter(
        (*row[:6], re.sub(",?identifier:.*", "", row.spans)) for row in result_rows
    )
    assert actual == Counter(
        (doc_id, *summarize_spans(spans)) for doc_id, spans in expected
    )
    assert "Python" not in get_physical_plan(result_df)


def test_patterns_discover_identifiers_over_several_iterations(spark):
    texts = [f"{generate_text(n, 3)} contact: user{n}@mail.example" for n in range(400)]
    texts += [
        f"{generate_text(n, 3)} contact: AB-{n:04}\nmember no. AB-{n:04} "
        for n in range(30)
    ]
    texts += [f"printed edition 2024-{n:02}" for n in range(30)] + [
        "edition a@b.example"
    ]
    test_texts = [
        "é member no. ZZ/777/1",
        "see ZZ/777/1",
        "contact: nobody",
        "edition 2024-77",
        "contact: a@b1.example",
    ]
    test_texts += ["see AB-0007"]
    docs_df = documents(spark, list(enumerate(test_texts + texts)))

    spans = dict(
        collect_sorted_tuples(
            with_personal_data(docs_df).where(f"doc_id < {len(test_texts)}"),
            "doc_id",
            "spans",
        )
    )

    assert list(spans.values()) == [
        [("identifier", 13, 21)],
        [],
        [],
        [],
        [("email", 9, 21)],
        [("identifier", 4, 11)],
    ]
    patterns_df, instances_df = score_mentions(docs_df, BootstrapSettings(iterations=1))
    assert collect_sorted_tuples(patterns_df, "pattern") == [("contact _",)]
    assert instances_df.where("confidence < 1").count() == 30


def score_mentions(docs_df, settings):
    mentions_df = find_mentions(docs_df, settings)
    return score_graph(
        mentions_df, compute_pattern_weights(docs_df, mentions_df, settings), settings
    )


def reference_pattern_scores(texts: list[str]) -> dict[str, float]:
    """Compute the scores of trusted patterns in pure Python.

    Assumes each text contains only lowercase words and well-separated mentions, delimited by single spaces.
    """
    instances = defaultdict(set)
    support_tokens = defaultdict(set)
    hits = Counter()
    misses = Counter()
    for tokens in map(str.split, texts):
        context_words = [
            None,
            None,
            *(token if token.isalpha() else None for token in tokens),
            None,
        ]
        for token, second_prev_word, prev_word, next_word in zip(
            tokens, context_words, context_words[1:], context_words[3:], strict=False
        ):
            windows = (
                (prev_word, "_"),
                (second_prev_word, prev_word, "_"),
                (prev_word, "_", next_word),
            )
            for pattern in (" ".join(window) for window in windows if all(window)):
                (misses if token.isalpha() else hits)[pattern] += 1
                if not token.isalpha():
                    instances[pattern].add(token)
                    support_tokens[pattern].add(
                        second_prev_word
                        if pattern == f"{prev_word} _" and second_prev_word
                        else token
                    )
    confidence = Counter(
        {
            token: 1.0
            for pattern_instances in instances.values()
            for token in pattern_instances
            if "@" in token
        }
    )
    for _ in range(3):
        scores = {}
        for pattern, pattern_instances in instances.items():
            support = min(len(pattern_instances), len(support_tokens[pattern]))
            mean_confidence = sum(
                confidence[token] for token in pattern_instances
            ) / len(pattern_instances)
            scores[pattern] = (
                mean_confidence
                * support
                / (support + 2)
                * hits[pattern]
                / (hits[pattern] + misses[pattern])
            )
        trusted_scores = {
            pattern: score for pattern, score in scores.items() if score >= 0.75
        }
        for pattern, score in trusted_scores.items():
            confidence |= Counter(dict.fromkeys(instances[pattern], score))
    return trusted_scores


def test_finds_injected_identifiers_without_cues_and_rejects_stop_word_patterns(spark):
    injected_phrases = [f"reach me hx{n:05}" for n in range(25)] + [
        f"signed hx{n:05}" for n in range(28)
    ]
    phrases = injected_phrases + [f"reach me u{n}@mail.example" for n in range(600)]
    phrases += [f"of u{n}@mail.example" for n in range(200)] + [
        f"of {generate_text(n, 1)}" for n in range(400)
    ]
    phrases += [f"a copy for u{n}@mail.example" for n in range(12)] + [
        "spread of covid-19",
        "tested for covid-19",
    ]
    texts = [
        f"{generate_text(('a', n), 4)} {phrase} {generate_text(('b', n), 4)}"
        for n, phrase in enumerate(phrases)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    settings = BootstrapSettings(cues=())

    result_df = with_personal_data(docs_df, settings).where(
        "exists(spans, span -> span.kind = 'identifier')"
    )

    assert collect_sorted_tuples(result_df, "doc_id") == [
        (n,) for n in range(len(injected_phrases))
    ]
    pattern_scores = dict(collect_sorted_tuples(score_mentions(docs_df, settings)[0]))
    assert pattern_scores == pytest.approx(reference_pattern_scores(texts))
    assert set(pattern_scores) == {"reach me _", "signed _", "copy for _"}


def test_context_is_not_truncated_and_identifier_format_is_configurable(spark):
    docs_df = documents(
        spark,
        [
            (0, "password" + " ." * 200 + " k1234567"),
            (1, "password hunTer"),
            (2, "password a1b2"),
        ],
    )
    lenient_settings = BootstrapSettings(
        min_identifier_chars=4, identifier_marks="0-9A-Z"
    )
    for settings, expected_counts in [
        (BootstrapSettings(), [1, 0, 0]),
        (lenient_settings, [1, 1, 1]),
    ]:
        assert [
            len(spans)
            for _, spans in collect_sorted_tuples(
                with_personal_data(docs_df, settings), "doc_id", "spans"
            )
        ] == expected_counts


def test_identifiers_after_a_cue_seed_new_patterns(spark):
    texts = [
        f'{generate_text(n, 3)} API_KEY = "k{n:07}"\nbearer k{n:07}' for n in range(40)
    ]
    test_texts = [
        "bearer zz99zz99",
        "Passport no.: X1234567",
        "a token gesture",
        "token\n20240101",
        "page 1234567",
    ]
    docs_df = documents(spark, list(enumerate(test_texts + texts)))

    spans = dict(
        collect_sorted_tuples(
            with_personal_data(docs_df).where(f"doc_id < {len(test_texts)}"),
            "doc_id",
            "spans",
        )
    )

    assert spans == {
        0: [("identifier", 7, 15)],
        1: [("identifier", 14, 22)],
        2: [],
        3: [],
        4: [],
    }
    assert score_mentions(docs_df, BootstrapSettings(iterations=1, cues=()))[
        1
    ].isEmpty()
