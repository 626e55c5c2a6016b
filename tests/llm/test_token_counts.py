import json
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from plumecast.llm import jobs, transducers
from plumecast.llm.token_counts import TokenCounter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    read_sample_rows,
    write_tables,
)

FRAGMENTS = [
    *"'''stmdrvel  \n\t\r\x00\x1c\x85\xa0\u2028\u3000aA19½!-.é中\u0301\U0001f600",
    *("'re", "'ll", " the", "tion", "<|endoftext|>", "<|end", "----", "0000"),
]


def load_tokenizer_definition(name: str = "byte_bpe_50k.json") -> dict:
    return json.loads(Path(os.environ["TOKENIZER_DIR"], name).read_text())


def reference_token_counts(texts: list[str]) -> list[int]:
    tokenizer = Tokenizer.from_str(json.dumps(load_tokenizer_definition()))
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_job_counts_match_reference_tokenizer(spark, small_dir, tmp_path):
    rows = read_sample_rows(small_dir, "documents") + list(
        enumerate([*EDGE_CASE_TEXTS, " a" * 1024, " a" * 1025], 1000)
    )
    rows += [rows[0], (None, generate_text(0, 2000) * 200)]

    actual_df = jobs.token_counts(spark, write_tables(tmp_path, documents=rows))

    texts = [row[1] or "" for row in rows]
    expected = zip(rows, texts, reference_token_counts(texts), strict=True)
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        (row[0], len(text.encode()), n, n > 1024) for row, text, n in expected
    )
    assert "Exchange" not in get_physical_plan(actual_df)


@pytest.mark.parametrize(
    ("window_chars", "n_texts"), [(3, 100), (200, 2000), (2**21, 20_000)]
)
def test_edge_case_counts_match_reference_across_window_boundaries(
    window_chars, n_texts
):
    rng = random.Random(window_chars)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(20))) for _ in range(n_texts)
    ]
    texts += [fragment * 700 for fragment in FRAGMENTS]
    assert TokenCounter(load_tokenizer_definition(), window_chars).count(
        texts
    ).tolist() == reference_token_counts(texts)


def test_unicode_counts_match_reference_with_transition_cache_eviction(monkeypatch):
    monkeypatch.setattr(transducers, "_MAX_TRANSITIONS", 50)
    chars = [
        chr(code_point)
        for code_point in range(0, 0x32000, 37)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{char}'s 1{char} {char}{char}" for char in chars]
    assert TokenCounter(load_tokenizer_definition()).count(
        texts
    ).tolist() == reference_token_counts(texts)


def test_prefix_scan_matches_sequential_composition():
    transitions = np.random.default_rng(0).permuted(
        np.tile(np.arange(6), (37, 1)), axis=1
    )
    state = np.arange(6)
    for transition, composed in zip(
        transitions, transducers.compose_prefixes(transitions), strict=True
    ):
        state = transition[state]
        assert (composed == state).all()


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        TokenCounter(load_tokenizer_definition("word_bpe_49k.json"))
