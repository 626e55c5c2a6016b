"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from itertools import product

import pytest

from plumecast.llm import audits, jobs
from plumecast.llm.conversation_repair import repair_conversations
from tests.llm.corpus import generate_text, read_sample_rows, write_tables
from tests.llm.plain_repair import (
    group_and_sort_turns,
    reference_repair,
    reference_report,
)
from tests.support import collect_sorted_tuples

ROLES = ["user", "assistant"] * 4 + ["system", "agent", "User", "tool", "", None]
TEXTS = ["Yes.", "Why?\n", "So! \t", "cut off", "é ", "No. ", "", " \x0b", None]


def make_turns(codes: str) -> list[tuple[str, str]]:
    return [
        (code.lower(), "" if code == "-" else str(i) + "." * code.islower())
        for i, code in enumerate(codes)
    ]


def test_best_edits_match_exhaustive_search():
    insertions = [
        ("I" * len(roles), roles, 2 * len(roles)) for roles in ("", "u", "a", "ua")
    ]
    for codes in (
        "".join(codes)
        for length in range(3)
        for codes in product("suaoSUAO-", repeat=length)
    ):
        choices = [insertions]
        for code in codes:
            keep_or_relabel = [
                ("K", code.lower(), code.isupper()),
                *(("R", role, 2 + code.isupper()) for role in "ua"),
            ]
            choices += [[("D", "", 3), *keep_or_relabel * (code != "-")], insertions]
        candidates = (tuple(zip(*steps, strict=True)) for steps in product(*choices))
        valid_repairs = [
            (sum(cost), "".join(edit))
            for edit, role, cost in candidates
            if re.fullmatch("(s?(ua)+)?", "".join(role))
        ]
        assert (
            audits.best_edits(codes)[:2]
            == min(valid_repairs)
            == reference_repair(make_turns(codes))[:2]
        )


@pytest.mark.parametrize("modulus", [2**61 - 1, 3, 1])
def test_tie_breaking_on_long_sequences_is_correct_despite_hash_collisions(
    monkeypatch, modulus
):
    monkeypatch.setattr(audits, "_HASH_MODULUS", modulus)
    rng = random.Random(modulus)
    for alphabet in ["u", "A", "uU", "s-", "suaoSUAO-", "uaO"] * 8:
        codes = "".join(rng.choices(alphabet, k=rng.randint(1, 150)))
        expected = reference_repair(make_turns(codes))[:2]
        audits.best_edits.cache_clear()
        assert audits.best_edits(codes)[:2] == expected

        segments = re.findall(f".{{1,{rng.randint(1, 9)}}}", codes)
        boundary_states = audits.find_best_path(map(audits.crossings, segments))[:-1]
        costs, segment_edits, _ = zip(
            *map(
                audits.best_edits,
                segments,
                audits.START + boundary_states,
                [*boundary_states, None],
            ),
            strict=True,
        )
        assert (sum(costs), "".join(segment_edits)) == expected


def test_best_edits_avoids_quadratic_time_on_100k_tied_turns():
    assert audits.best_edits("u" * 100_001)[:2] == (100_002, "KIKR" + "KR" * 49_999)


@pytest.mark.parametrize("segment_turns", [1024, 5])
def test_reports_and_repaired_turns_match_reference(
    spark, small_dir, tmp_path, segment_turns
):
    rng = random.Random(0)
    rows = read_sample_rows(small_dir, "conversations")
    for conv_id, length in [
        (None, 12),
        (-1, 600),
        *((n, rng.randint(1, 12)) for n in range(1000, 1150)),
    ]:
        for _ in range(length):
            text = rng.choice([*TEXTS, *[f"Point {rng.randrange(length * 2)}."] * 9])
            row = (
                conv_id,
                rng.choice([None, *range(-2, 2 * length)]),
                rng.choice(ROLES),
                text,
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [(-2, 0, "user", "Again.")] * 40 + [
        (-3, None, "user", ""),
        (-4, 1, "user", generate_text("long", 200_000)),
    ]
    rows += [(-5, -(2**63), "user", "First."), (-5, 2**63 - 1, "assistant", "Last.")]
    conversations_df = jobs.read_corpus_table(
        spark, write_tables(tmp_path, conversations=rows), "conversations"
    )

    repair = repair_conversations(conversations_df, segment_turns=segment_turns)

    turns_by_conv = group_and_sort_turns(rows)
    assert {row[0]: row[1:] for row in collect_sorted_tuples(repair.report())} == {
        n: reference_report(turns) for n, turns in turns_by_conv.items()
    }
    repaired = {
        n: reference_repair([row[1:] for row in turns])[2]
        for n, turns in turns_by_conv.items()
    }
    expected_turns = [
        (n, i, *turn) for n, turns in repaired.items() for i, turn in enumerate(turns)
    ]
    assert sorted(
        collect_sorted_tuples(repair.turns().drop("edit")), key=str
    ) == sorted(expected_turns, key=str)


def test_empty_input_returns_no_rows_or_zero_counts_for_expected_conversations(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, conversations=[])
    assert jobs.conversation_repairs(spark, data_dir).collect() == []
    repair = repair_conversations(
        jobs.read_corpus_table(spark, data_dir, "conversations")
    )
    assert collect_sorted_tuples(repair.report(spark.range(1).toDF("conv_id"))) == [
        (0, *reference_report([]))
    ]
