import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from plumecast.llm import frames, jobs, jobs_sql
from plumecast.llm.cuckoo import CuckooFilter
from plumecast.llm.line_dedup import LineIndex, LineDedupSettings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    read_sample_rows,
    write_tables,
)
from tests.support import assert_same_table, collect_sorted_tuples


def test_line_removal_matches_sql_reference(spark, small_dir, tmp_path):
    common_line = "é" * 20 + "k" * 20
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            common_line,
            f" \t{common_line}\r",
            f"{common_line}\nown\n{common_line}\n",
            "é" * 20 + "K" * 20,
            f"\n{common_line}\n{common_line}",
            common_line.upper(),
        ),
        *["s" * 39] * 6,
        *["\n".join(["f" * 40] * 3)] * 4,
        "\n".join(f"{common_line}\n{generate_text(n, 9)}" for n in range(20_000)),
    ]
    rows = read_sample_rows(small_dir, "documents") + [
        (5000 - n, text) for n, text in enumerate(texts)
    ]
    rows += [rows[-2], rows[0], (None, common_line), (None, f"other\n{common_line}")]
    data_dir = write_tables(tmp_path, documents=rows)

    assert_same_table(
        jobs.common_line_removal(spark, data_dir),
        run_sql(jobs_sql.COMMON_LINE_REMOVAL, data_dir),
    )


@pytest.mark.parametrize("broadcast_bytes", [0, frames.MAX_BROADCAST_BYTES])
def test_line_removal_matches_python_reference(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    common_lines = [generate_text(n, 20)[: 36 + n % 8] + "é" for n in range(60)]
    transforms = [str, str, str, lambda line: f" {line}\r", str.title, str.upper]
    texts = [
        [rng.choice(transforms)(line) for line in rng.choices(common_lines, k=n % 9)]
        or [""]
        for n in range(120)
    ]

    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line, expected = defaultdict(set), []
    for n, line in ((n, line) for n, lines in enumerate(texts) for line in lines):
        doc_ids_by_line[normalize_line(line)].add(n)
    retained_doc_by_line = {
        line: max(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(doc_ids) >= 5
    }
    for n, lines in enumerate(texts):
        retained_lines = [
            line
            for line in lines
            if retained_doc_by_line.get(normalize_line(line), n) == n
        ]
        expected.append(
            (
                n,
                len(lines),
                len(lines) - len(retained_lines),
                hashlib.sha256("\n".join(retained_lines).encode()).hexdigest(),
            )
        )
    data_dir = write_tables(tmp_path, documents=list(enumerate(map("\n".join, texts))))
    assert (
        collect_sorted_tuples(jobs.common_line_removal(spark, data_dir)) == expected
        and len(retained_doc_by_line) > 10
    )


def test_inserting_and_deleting_documents_is_reversible(spark, tmp_path):
    docs_df = documents(
        spark,
        [
            (1, "menu\none"),
            (2, "menu\ntwo\nfoot"),
            (3, "Menu\nfoot"),
            (4, "foot\nmenu\nmenu"),
        ],
    )
    index = LineIndex.empty(
        spark, LineDedupSettings(min_chars=4, min_docs=3, n_shards=2)
    )

    index = index.insert(docs_df.where("doc_id <= 3")).insert(
        docs_df.where("doc_id >= 3")
    )
    index.save(f"{tmp_path}/index")
    index = LineIndex.load(spark, f"{tmp_path}/index")
    assert collect_sorted_tuples(index.counts, "n_docs", "keeper") == [(3, 4), (4, 4)]
    assert collect_sorted_tuples(index.clean(docs_df), "doc_id", "text") == [
        (1, "one"),
        (2, "two"),
        (3, ""),
        (4, "foot\nmenu\nmenu"),
    ]

    index = index.delete(documents(spark, [(4,), (4,), (99,)]))
    assert collect_sorted_tuples(index.counts, "n_docs", "keeper") == [(2, 3), (3, 3)]
    assert collect_sorted_tuples(index.clean(docs_df.where("doc_id <= 3")), "text") == [
        ("Menu\nfoot",),
        ("one",),
        ("two\nfoot",),
    ]
    tables = [table for row in index.filters.collect() for table in row.tables]
    assert (
        sum(np.count_nonzero(np.frombuffer(table, np.uint16)) for table in tables) == 1
    )


def test_cuckoo_filter_grows_without_false_negatives_and_is_empty_after_removing_all_keys():
    rng = np.random.default_rng(0)
    keys, absent_keys = np.split(rng.integers(-(2**63), 2**63 - 1, 80_000), 2)
    cuckoo = CuckooFilter()
    for batch in np.array_split(keys, 400):
        cuckoo = CuckooFilter(cuckoo.to_bytes())
        cuckoo.add(batch)
    assert cuckoo.contains(keys).all() and cuckoo.contains(absent_keys).mean() < 0.003

    rng.shuffle(keys)
    cuckoo.remove(keys[:30_000])
    assert (
        cuckoo.contains(keys[30_000:]).all()
        and cuckoo.contains(keys[:30_000]).mean() < 0.003
    )
    cuckoo.remove(keys[30_000:])
    assert cuckoo.to_bytes() == []
    with pytest.raises(KeyError):
        cuckoo.remove(keys[:1])
