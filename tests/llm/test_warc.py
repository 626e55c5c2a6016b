import gzip
import hashlib
import io
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException

from plumecast.llm import jobs, jobs_sql, warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    run_sql,
    read_sample_rows,
    write_tables,
)
from tests.support import assert_same_table, collect_sorted_tuples


def record(item_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: urn:item:{item_id}\r\nNote: folded\r\n\tfield\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_archive_round_trip_matches_reference_sql(spark, small_dir, tmp_path):
    # The first payload after the edge-case texts mimics a WARC record boundary.
    payloads = [
        *EDGE_CASE_TEXTS,
        "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9,
        "x" * 99,
        "é" * 50,
        generate_text(0, 400_000),
    ]
    rows = read_sample_rows(small_dir, "pages") + [
        (2000 - n, None, html) for n, html in enumerate(payloads * 3)
    ]
    rows += [
        rows[0],
        rows[-2],
        rows[-13],
        (None, "http://a.example/\r\nWARC-Type: x y", "é" * 50),
    ]
    data_dir = write_tables(tmp_path, pages=rows)

    actual_df = jobs.archive_round_trip(spark, data_dir, f"{tmp_path}/with space")

    assert_same_table(actual_df, run_sql(jobs_sql.PAGE_CAPTURES, data_dir))
    assert actual_df.where("record_type = 'revisit'").count() == 7
    assert Counter(collect_sorted_tuples(actual_df)) == Counter(
        reference_captures(rows)
    )


def reference_captures(rows: list[tuple]) -> list[tuple]:
    captures = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        earlier_ids = [
            other_id
            for other_id, _, other_html in rows
            if other_html == html
            and None not in (other_id, page_id)
            and other_id < page_id
        ]
        original_id = min(earlier_ids) if earlier_ids and len(payload) >= 100 else None
        record_type = "response" if original_id is None else "revisit"
        captures.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    return captures


def test_rerun_reuses_archives_unless_pages_change(spark, tmp_path):
    archive_counts = []
    for run, html in enumerate(["first", "first", "second"]):
        data_dir = write_tables(tmp_path / str(run), pages=[(1, None, html)])
        assert collect_sorted_tuples(
            jobs.archive_round_trip(spark, data_dir, f"{tmp_path}/out")
        ) == reference_captures([(1, None, html)])
        archive_counts.append(len(list(tmp_path.glob("out/*/indexed/*.gz"))))
    assert archive_counts[0] == archive_counts[1] < archive_counts[2]


def test_normalises_any_framing_to_one_gzip_member_per_record(spark, tmp_path):
    records = [record(n, bytes(range(256)) * n) for n in range(20)]
    stream = b"".join(records)
    source = tmp_path / "source"
    target = tmp_path / "target"
    source.mkdir()
    (source / "plain.warc").write_bytes(stream)
    (source / "whole file.warc.gz").write_bytes(gzip.compress(stream))
    (source / "ragged.warc.gz").write_bytes(
        gzip.compress(stream[:777]) + gzip.compress(stream[777:])
    )

    assert warc.normalise_archives(spark, str(source), str(target)).count() == 3

    index_df = warc.read_index(spark, str(target))
    entries = collect_sorted_tuples(index_df, "file", "offset", "length")
    assert [
        zlib.decompress((target / file).read_bytes()[offset : offset + length], 31)
        for file, offset, length in entries
    ] == records * 3
    assert [gzip.decompress(file.read_bytes()) for file in target.glob("*.gz")] == [
        stream
    ] * 3
    fetched = warc.read_records(
        index_df.where("target_uri = 'urn:item:7'"), str(target)
    ).collect()
    assert [(row.headers["note"], row.payload) for row in fetched] == [
        ("folded field", bytes(range(256)) * 7)
    ] * 3

    mtimes = {file: file.stat().st_mtime_ns for file in target.iterdir()}
    warc.normalise_archives(spark, str(source), str(target))
    assert {file: file.stat().st_mtime_ns for file in target.iterdir()} == mtimes


def test_truncated_archive_raises_with_file_name_and_publishes_nothing(spark, tmp_path):
    # The archive is intentionally truncated.
    (tmp_path / "cut.warc").write_bytes(
        record(0, b"whole") + record(1, b"0123456789")[:-8]
    )
    with pytest.raises(PythonException, match="cut.warc"):
        warc.normalise_archives(spark, f"{tmp_path}/cut.warc", f"{tmp_path}/target")
    assert warc.read_index(spark, f"{tmp_path}/target").count() == 0


@pytest.mark.parametrize(
    "stream",
    [b"<html>", b"WARC/1.1\r\n\r\n", b"WARC/1.1\r\nContent-Length: -1\r\n\r\n"],
)
def test_rejects_malformed_records(stream):
    with pytest.raises(ValueError):
        list(warc.parse_records(io.BytesIO(stream)))
