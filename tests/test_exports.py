"""Exports are plain directories that a rerun overwrites atomically."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plumecast.plans import archive
from plumecast.sources.exports import read_parquet, write_parquet, write_wide_csv
from plumecast.sources.files import Location
from plumecast.sources.tables import get_table_path
from tests.support import table, collect_sorted_tuples


def read_csv_rows(folder: Path) -> list[dict]:
    return [
        row
        for file in folder.rglob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def read_dir_contents(folder: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in folder.rglob("*") if file.is_file()
    }


def inject_move_failure(
    monkeypatch, fail_at: int, error_type: type[BaseException]
) -> None:
    call_counter = iter(range(1000))

    def move_or_raise(source, target, original_move=Location.move_to):
        if next(call_counter) == fail_at:
            raise error_type
        original_move(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_raise)


def test_repeated_export_leaves_one_copy_readable_by_standard_readers(
    spark, small_dir, tmp_path
):
    for _ in range(2):
        archive.combined_csv_round_trip(spark, small_dir, str(tmp_path))
    n_rows = pq.read_table(get_table_path(small_dir, "daily_history")).num_rows
    assert len(read_csv_rows(tmp_path / "history_csv")) == n_rows
    assert spark.read.csv(str(tmp_path / "history_csv"), header=True).count() == n_rows


@pytest.mark.parametrize(
    ("job", "export"),
    [
        (archive.ingest_archive, "combined"),
        (archive.export_by_station_tables, "station_tables"),
    ],
)
def test_archive_job_rerun_does_not_duplicate_rows(
    spark, small_dir, tmp_path, job, export
):
    job(spark, small_dir, str(tmp_path))
    assert (
        job(spark, small_dir, str(tmp_path)).count()
        == len(read_csv_rows(tmp_path / export))
        > 0
    )


def test_overwrite_is_atomic_and_deletes_no_files(spark, tmp_path):
    (folder := tmp_path / "an export, 100%").mkdir()
    (folder / "notes.txt").write_text("not part of the export")
    first_df = write_parquet(spark.range(2), str(folder))
    first_files = read_dir_contents(folder)
    with pytest.raises(Exception, match="stopped part-way"):
        write_parquet(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('stopped part-way')) AS id"
            ),
            str(folder),
        )
    assert read_dir_contents(folder) == first_files and collect_sorted_tuples(
        read_parquet(spark, str(folder))
    ) == [(0,), (1,)]

    write_parquet(first_df.selectExpr("id + 5 AS id").coalesce(1), str(folder))
    assert (
        collect_sorted_tuples(read_parquet(spark, str(folder))) == [(5,), (6,)]
        and len(list(folder.rglob("*.parquet"))) == 1
    )
    assert first_files.pop("notes.txt") == (folder / "notes.txt").read_bytes()
    assert read_dir_contents(tmp_path / f"_{folder.name}.replaced") == first_files


@pytest.mark.parametrize("move", range(6))
def test_failed_move_is_rolled_back_and_killed_move_is_detected(
    spark, tmp_path, monkeypatch, move
):
    folder = tmp_path / "out"
    new_df = spark.range(5, 7, numPartitions=2)
    write_parquet(spark.range(0, 2, numPartitions=2), str(folder))
    original_files = read_dir_contents(folder)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_move_failure(patch, move, OSError)
        write_parquet(new_df, str(folder))
    assert read_dir_contents(folder) == original_files

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        inject_move_failure(patch, move, SystemExit)
        write_parquet(new_df, str(folder))
    if read_dir_contents(folder) != original_files:
        with pytest.raises(Exception, match="run its job again|UNABLE_TO_INFER_SCHEMA"):
            read_parquet(spark, str(folder))
    write_parquet(new_df, str(folder))
    assert collect_sorted_tuples(spark.read.parquet(str(folder))) == [(5,), (6,)]


def test_overwrite_removes_stale_partitions_and_preserves_unmanaged_ones(
    spark, tmp_path
):
    def export_sites(*site_ids):
        schema = "site_id int, day int, names array<string>, means array<double>"
        df = table(
            spark,
            schema,
            *((site_id, 1, ["A"], [float(site_id)]) for site_id in site_ids),
        )
        write_wide_csv(df, str(tmp_path / "out"), ["site_id"], "day", "names", "means")

    export_sites(1, 2)
    export_sites(2)
    (tmp_path / "out" / "site_id=3").mkdir()
    with pytest.raises(FileExistsError, match="site_id=3"):
        export_sites(3)
    assert read_csv_rows(tmp_path / "out") == [{"day": "1", "A": "2.0"}]


def test_large_wide_csv_is_split_across_tasks_with_one_header_per_file(spark, tmp_path):
    rows = [(1, day, ["A", "B"], [float(day), None]) for day in range(300)] + [
        (2, 1, ["C"], [0.5])
    ]
    df = table(
        spark, "site_id int, day int, names array<string>, means array<double>", *rows
    ).repartition(5)

    write_wide_csv(
        df,
        str(tmp_path / "out"),
        ["site_id"],
        "day",
        "names",
        "means",
        (df.day / 10).cast("int"),
    )

    files = [
        file.read_text().splitlines() for file in tmp_path.glob("out/site_id=1/*.csv")
    ]
    assert len(files) > 4 and {header for header, *_ in files} == {"day,A,B"}
    assert sorted(line for _, *data_lines in files for line in data_lines) == sorted(
        f"{day},{day}.0," for day in range(300)
    )
    assert all(
        data_lines == sorted(data_lines, key=lambda line: int(line.partition(",")[0]))
        for _, *data_lines in files
    )
    assert [file.read_text() for file in tmp_path.glob("out/site_id=2/*.csv")] == [
        "day,C\n1,0.5\n"
    ]
