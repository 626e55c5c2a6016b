"""Staged replacement of an export in a plain directory, without deleting anything that a previous run wrote.

New files are written to a sibling staging directory and moved in once all are complete. Each export has a manifest.
The next export moves only the files it lists to the sibling ``_<directory name>.replaced``, where they are retained.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrameReader, SparkSession

from plumecast.sources.files import Location

MANIFEST_FILE = "_export.json"


def replace_export(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a staging directory and replace the export at ``path`` with its output, keeping other files.

    If a write or move fails, the previous export stays in place. A process killed while moving files leaves a partial
    export, never a mix of two: ``export_reader`` detects this, and the next export repairs it.
    """
    folder = Location(spark, path)
    run_id = uuid.uuid4().hex
    staging_dir = folder.beside(f"staged-{run_id}")
    try:
        write_fn(staging_dir.path)
        staging_dir.child(MANIFEST_FILE).create(
            json.dumps(staging_dir.names(), indent=1).encode()
        )
        if folder.exists():
            _move_with_rollback(
                _plan_moves(
                    folder, staging_dir, folder.beside("replaced").child(run_id)
                )
            )
        else:
            staging_dir.move_to(folder)
    finally:
        staging_dir.delete()


def export_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Return a reader for the export at ``path``, raising if it is incomplete. Without a manifest, it reads all files."""
    folder = Location(spark, path)
    existing_names = folder.names() if folder.is_folder() else []
    if missing := set(_read_manifest(folder, existing_names)) - set(existing_names):
        raise FileNotFoundError(
            f"the export at {path} lacks {len(missing)} of its files; run its job again"
        )
    return (
        spark.read.option("pathGlobFilter", "part-*")
        if MANIFEST_FILE in existing_names
        else spark.read
    )


def _read_manifest(folder: Location, existing_names: list[str]) -> list[str]:
    return (
        json.loads(folder.child(MANIFEST_FILE).read())
        if MANIFEST_FILE in existing_names
        else []
    )


def _plan_moves(
    folder: Location, staging_dir: Location, backup_dir: Location
) -> list[tuple[Location, Location]]:
    """Plan the moves that replace an export. The old manifest moves out last, and the new manifest moves in first."""
    existing_names = folder.names()
    new_names = [MANIFEST_FILE, *_read_manifest(staging_dir, [MANIFEST_FILE])]
    old_names = sorted(
        {*_read_manifest(folder, existing_names), MANIFEST_FILE}.intersection(
            existing_names
        ),
        key=MANIFEST_FILE.__eq__,
    )
    if conflicts := set(new_names).intersection(existing_names).difference(old_names):
        raise FileExistsError(
            f"{folder.path} holds {', '.join(sorted(conflicts))}, which no export wrote"
        )
    backup_moves = [(folder.child(name), backup_dir.child(name)) for name in old_names]
    return backup_moves + [
        (staging_dir.child(name), folder.child(name)) for name in new_names
    ]


def _move_with_rollback(moves: list[tuple[Location, Location]]) -> None:
    for n_completed, (source, target) in enumerate(moves):
        try:
            source.move_to(target)
        except Exception:
            for original_location, current_location in reversed(moves[:n_completed]):
                current_location.move_to(original_location)
            raise
