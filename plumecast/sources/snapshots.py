"""Atomic commits on a plain file system.

A writer puts its Parquet files in a unique directory, then commits a small versioned JSON metadata file that points
to them. Readers use the highest version. A run that fails before committing leaves the previous snapshot intact.
"""

import json
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import SparkSession

from plumecast.sources.files import Location


@dataclass(frozen=True)
class Snapshot:
    """One committed version of the data under ``path``. Version 0 is the empty state before the first commit."""

    spark: SparkSession
    path: str
    number: int
    content: dict[str, Any]

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> "Snapshot":
        """Return the latest snapshot. Versions are contiguous, so an exponential search avoids listing them all."""

        def is_unused(version: int) -> bool:
            return not _get_snapshot_location(spark, path, version).exists()

        upper_bound = next(
            2**exponent for exponent in count() if is_unused(2**exponent)
        )
        version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )
        return cls(
            spark,
            path,
            version,
            (
                json.loads(_get_snapshot_location(spark, path, version).read())
                if version
                else {}
            ),
        )

    def new_folder(self) -> str:
        """Return a unique directory for the next snapshot's data files, relative to ``path``."""
        return f"data/{self.number + 1:08d}-{uuid.uuid4().hex[:12]}"

    def publish_next(self, content: dict[str, Any]) -> None:
        """Commit the next snapshot. Raises ``FileExistsError`` if another writer has already committed that version."""
        _get_snapshot_location(self.spark, self.path, self.number + 1).create(
            json.dumps(content, indent=1, sort_keys=True).encode()
        )


def _get_snapshot_location(spark: SparkSession, path: str, version: int) -> Location:
    return Location(spark, f"{path}/snapshots/{version:08d}.json")
