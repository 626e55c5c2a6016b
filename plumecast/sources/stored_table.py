"""Merge-on-read Parquet tables whose update cost scales with the size of the update rather than the table.

Rows are partitioned by time period. Each partition has a *base* layer plus small *delta* layers appended by updates.
Reads anti-join the base against the delta keys and union in the deltas, so the base is scanned but never shuffled.
When a partition has too many layers, its deltas are compacted into one, or into the base once they reach half its size.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    date_add,
    expr,
    lit,
    pmod,
    struct,
)

from plumecast.operators.revisions import keep_latest_by_key
from plumecast.sources.files import Location
from plumecast.sources.snapshots import Snapshot
from plumecast.sources.tables import empty_table

_EPOCH = date(1970, 1, 1)
_PERIOD_PREFIX = "period="
_MAX_LAYERS = 8
_N_CLUSTERS = 4096
_MAX_BROADCAST_KEYS = 500_000


class Layer(NamedTuple):
    """A directory of rows for one partition. ``max_rows`` is the row count of the whole write, across partitions."""

    folder: str
    max_rows: int


# Maps each partition's start date to its layers, oldest first.
type Layers = dict[date, list[Layer]]


@dataclass(frozen=True)
class TableLayout:
    """The schema, primary key, partitioning and clustering of a stored table.

    - Without ``keys`` the table is append-only and is not deduplicated.
    - ``dated_by`` is a SQL expression over the key that gives each row's date. Without it there is a single partition.
    - For each key, the latest row by ``newest_by`` is kept, with ties going to the most recent write.
    - Files are sorted by a hash of ``clustered_by``, so that a reader can skip the pages of other sites or stations.
    """

    schema: str
    keys: tuple[str, ...]
    dated_by: str | None = None
    period_days: int = 1
    newest_by: tuple[str, ...] = ()
    clustered_by: tuple[str, ...] = ()

    def period(self) -> Column:
        """Return each row's partition value: the start date of its period."""
        if self.dated_by is None:
            return lit(_EPOCH)
        return expr(
            f"date_sub({self.dated_by}, pmod(unix_date({self.dated_by}), {self.period_days}))"
        )

    def cluster(self) -> Column:
        """Return each row's cluster ID, a hash bucket within its partition."""
        return pmod(F.hash(lit(0), *self.clustered_by), lit(_N_CLUSTERS))

    def within(self, periods: Collection[date]) -> Column:
        """Return a predicate for rows in the given partitions. Its date range lets a file scan skip row groups."""
        if not periods or self.dated_by is None:
            return lit(bool(periods))
        end_date = date_add(lit(max(periods)), self.period_days - 1)
        return expr(self.dated_by).between(min(periods), end_date) & self.period().isin(
            list(periods)
        )

    def periods_of_days(self, days: Iterable[date]) -> set[date]:
        """Return the partitions that contain the given dates."""
        return {day - timedelta((day - _EPOCH).days % self.period_days) for day in days}

    def periods_of_rows(self, rows: DataFrame) -> set[date]:
        """Collect the partitions that contain ``rows``. Their count is bounded by the date range, not the row count."""
        return {
            row.period
            for row in rows.select(self.period().alias("period")).distinct().collect()
        }


@dataclass(frozen=True)
class StoredTable:
    """A single-writer table with one row per key and atomic updates.

    Committed files are immutable, so a DataFrame from ``read`` stays valid across later updates.
    ``seed`` provides the table's contents until the first update, which persists it along with the new rows.
    With ``keep_versions``, this instance deletes layers it wrote once they have been unreferenced for that many versions.
    """

    spark: SparkSession
    path: str
    layout: TableLayout
    seed: DataFrame | None = None
    keep_versions: int | None = None
    _own_layers_last_used: dict[str, int] = field(
        default_factory=dict, init=False, repr=False
    )

    def exists(self) -> bool:
        """Return whether any update has been committed."""
        return self._latest().number > 0

    def read(self, periods: Collection[date] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of the whole table."""
        return self._rows(self._latest(), periods)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the current rows of the partitions that contain the given dates."""
        return self.read(self.layout.periods_of_days(days))

    def read_clusters(
        self, lookup_df: DataFrame, periods: Collection[date] | None = None
    ) -> DataFrame:
        """Read the clusters that ``lookup_df`` hashes to, within ``periods`` (default: its own partitions)."""
        lookup_periods = (
            collect_set(self.layout.period()) if periods is None else lit(None)
        )
        clusters, lookup_periods = lookup_df.agg(
            collect_set(self.layout.cluster()), lookup_periods
        ).first()
        return self._rows(
            self._latest(), lookup_periods if periods is None else periods, clusters
        )

    def read_matching(
        self, lookup_df: DataFrame, periods: Collection[date] | None = None
    ) -> DataFrame:
        """Semi-join the result of ``read_clusters`` with ``lookup_df``, using all of its columns as the join key."""
        df = self.read_clusters(lookup_df, periods)
        return df.join(lookup_df, lookup_df.columns, "left_semi").select(df.columns)

    def upsert(self, rows: DataFrame, withdrawn: DataFrame | None = None) -> set[date]:
        """Upsert ``rows`` as whole-row replacements without reading the table, and return the affected partitions.

        ``withdrawn`` holds stored rows to delete, unless their key also appears in ``rows``.
        """
        snapshot = self._latest()
        changes_df = self._as_layer(rows, snapshot.number + 1)
        if withdrawn is not None:
            changes_df = changes_df.union(
                self._as_layer(withdrawn, snapshot.number + 1, present=False)
            )
        if snapshot.number == 0:
            changes_df = changes_df.union(self._as_layer(self._rows(snapshot, None), 0))
        new_layers = self._write(snapshot, self._newest(changes_df))
        layers = _parse_snapshot_layers(snapshot)
        layers |= {
            period: layers.get(period, []) + period_layers
            for period, period_layers in new_layers.items()
        }
        self._publish(snapshot, self._compacted(snapshot, layers))
        return set(new_layers)

    def rewrite(
        self, scope: DataFrame | set[date], transform: Callable[[DataFrame], DataFrame]
    ) -> set[date]:
        """Overwrite partitions with ``transform`` applied to their stored rows, and return the rewritten partitions.

        ``scope`` is a set of partitions, or rows that belong to them. ``transform`` must not return rows outside them.
        """
        snapshot, periods = self._latest(), None
        if snapshot.number > 0:
            periods = (
                scope if isinstance(scope, set) else self.layout.periods_of_rows(scope)
            )
            if not periods:
                return set()
        written = self._write(
            snapshot,
            self._as_layer(
                transform(self._rows(snapshot, periods)), snapshot.number + 1
            ),
        )
        periods = set(written) if periods is None else periods
        if not written.keys() <= periods:
            raise ValueError(
                f"rows outside the periods being rewritten: {sorted(written.keys() - periods)}"
            )
        unchanged = {
            period: layers
            for period, layers in _parse_snapshot_layers(snapshot).items()
            if period not in periods
        }
        self._publish(snapshot, unchanged | written)
        return periods

    def superseded_folders(self) -> list[str]:
        """List directories that the latest snapshot does not reference. They can be deleted while no job is running."""
        active_dirs = _get_layer_dirs(_parse_snapshot_layers(self._latest()))
        dirs_by_write = (
            self._period_folders(f"data/{name}").values()
            for name in self._at("data").names()
        )
        return [
            f"{self.path}/{folder}"
            for folders in dirs_by_write
            for folder in folders
            if folder not in active_dirs
        ]

    def _latest(self) -> Snapshot:
        return Snapshot.latest(self.spark, self.path)

    def _at(self, folder: str) -> Location:
        return Location(self.spark, f"{self.path}/{folder}")

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.to(empty_table(self.spark, self.layout.schema).schema)

    def _as_layer(
        self, rows: DataFrame, version: int, present: bool = True
    ) -> DataFrame:
        """Add ``_revision`` and ``_cluster``. Even revisions are tombstones, which lose to same-version upserts."""
        revision = lit(2 * version + present).cast("long").alias("_revision")
        return self._conformed(rows).select(
            "*", revision, self.layout.cluster().alias("_cluster")
        )

    def _newest(self, layer_df: DataFrame) -> DataFrame:
        keys = self.layout.keys
        return (
            keep_latest_by_key(layer_df, keys, [*self.layout.newest_by, "_revision"])
            if keys
            else layer_df
        )

    def _scan(
        self, layers: Iterable[list[Layer]], clusters: Sequence[int] | None = None
    ) -> DataFrame:
        schema = f"{self.layout.schema}, _revision bigint, _cluster int"
        paths = [
            f"{self.path}/{layer.folder}"
            for period_layers in layers
            for layer in period_layers
        ]
        if not paths or clusters == []:
            return empty_table(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        return (
            df
            if clusters is None
            else df.where(f"_cluster IN ({', '.join(map(str, clusters))})")
        )

    def _rows(
        self,
        snapshot: Snapshot,
        periods: Collection[date] | None,
        clusters: Sequence[int] | None = None,
    ) -> DataFrame:
        if snapshot.number == 0 and self.seed is not None:
            df = self._conformed(self.seed)
            return df if periods is None else df.where(self.layout.within(periods))
        partitions = [
            layers
            for period, layers in _parse_snapshot_layers(snapshot).items()
            if periods is None or period in periods
        ]
        with_small_deltas, with_large_deltas = _split_by_delta_size(
            [layers for layers in partitions if len(layers) > 1]
        )
        df = self._scan((layers for layers in partitions if len(layers) == 1), clusters)
        if with_small_deltas:
            df = df.union(self._patched(with_small_deltas, clusters))
        if with_large_deltas:
            df = df.union(self._newest(self._scan(with_large_deltas, clusters)))
        return df.where("_revision % 2 = 1").drop("_revision", "_cluster")

    def _patched(
        self, layers: list[list[Layer]], clusters: Sequence[int] | None
    ) -> DataFrame:
        """Merge base and delta layers for partitions whose delta keys are small enough to broadcast."""
        base_df, delta_df = (
            self._scan((period_layers[part] for period_layers in layers), clusters)
            for part in (slice(1), slice(1, None))
        )
        if not self.layout.keys:
            return base_df.union(delta_df)
        changed_keys_df = broadcast(
            delta_df.select(struct(*self.layout.keys).alias("_changed"))
        )
        is_changed = struct(*self.layout.keys) == col("_changed")
        if self.layout.newest_by:
            # A late-arriving row may be older than the base row, so deduplicate them together.
            delta_df = delta_df.union(
                base_df.join(changed_keys_df, is_changed, "left_semi")
            )
        return base_df.join(changed_keys_df, is_changed, "left_anti").union(
            self._newest(delta_df)
        )

    def _write(self, snapshot: Snapshot, layer_df: DataFrame) -> Layers:
        """Write one new layer per partition. Rebalancing splits large partitions over tasks and merges small ones."""
        df = layer_df.withColumn("period", self.layout.period())
        folder = snapshot.new_folder()
        metrics = Observation()
        if self.layout.dated_by is not None:
            df = df.hint("rebalance", "period")
        df = df.observe(metrics, count("*").alias("n_rows")).sortWithinPartitions(
            "period", "_cluster"
        )
        df.write.partitionBy("period").parquet(f"{self.path}/{folder}")
        layer_dirs = self._period_folders(folder)
        self._own_layers_last_used.update(
            dict.fromkeys(layer_dirs.values(), snapshot.number)
        )
        return {
            period: [Layer(layer_dir, metrics.get["n_rows"])]
            for period, layer_dir in layer_dirs.items()
        }

    def _period_folders(self, folder: str) -> dict[date, str]:
        names = [
            name for name in self._at(folder).names() if name.startswith(_PERIOD_PREFIX)
        ]
        return {
            date.fromisoformat(name.removeprefix(_PERIOD_PREFIX)): f"{folder}/{name}"
            for name in names
        }

    def _compacted(self, snapshot: Snapshot, layers: Layers) -> Layers:
        def count_layers_to_keep(period_layers: list[Layer]) -> int:
            base_size, *delta_sizes = (
                self._at(layer.folder).size() for layer in period_layers
            )
            return 1 if 2 * sum(delta_sizes) < base_size else 0

        keep_counts = {
            period: count_layers_to_keep(period_layers)
            for period, period_layers in layers.items()
            if len(period_layers) > _MAX_LAYERS
        }
        if not keep_counts:
            return layers
        compacted = self._write(
            snapshot,
            self._newest(
                self._scan(layers[period][n:] for period, n in keep_counts.items())
            ),
        )
        return layers | {
            period: layers[period][:n] + compacted[period]
            for period, n in keep_counts.items()
        }

    def _publish(self, snapshot: Snapshot, layers: Layers) -> None:
        snapshot.publish_next(
            {
                period.isoformat(): period_layers
                for period, period_layers in layers.items()
            }
        )
        version = snapshot.number + 1
        tracked_dirs = self._own_layers_last_used
        tracked_dirs.update(
            (folder, version)
            for folder in _get_layer_dirs(layers)
            if folder in tracked_dirs
        )
        retention = max(self.keep_versions or 1, 1)
        for folder in [
            folder
            for folder, last_used in tracked_dirs.items()
            if version - last_used >= retention
        ]:
            del tracked_dirs[folder]
            if self.keep_versions is not None:
                self._at(folder).delete()


def _parse_snapshot_layers(snapshot: Snapshot) -> Layers:
    return {
        date.fromisoformat(period): [Layer(*layer) for layer in layers]
        for period, layers in snapshot.content.items()
    }


def _get_layer_dirs(layers: Layers) -> set[str]:
    return {
        layer.folder for period_layers in layers.values() for layer in period_layers
    }


def _split_by_delta_size(
    layers: list[list[Layer]],
) -> tuple[list[list[Layer]], list[list[Layer]]]:
    """Split partitions into those whose deltas are smaller than their base and fit a shared broadcast, and the rest."""
    small = []
    large = []
    broadcast_budget = _MAX_BROADCAST_KEYS
    for period_layers in layers:
        n_delta_rows = sum(layer.max_rows for layer in period_layers[1:])
        if (
            n_delta_rows < period_layers[0].max_rows
            and n_delta_rows <= broadcast_budget
        ):
            small.append(period_layers)
            broadcast_budget -= n_delta_rows
        else:
            large.append(period_layers)
    return small, large
