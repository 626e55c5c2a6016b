"""Training examples stored as their underlying daily series, in one compressed row per site.

Examples are overlapping windows, so a materialized table of them is many times larger than the source history. Spark
therefore pads, validates and splits the calendar as in ``features.build_examples``, but stores only the calendar. Tasks
build the vectors on demand, one site at a time, with at most one example per calendar day. Multiple pollutants and
feature specs share one stored calendar.
"""

import io
import math
import pickle
import struct
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import accumulate
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumecast.domain import SITE_DAY_KEY, SITE_SERIES_KEY
from plumecast.models.blocks import Block, Blocks, RowFilter, as_arrays
from plumecast.operators.features import SPLITS, TRAIN, FeatureSpec, get_source_columns
from plumecast.operators.scaling import CONSTANT_STD_TOLERANCE, SCALER_COLUMNS
from plumecast.runtime import cached, distribute_package

_SERIES_FIELDS = "site_id bigint, pollutant string"
_SUMMARY_TYPES = dict.fromkeys(SCALER_COLUMNS, "array<double>") | {
    f"n_{name}": "bigint" for name in SPLITS
}
_NO_EXAMPLE = -1
_FRAME_HEADER = struct.Struct("<QQ")
_STREAM_BLOCK_ROWS = 2048
# A task materializes one block at a time, so it can process many once there are enough tasks to fill a small cluster.
_FEW_TASKS, _BLOCKS_PER_TASK = 24, 32

# Shared ``SCALER_COLUMNS`` values, a DataFrame of them keyed by site and pollutant, or None to use the scalers fitted
# on each site's training rows.
type Scalers = Sequence[np.ndarray] | DataFrame | None


class SiteData(NamedTuple):
    """One site's examples in date order, each stored as a ``position`` in the ``calendar`` (source columns x days).

    ``mean`` and ``scale`` hold the feature scalers followed by the target scalers, fitted on all of the site's
    training rows.
    """

    spec: FeatureSpec
    calendar: np.ndarray
    position: np.ndarray
    day: np.ndarray
    key: np.ndarray
    split: np.ndarray
    fold: np.ndarray
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None

    @property
    def n_rows(self) -> int:
        """The number of examples."""
        return len(self.position)

    def only(self, indexer: np.ndarray | slice) -> Self:
        """Return the subset of examples selected by ``indexer``."""
        columns = ("position", "day", "key", "split", "fold")
        return self._replace(**{name: getattr(self, name)[indexer] for name in columns})

    def is_in(self, *splits: str) -> np.ndarray:
        """Return a boolean mask of the examples in any of the given splits."""
        return np.array([name in splits for name in SPLITS])[self.split]

    def labels(self) -> dict[str, np.ndarray | pa.Array]:
        """Return the examples' ``obs_date`` and ``split`` columns."""
        return {"obs_date": self.day, "split": pa.array(SPLITS).take(self.split)}

    def values(self) -> np.ndarray:
        """Return one row per example with its features followed by its targets, in original units."""

        def gather_terms(terms: np.ndarray) -> np.ndarray:
            return self.calendar.take(
                self.position[:, None] + terms @ (self.calendar.shape[1], -1)
            )

        first_terms, mean_groups = _build_term_layout(self.spec)
        values = gather_terms(first_terms)
        for column_indices, terms in mean_groups:
            values[:, column_indices] = sum(map(gather_terms, terms)) / len(terms)
        return values

    def scaled(self) -> list[np.ndarray]:
        """Return the feature and target matrices, standardized to z-scores."""
        values = self.values()
        values -= self.mean
        values /= self.scale
        return np.hsplit(values, [-self.spec.days_ahead])


@cache
def _build_term_layout(
    spec: FeatureSpec,
) -> tuple[np.ndarray, list[tuple[list[int], np.ndarray]]]:
    """Return the first term of every column, and all terms of the averaged columns grouped by term count.

    Each term is a (calendar row index, days back) pair.
    """
    source_indices = {source: i for i, source in enumerate(spec.sources)}
    elements = [
        element
        for vector in spec.vectors(with_targets=True).values()
        for element in vector
    ]
    terms = [
        [(source_indices[term.source], term.days_back) for term in element]
        for element in elements
    ]
    index_groups = (
        [i for i, column_terms in enumerate(terms) if len(column_terms) == n]
        for n in set(map(len, terms)) - {1}
    )
    mean_groups = [
        (column_indices, np.stack([terms[i] for i in column_indices], axis=1))
        for column_indices in index_groups
    ]
    return np.array([column_terms[0] for column_terms in terms]), mean_groups


@dataclass(frozen=True)
class SiteBlocks(Blocks):
    """Blocks of consecutive examples, rebuilt from the cached ``sites`` on every pass."""

    sites: RDD[SiteData]
    max_rows: int

    def where(self, row_filter: RowFilter) -> RDD[Block]:
        """Return blocks of the rows that match ``row_filter``. Other rows are never materialized."""
        filtered_sites = self.sites.map(
            lambda site: site.only(row_filter(site.fold, site.key))
        )
        return filtered_sites.mapPartitions(
            partial(_iter_blocks, max_rows=self.max_rows)
        )


@dataclass(frozen=True)
class SiteExamples:
    """Examples in the given ``splits``.

    ``sites`` holds each site's scalers, row count per split and serialized calendar (``packed``).
    """

    spec: FeatureSpec
    sites: DataFrame
    splits: tuple[str, ...] = SPLITS

    def of(self, *splits: str) -> Self:
        """Return a copy that selects only the given splits."""
        return replace(self, splits=splits)

    def count(self) -> int:
        """Return the number of examples."""
        return sum(
            n_rows or 0
            for n_rows in self.sites.agg(
                *[F.sum(f"n_{name}") for name in self.splits]
            ).first()
        )

    def shape(self) -> tuple[int, int, int]:
        """Return the number of examples, features and targets."""
        return self.count(), len(self.spec.features), self.spec.days_ahead

    def rdd(self) -> RDD[SiteData]:
        """Return an RDD with one record per site."""
        splits = self.splits
        return self.sites.select("packed").rdd.map(
            lambda row: _deserialize_site(row.packed, splits)
        )

    def per_site(
        self,
        func: Callable[..., Mapping[str, Any]],
        output_ddl: str,
        kwargs_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each ``SiteData`` and return the site and pollutant followed by the ``output_ddl`` columns.

        ``kwargs_df`` has one row per site and pollutant. Its other columns are passed to ``func`` as keyword arguments.
        """
        schema = StructType.fromDDL(f"{_SERIES_FIELDS}, {output_ddl}")
        arrow_schema = to_arrow_schema(schema)
        splits = self.splits
        sites_df = self.sites.select(*SITE_SERIES_KEY, "packed")

        def process_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    (row,) = (
                        batch.slice(i, 1)
                        .drop_columns(list(SITE_SERIES_KEY))
                        .to_pylist()
                    )
                    output_columns = func(
                        _deserialize_site(row.pop("packed"), splits), **row
                    )
                    n_rows = len(next(iter(output_columns.values())))
                    key_columns = {
                        name: pa.repeat(batch[name][i], n_rows)
                        for name in SITE_SERIES_KEY
                    }
                    yield pa.RecordBatch.from_pydict(
                        {**key_columns, **output_columns}, arrow_schema
                    )

        return (
            sites_df
            if kwargs_df is None
            else sites_df.join(kwargs_df, list(SITE_SERIES_KEY))
        ).mapInArrow(process_batches, schema)

    def per_scaled_site(
        self,
        func: Callable[[SiteData], Mapping[str, Any]],
        output_ddl: str,
        scalers: Scalers,
    ) -> DataFrame:
        """Run ``per_site`` with ``scalers`` overriding each site's own. Sites missing from a scaler table are dropped."""

        def apply_with_scalers(
            site: SiteData, **scaler_values: Sequence[float]
        ) -> Mapping[str, Any]:
            overrides = {
                name: np.append(
                    scaler_values[f"feature_{name}"], scaler_values[f"target_{name}"]
                )
                for name in ("mean", "scale")
            }
            return func(site._replace(**overrides))

        if scalers is None:
            return self.per_site(func, output_ddl)
        if isinstance(scalers, DataFrame):
            return self.per_site(
                apply_with_scalers,
                output_ddl,
                scalers.select(*SITE_SERIES_KEY, *SCALER_COLUMNS),
            )
        return self.per_site(
            partial(
                apply_with_scalers, **dict(zip(SCALER_COLUMNS, scalers, strict=True))
            ),
            output_ddl,
        )

    def forecasts(
        self, predict_fn: Callable[[np.ndarray], np.ndarray], scalers: Scalers = None
    ) -> DataFrame:
        """Run ``predict_fn`` on scaled features and return each example's ``split``, ``actuals`` and unscaled ``outputs``.

        Features never leave the task that builds them, which holds only one site's features in memory at a time.
        """

        def forecast_site(site: SiteData) -> dict[str, np.ndarray | pa.Array]:
            values = site.values()
            target_start = -site.spec.days_ahead
            x = (values[:, :target_start] - site.mean[:target_start]) / site.scale[
                :target_start
            ]
            outputs = (
                predict_fn(x) * site.scale[target_start:] + site.mean[target_start:]
            )
            return site.labels() | {
                "actuals": as_arrays(values[:, target_start:]),
                "outputs": as_arrays(outputs),
            }

        output_ddl = (
            "obs_date date, split string, actuals array<double>, outputs array<double>"
        )
        return self.per_scaled_site(forecast_site, output_ddl, scalers)

    def streamed_blocks(self) -> RDD[Block]:
        """Stream scaled blocks from the existing partitions. For a single pass, this avoids a shuffle and a cache."""
        return self.rdd().mapPartitions(
            partial(_iter_blocks, max_rows=_STREAM_BLOCK_ROWS)
        )

    @contextmanager
    def blocks(
        self, max_rows: int, fold_fn: Callable[[SiteData], np.ndarray] | None = None
    ) -> Iterator[SiteBlocks]:
        """Yield the scaled examples in blocks of at most ``max_rows``, for repeated passes within the context.

        Sites are hash-partitioned and sorted, so the blocks are deterministic across clusters and after executor loss.
        """
        splits = self.splits

        def load_site(packed: bytes) -> SiteData:
            site = _deserialize_site(packed, splits)
            return (
                site._replace(fold=fold_fn(site).astype(np.int32)) if fold_fn else site
            )

        def count_rows_per_fold(partition: Iterable[SiteData]) -> Iterator[Counter]:
            yield sum(
                (
                    Counter(dict(enumerate(np.bincount(site.fold).tolist())))
                    for site in partition
                ),
                Counter(),
            )

        n_blocks = math.ceil(self.count() / max_rows)
        n_partitions = max(
            min(n_blocks, _FEW_TASKS), math.ceil(n_blocks / _BLOCKS_PER_TASK)
        )
        partitioned_df = (
            self.sites.repartition(n_partitions, "site_id")
            .sortWithinPartitions("site_id")
            .select("packed")
        )
        packed_rdd = partitioned_df.rdd.map(lambda row: row.packed).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            sites = packed_rdd.map(load_site)
            fold_counts = sites.mapPartitions(count_rows_per_fold).collect()
            block_offsets = [
                0,
                *accumulate(
                    math.ceil(counts.total() / max_rows) for counts in fold_counts
                ),
            ]
            blocks = sites.mapPartitionsWithIndex(
                lambda i, partition: _iter_blocks(partition, max_rows, block_offsets[i])
            )
            shape = len(self.spec.features), self.spec.days_ahead, n_blocks
            yield SiteBlocks(
                self.sites.sparkSession,
                blocks,
                dict(sum(fold_counts, Counter())),
                *shape,
                sites,
                max_rows,
            )
        finally:
            packed_rdd.unpersist()


@contextmanager
def site_examples(calendar: DataFrame, spec: FeatureSpec) -> Iterator[SiteExamples]:
    """Yield the ``shared_examples`` for a single spec."""
    with shared_examples(calendar, [spec]) as (examples,):
        yield examples


@contextmanager
def shared_examples(
    calendar: DataFrame, specs: Sequence[FeatureSpec]
) -> Iterator[list[SiteExamples]]:
    """Serialize each site's calendar, fit its scalers, and cache both for the duration of the context.

    ``calendar`` comes from ``build_example_calendar`` and is processed within its existing partitions. A site's daily
    values are stored once. Each spec adds only its scalers and each day's split assignment.
    """
    distribute_package(calendar.sparkSession)
    per_spec_types = _SUMMARY_TYPES | {"packed": "binary"}
    spec_indices = range(len(specs))
    fields = [
        f"{name}_{i} {dtype}"
        for i in spec_indices
        for name, dtype in per_spec_types.items()
    ]
    schema = StructType.fromDDL(", ".join(["site_id bigint, days binary", *fields]))
    arrow_schema = to_arrow_schema(schema)
    sources = get_source_columns(specs)
    source_indices = [[sources.index(name) for name in spec.sources] for spec in specs]

    def serialize_site(table: pa.Table) -> pa.Table:
        nonempty_spec_indices = [
            i for i in spec_indices if table[f"split_{i}"].null_count < len(table)
        ]
        if not nonempty_spec_indices:
            return arrow_schema.empty_table()
        table = table.sort_by("obs_date")
        values = np.array([table[name].to_numpy() for name in sources])
        site_calendar = _SiteCalendar(
            values, table["obs_date"].to_numpy(), table["key"].to_numpy()
        )
        row = {
            "site_id": table["site_id"][0].as_py(),
            "days": _serialize_frame(site_calendar),
        }
        for i in nonempty_spec_indices:
            site_args = (
                specs[i],
                source_indices[i],
                table[f"split_{i}"].fill_null(_NO_EXAMPLE).to_numpy(),
            )
            site = _fit_site_scalers(site_calendar.as_site(*site_args))
            spec_values = _summarize_site(site) | {
                "packed": _serialize_frame((*site_args, site.mean, site.scale))
            }
            row |= {f"{name}_{i}": value for name, value in spec_values.items()}
        return pa.Table.from_pylist([row], arrow_schema)

    def select_examples(spec_index: int, spec: FeatureSpec) -> SiteExamples:
        summary_exprs = [f"{name}_{spec_index} AS {name}" for name in _SUMMARY_TYPES]
        select_exprs = [
            f"'{spec.pollutant}' AS pollutant",
            *summary_exprs,
            f"concat(days, packed_{spec_index}) AS packed",
        ]
        return SiteExamples(
            spec,
            sites_df.where(f"n_train_{spec_index} IS NOT NULL").selectExpr(
                "site_id", *select_exprs
            ),
        )

    split_cols = {f"split_{i}": _encode_split(f"split_{i}") for i in spec_indices}
    encoded_df = calendar.withColumns(split_cols | {"key": xxhash64(*SITE_DAY_KEY)})
    with cached(
        encoded_df.groupBy("site_id").applyInArrow(serialize_site, schema)
    ) as sites_df:
        yield list(map(select_examples, spec_indices, specs))


class _SiteCalendar(NamedTuple):
    """A site's daily values for the source columns of all specs, with each day's date and hash key."""

    calendar: np.ndarray
    day: np.ndarray
    key: np.ndarray

    def as_site(
        self,
        spec: FeatureSpec,
        source_indices: list[int],
        split_codes: np.ndarray,
        *scalers: np.ndarray,
    ) -> SiteData:
        position = np.flatnonzero(split_codes != _NO_EXAMPLE)
        metadata = (
            self.day[position],
            self.key[position],
            split_codes[position],
            np.zeros(len(position), np.int32),
        )
        return SiteData(
            spec, self.calendar[source_indices], position, *metadata, *scalers
        )


def _encode_split(column: str) -> Column:
    return coalesce(
        *[when(col(column) == name, code) for code, name in enumerate(SPLITS)]
    ).cast("tinyint")


def _summarize_site(site: SiteData) -> dict[str, Any]:
    summary = {f"n_{name}": site.is_in(name).sum() for name in SPLITS}
    for name in ("mean", "scale"):
        summary[f"feature_{name}"], summary[f"target_{name}"] = np.split(
            getattr(site, name), [-site.spec.days_ahead]
        )
    return summary


def _fit_site_scalers(site: SiteData) -> SiteData:
    """Return the site with scalers fitted on its training rows, matching ``scaling.fit_scalers``."""
    train_values = site.only(site.is_in(TRAIN)).values()
    # Subtract the first row so that a constant column is exactly zero, with no rounding error.
    offsets = train_values - train_values[0]
    mean = train_values[0] + offsets.mean(axis=0)
    std = offsets.std(axis=0)
    is_constant = std <= CONSTANT_STD_TOLERANCE * np.maximum(
        np.abs(mean), 1
    ) * math.sqrt(1 - 1 / len(train_values))
    return site._replace(mean=mean, scale=np.where(is_constant, 1.0, std))


def _serialize_frame(value: object) -> bytes:
    """Pickle and compress a value, prefixed with its uncompressed and compressed sizes. Frames can be concatenated."""
    pickled = pickle.dumps(value)
    compressed = pa.compress(pickled, "zstd", asbytes=True)
    return _FRAME_HEADER.pack(len(pickled), len(compressed)) + compressed


def _deserialize_frames(packed: bytes) -> Iterator[Any]:
    stream = io.BytesIO(packed)
    while header := stream.read(_FRAME_HEADER.size):
        uncompressed_size, compressed_size = _FRAME_HEADER.unpack(header)
        yield pickle.loads(
            pa.decompress(stream.read(compressed_size), uncompressed_size, "zstd")
        )


def _deserialize_site(packed: bytes, splits: Iterable[str]) -> SiteData:
    site_calendar, site_args = _deserialize_frames(packed)
    site = site_calendar.as_site(*site_args)
    return site.only(site.is_in(*splits))


def _iter_blocks(
    sites: Iterable[SiteData], max_rows: int, index: int = 0
) -> Iterator[Block]:
    """Yield the sites' examples in blocks of ``max_rows``, numbered from ``index``. The last block may be smaller."""

    def build_block() -> Block:
        chunk_arrays = [(*chunk.scaled(), chunk.fold, chunk.key) for chunk in chunks]
        return Block(index, *map(np.concatenate, zip(*chunk_arrays, strict=True)))

    chunks, remaining = [], max_rows
    for site in sites:
        while site.n_rows >= remaining:
            chunks.append(site.only(slice(remaining)))
            yield build_block()
            site, chunks, remaining, index = (
                site.only(slice(remaining, None)),
                [],
                max_rows,
                index + 1,
            )
        if site.n_rows:
            chunks.append(site)
            remaining -= site.n_rows
    if chunks:
        yield build_block()
