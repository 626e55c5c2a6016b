"""Repartition large numeric tables with a reduced shuffle size.

Shuffle data is row-oriented, so it compresses several times worse than the columnar source files.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    date_from_unix_date,
    inline,
    shiftleft,
    shiftright,
    unix_date,
)

from plumecast.functions import alias_columns
from plumecast.runtime import is_large, repartition_by_size

# Number of Arrow batches (10,000 rows each by default) that a task bundles at a time.
_BATCHES_PER_CHUNK = 32


def repartition_bundled(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``repartition_by_size``, but shuffle each key's rows as one array per column. Use for many rows per key.

    Date and ``bigint`` values are split into their low byte and high bits, because the high bits rarely change within a
    series and compress very well. The encoding is lossless.
    """
    if not is_large(df):
        return df
    encoded_cols, decoded_cols = {}, {}
    for name, dtype in df.drop(*keys).dtypes:
        if dtype in ("bigint", "date"):
            int_col = unix_date(name) if dtype == "date" else col(name)
            encoded_cols |= {
                name: shiftright(int_col, 8),
                f"_{name}_last": (int_col.bitwiseAND(255) - 128).cast("tinyint"),
            }
            decoded_int = shiftleft(name, 8) + (col(f"_{name}_last") + 128)
            decoded_cols[name] = (
                date_from_unix_date(decoded_int) if dtype == "date" else decoded_int
            )
        else:
            encoded_cols[name] = col(name)
    value_columns = list(encoded_cols)
    encoded_df = df.select(*keys, *alias_columns(encoded_cols))

    def bundle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            grouped = pa.Table.from_batches(chunk).group_by(
                list(keys), use_threads=False
            )
            bundled_table = grouped.aggregate(
                [(name, "list") for name in value_columns]
            )
            yield from bundled_table.rename_columns(
                [*keys, *value_columns]
            ).to_batches()

    schema = encoded_df.select(
        *keys, *[array(name).alias(name) for name in value_columns]
    ).schema
    bundled_df = repartition_by_size(
        encoded_df.mapInArrow(bundle_batches, schema.toNullable()), keys
    )
    return (
        bundled_df.select(*keys, inline(arrays_zip(*value_columns)))
        .withColumns(decoded_cols)
        .select(df.columns)
    )
