"""Exports for users and downstream tools: CSV with headers, Parquet and operational reports.

An export is a plain directory of files at the given path. A rerun replaces them, so the directory holds one version.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    replace,
    row_number,
    transform,
    when,
)

from plumecast.functions import alias_columns
from plumecast.sources.staging import export_reader, replace_export
from plumecast.sources.tables import replace_nan_with_null

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that emits a header, ISO dates and empty fields for missing values."""
    return replace_nan_with_null(rows).write.format("csv").options(**_CSV_OPTIONS)


def write_csv(rows: DataFrame, path: str) -> None:
    """Export a DataFrame as CSV files with a header."""
    replace_export(rows.sparkSession, path, csv_writer(rows).save)


def write_wide_csv(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    index_col: str,
    names_col: str,
    values_col: str,
    piece: Column | None = None,
) -> None:
    """Write wide CSV files partitioned by ``partition_cols``, with a separate set of columns for each partition.

    ``names_col`` is an array of column names, constant within a partition; ``values_col`` is an array of numbers.
    ``piece`` is a salt that spreads a large partition across tasks. Each file has a header and is sorted by
    ``index_col``.
    """

    def quote_if_needed(name: Column) -> Column:
        quoted = concat(lit('"'), replace(name, lit('"'), lit('""')), lit('"'))
        return when(name.rlike('[",]'), quoted).otherwise(name)

    header = concat_ws(",", lit(index_col), transform(names_col, quote_if_needed))
    line = concat_ws(
        ",",
        col(index_col).cast("string"),
        array_join(col(values_col).cast("array<string>"), ",", ""),
    )
    # A task writes one file per output partition, so assign rows to tasks by ID and add the header once per file.
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task_id = pmod(F.hash(*partition_cols, lit(piece)), lit(n_tasks))
    repartitioned_df = rows.withColumn("_task", task_id).repartitionById(
        n_tasks, "_task"
    )
    is_first_row = (
        row_number().over(
            Window.partitionBy(*partition_cols, "_task").orderBy(index_col)
        )
        == 1
    )
    lines_df = repartitioned_df.withColumn(
        "lines", when(is_first_row, array(header, line)).otherwise(array(line))
    )
    # Each line is already CSV, so use separator and quote characters that never occur to avoid quoting it again.
    writer = lines_df.select(*partition_cols, explode("lines")).write.partitionBy(
        *partition_cols
    )
    writer = writer.options(sep="\x01", quote="\x02", ignoreTrailingWhiteSpace=False)
    replace_export(rows.sparkSession, path, writer.csv)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with a header. A header or value that does not match the schema raises instead of yielding null."""
    reader = (
        export_reader(spark, path)
        .schema(schema)
        .options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    )
    return replace_nan_with_null(reader.csv(path))


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Export a DataFrame as Parquet and read it back, so that downstream steps do not recompute it.

    The returned DataFrame is valid until the next export to the same path.
    """
    replace_export(rows.sparkSession, path, rows.write.parquet)
    return export_reader(rows.sparkSession, path).schema(rows.schema).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the table or report most recently exported to ``path``."""
    return export_reader(spark, path).parquet(path)


def write_report(
    rows: DataFrame, output_dir: str, name: str, **totals: Column
) -> dict[str, int]:
    """Write ``<output_dir>/reports/<name>``, then log and return its row count and any aggregates in ``totals``."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *alias_columns({"rows": count("*"), **totals})
    )
    report_path = f"{output_dir}/reports/{name}"
    replace_export(rows.sparkSession, report_path, observed_df.write.parquet)
    log.info("%s: %s, listed in %s", name, observation.get, report_path)
    return observation.get
