"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import struct
from collections import defaultdict
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tests.support import table

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "source": pa.string(),
            "lang": pa.string(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}
# Extra column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id key size count kept row shard slot spans digest component n_words n_lines n_tokens offset _word _bits _part "
    "_range _draw _document _version _digest a.b"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\n\n",
    "\x00",
    "É é\u00a0x \U0001f600\u0085y",
]


def generate_words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_text(seed: object, count: int) -> str:
    return " ".join(generate_words(seed, count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(tokens: list, width: int) -> set[tuple]:
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_components(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple[int, int]]:
    """Map each ID to its shingle count and the minimum ID in its connected component (Jaccard similarity >= 0.8)."""
    shingle_sets = {
        doc_id: build_shingles((text or "").encode().lower().split(), width)
        for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(set)
    components = {doc_id: {doc_id} for doc_id in texts}
    for doc_id, shingles in shingle_sets.items():
        for other_id in set().union(*(inverted_index[shingle] for shingle in shingles)):
            if other_id not in components[doc_id] and 100 * len(
                shingles & shingle_sets[other_id]
            ) >= 80 * len(shingles | shingle_sets[other_id]):
                merged = components[doc_id] | components[other_id]
                components.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].add(doc_id)
    return {
        doc_id: (len(shingle_sets[doc_id]), min(members))
        for doc_id, members in components.items()
    }


def spark_hash(formats: str, *values: int | bytes) -> int:
    """Compute Spark's ``xxhash64`` of ``values``, each packed with its space-separated ``struct`` format code."""
    digest = 42
    for code, value in zip(formats.split(), values, strict=True):
        digest = xxhash.xxh64_intdigest(struct.pack(f"<{code}", value), digest)
    return (digest + 2**63) % 2**64 - 2**63


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string, source string", *rows).repartition(3)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each table as two Parquet files, with the conflicting columns added. Short rows are padded with nulls."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=False)) for row in rows], schema
        )
        for col_name in CONFLICTING_COLUMN_NAMES:
            arrow_table = arrow_table.append_column(
                col_name, pa.array(["extra"] * len(rows), pa.string())
            )
        (table_dir := folder / f"{name}.parquet").mkdir(parents=True)
        pq.write_table(arrow_table[: len(rows) // 2], table_dir / "part-0.parquet")
        pq.write_table(arrow_table[len(rows) // 2 :], table_dir / "part-1.parquet")
    return str(folder)


def read_sample_rows(data_dir: str, name: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}/*.parquet')"
            )
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of the columns that are shuffled in the physical plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", plan.getvalue(), re.MULTILINE
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))
