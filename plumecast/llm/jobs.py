"""Corpus jobs. Each applies one operator with production settings to a full table in a data directory."""

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    xxhash64,
)

from plumecast.llm import mixing, warc
from plumecast.llm.clustering import ClusterSettings, fit_clusters, assign_clusters
from plumecast.llm.conversation_repair import repair_conversations
from plumecast.llm.decontamination import (
    ContainmentSettings,
    build_contamination_report,
    find_leaks,
)
from plumecast.llm.frames import text_or_empty
from plumecast.llm.html_extraction import extract_main_text
from plumecast.llm.language_id import (
    ContextSettings,
    fit_language_model,
    predict_languages,
)
from plumecast.llm.line_dedup import LineDedupSettings, drop_common_lines
from plumecast.llm.near_duplicates import SimilaritySettings, near_duplicate_classes
from plumecast.llm.personal_data import (
    SEED_KINDS,
    BootstrapSettings,
    with_personal_data,
)
from plumecast.llm.quality import evaluate_quality, learn_quality_rules
from plumecast.llm.sharding import assign_shards, rendezvous_shard
from plumecast.llm.token_counts import TokenCounter, with_token_counts
from plumecast.runtime import resolve_output_dir
from plumecast.sources.exports import write_parquet
from plumecast.sources.files import Location
from plumecast.sources.staging import replace_export
from plumecast.sources.tables import get_table_path

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
N_SHARDS = 40

_RECORD_OVERHEAD_BYTES = 16
_MIN_TASK_BYTES = 2**20
_MAX_REPARTITION_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of a corpus table, such as ``documents`` or ``pages``.

    A small file has a single row group, which only one task can read. Text processing is expensive per row, so a table
    with too few such files is repartitioned across the available cores.
    """
    df = spark.read.parquet(get_table_path(folder, name))
    files = df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    if len(files) >= n_cores:
        return df
    size_bytes = Location(spark, get_table_path(folder, name)).size()
    n_tasks = min(size_bytes // _MIN_TASK_BYTES, n_cores)
    return (
        df.repartition(n_tasks)
        if n_tasks > 2 * len(files) and size_bytes <= _MAX_REPARTITION_BYTES
        else df
    )


def plan_default_mix(
    docs: DataFrame, budget_share: float = BUDGET_SHARE, seed: int = 0
) -> mixing.MixPlan:
    """Plan a mix with cyclic source weights of 5, 2, 1 and at most two epochs per source.

    The budget is ``budget_share`` times the total word count.
    """
    sizes = mixing.compute_document_sizes(docs)
    budget = budget_share * (sizes.agg(F.sum("size")).first()[0] or 0)
    return mixing.plan_mix(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        budget,
        max_epochs=2,
        seed=seed,
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilaritySettings = SimilaritySettings(4, 80),
) -> DataFrame:
    """Assign each document to a near-duplicate class and flag the one to keep in each class."""
    return near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents"), similarity
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Learn quality rules from ``labels`` and return each document's statistics, verdict and rejecting rule."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = evaluate_quality(
        docs, learn_quality_rules(docs, labels, max_examples=max_examples)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, plus the shard it would be assigned with ``n_shards + 1`` shards.

    ``law`` is always ``key``: the assignment depends only on the ID and the shard count. ``size`` is the stored record
    size in bytes and ``text_crc32`` is the text checksum. Null text is treated as empty.
    """
    text_bytes = text_or_empty("text").cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    grown_shard = rendezvous_shard("doc_id", [1] * (n_shards + 1)).alias("grown_shard")
    return assign_shards(records, [1] * n_shards).select(
        *records.columns, "shard", "slot", grown_shard
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    budget_share: float = BUDGET_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Mix the sources to their target weights and report the number of words sampled from each document."""
    return plan_default_mix(
        read_corpus_table(spark, data_dir, "documents"), budget_share, seed
    ).report()


def archive_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: str = "2025-09-24T00:00:00Z",
) -> DataFrame:
    """Write the pages to WARC archives, normalise and index them, and list the captures read back through the index.

    Each version of the table gets its own subdirectory of ``output_dir``, so a rerun resumes where it left off.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    checksum = pages.agg(
        F.sum(xxhash64(lit(captured_at), "page_id", "url", "html").cast("decimal(20)"))
    ).first()[0]
    capture_dir = f"{resolve_output_dir(spark, output_dir)}/capture-{int(checksum or 0) % 2**64:016x}"
    streams_dir = f"{capture_dir}/streams"
    indexed_dir = f"{capture_dir}/indexed"
    if not Location(spark, streams_dir).exists():
        replace_export(
            spark,
            streams_dir,
            lambda staging_dir: warc.write_pages(pages, staging_dir, captured_at),
        )
    warc.normalise_archives(spark, streams_dir, indexed_dir)
    return warc.summarise_page_captures(
        warc.read_records(warc.read_index(spark, indexed_dir), indexed_dir)
    )


def common_line_removal(
    spark: SparkSession,
    data_dir: str,
    settings: LineDedupSettings = LineDedupSettings(),
) -> DataFrame:
    """Remove common lines from all but one document, and return line counts and a digest of the remaining text."""
    cleaned_df = drop_common_lines(
        read_corpus_table(spark, data_dir, "documents"), settings
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text and its length in code points."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those with more than ``limit`` tokens.

    ``tokenizer`` is the path to a tokenizer file. It defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    counter = TokenCounter.from_file(
        spark,
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    n_bytes = octet_length(text_or_empty("text")).cast("long").alias("n_bytes")
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return with_token_counts(docs, counter).select(
        "doc_id", n_bytes, "n_tokens", over_limit
    )


def personal_data_spans(
    spark: SparkSession,
    data_dir: str,
    bootstrap: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Detect personal data (PII) in each document.

    ``spans`` lists all matches as ``kind:start:end``. The counts and ``base_sha256``, a digest of a list in the same
    format, cover only the four fixed formats, so they do not depend on other documents.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return with_personal_data(
        read_corpus_table(spark, data_dir, "documents"), bootstrap
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(format_spans(filter_spans(*SEED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    containment: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Report whether each document is contaminated with items from ``benchmark``."""
    docs, benchmark_items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(
        docs, find_leaks(docs, benchmark_items, containment)
    )


def vector_clusters(
    spark: SparkSession, data_dir: str, settings: ClusterSettings = ClusterSettings()
) -> DataFrame:
    """Cluster the valid vectors in ``embeddings`` and return each one's cluster and squared distance to the centroid.

    ``cluster_inertia`` and ``inertia`` sum that distance per cluster and overall, and are null if they overflow a long.
    ``centroid_sha256`` is a digest of the centroid's components.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    clustering = fit_clusters(vectors, settings)

    def lookup_by_cluster(values: list[str]) -> Column:
        return lit(values).cast("array<string>")[col("cluster")]

    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return assign_clusters(vectors, clustering).select(
        "vec_id",
        "cluster",
        "distance",
        lookup_by_cluster(list(map(str, clustering.inertias)))
        .try_cast("long")
        .alias("cluster_inertia"),
        lit(str(sum(clustering.inertias))).try_cast("long").alias("inertia"),
        lookup_by_cluster(digests).alias("centroid_sha256"),
    )


def language_predictions(
    spark: SparkSession, data_dir: str, settings: ContextSettings = ContextSettings()
) -> DataFrame:
    """Train on the language labels of two thirds of the documents, then predict the language of every document.

    A checksum of the ID selects the ``held_out`` third, so accuracy can be measured on unseen text.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    predictions_df = predict_languages(
        docs, fit_language_model(docs.where(~is_held_out), settings)
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def conversation_repairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair ``conversations``, export them as ``repaired_conversations``, and report each one's errors and edits."""
    repair = repair_conversations(read_corpus_table(spark, data_dir, "conversations"))
    write_parquet(
        repair.turns(),
        f"{resolve_output_dir(spark, output_dir)}/repaired_conversations",
    )
    return repair.report()
