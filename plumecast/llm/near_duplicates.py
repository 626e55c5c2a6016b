"""Near-duplicate clustering using MinHash LSH with tensored banding.

1. Sketch every text in a single pass. Documents with identical shingle sets are collapsed to one representative.
2. Build LSH table keys from pairs of half keys (Andoni and Indyk, 2006; Christiani, 2019), so a few MinHash values
   yield many tables.
3. Compare each bucket member with a single member, the hub, using full shingle sets. The cost is therefore linear in
   the size of a group of duplicates.
4. A larger bucket whose members end up in several clusters may contain links that do not involve its hub.
   ``_resolve_remaining_links`` finds these exactly.

Text is fetched only for pairs that pass a filter on their parity signatures (the ``outline`` column). A signature holds
the size of a shingle set and the parity of its shingle count in each of 1,024 bins (Sandes and others, 2020). Shared
content, such as a template, cancels out, and each differing bin implies a shingle found in only one of the two texts.

There are no false positives. A link is missed only if its documents collide in no table: see ``miss_probability``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from plumecast.llm.components import connected_components, with_component
from plumecast.llm.frames import (
    estimate_task_count,
    releasing_tables,
    materialize,
    text_or_empty,
    filter_by_ids,
    exclude_by_ids,
)
from plumecast.llm.shingles import (
    Words,
    combine,
    compute_minhashes,
    counts_to_offsets,
    split_batches,
    sorted_unique_hashes,
)
from plumecast.runtime import distribute_package

_HUB_GROWTH_FACTOR = 16
_PARITY_WORDS = 16
_MEMBERS_PER_SALT = 1024
_SKETCH_BYTES_PER_TASK = 2**21
_SKETCH_SCHEMA = "id long, n_shingles long, digest binary, half_keys array<int>, parities array<long>"


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are linked if their ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent`` %."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word or more, and percent must be from 1 to 100"
            )


@dataclass(frozen=True)
class TensoredBanding:
    """Independent grids of LSH tables. Each grid is the cross product of two sets of ``side`` half keys.

    A half key combines ``rows`` MinHash values. The defaults yield 75 tables from 60 values (standard banding would
    need 300) and miss about two pairs per million at a similarity of exactly 0.8.
    """

    grids: int = 3
    side: int = 5
    rows: int = 2

    @property
    def n_half_keys(self) -> int:
        return 2 * self.side * self.grids

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no table key."""
        p_any_half_match = 1 - (1 - similarity**self.rows) ** self.side
        return (1 - p_any_half_match**2) ** self.grids

    def half_keys(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of 32-bit half keys per text, or zeros for a text without shingles."""
        non_empty = np.flatnonzero(np.diff(offsets))
        minhashes = compute_minhashes(
            hashes, offsets[non_empty], self.rows * self.n_half_keys
        )
        keys = np.zeros((len(offsets) - 1, self.n_half_keys), np.int32)
        keys[non_empty] = reduce(
            combine, np.split(minhashes, self.rows), np.uint64(0)
        ).T.astype(np.int32)
        return keys

    def table_keys(self, half_keys: Column) -> Column:
        """Return an array column with the text's bucket key for each table."""
        cells = product(
            range(0, self.n_half_keys, 2 * self.side),
            range(self.side),
            range(self.side, 2 * self.side),
        )
        keys = [
            xxhash64(lit(table), half_keys[grid + left], half_keys[grid + right])
            for table, (grid, left, right) in enumerate(cells)
        ]
        return array(keys)


@releasing_tables
def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    banding: TensoredBanding = TensoredBanding(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` flag.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Texts that are null or have no words are never
    linked. Duplicate rows get the same result, and distinct texts with the same smallest id belong to one cluster.
    Rows with a null id are never linked, have a null component and are kept. Texts are compared in full, regardless of
    length. Other columns are ignored, and empty input produces empty output.
    """
    distribute_package(docs.sparkSession)
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    sketches = _compute_sketches(texts, similarity, banding)

    is_linkable = col("id").isNotNull() & (col("n_shingles") > 0)
    distinct_sets = materialize(
        sketches.where(is_linkable)
        .groupBy("digest", "half_keys")
        .agg(F.min("id").alias("first_id"), count("*").alias("n_copies")),
        like=sketches,
    )
    repartitioned = distinct_sets.repartition(
        estimate_task_count(distinct_sets, _SKETCH_BYTES_PER_TASK), "digest"
    ).withColumnRenamed("first_id", "id")
    bucket_entries = repartitioned.select(
        "id", explode(banding.table_keys(col("half_keys"))).alias("key")
    )
    labels = _cluster_lsh_buckets(bucket_entries, texts, sketches, similarity)

    duplicate_sets = distinct_sets.where(col("n_copies") > 1).select(
        "digest", "first_id"
    )
    nodes = sketches.join(duplicate_sets, "digest", "left").select(
        "id",
        "n_shingles",
        coalesce(when(is_linkable, col("first_id")), "id").alias("node"),
    )
    return with_component(nodes, "node", labels, "component_id").select(
        col("id").alias(id_column),
        "n_shingles",
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


@releasing_tables
def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    banding: TensoredBanding = TensoredBanding(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_classes`` cluster, preserving all columns.

    If several rows share that id, ties are broken by text and then by the other columns. All null-id rows are kept.
    """
    clusters = near_duplicate_classes(
        docs, similarity, banding, id_column=id_column, text_column=text_column
    )
    duplicate_ids = materialize(
        clusters.where(col(id_column).isNotNull())
        .groupBy(id_column)
        .agg(bool_or("kept").alias("kept"), count("*").alias("n_rows"))
        .where(~col("kept") | (col("n_rows") > 1))
    )
    unique_rows = exclude_by_ids(docs, id_column, duplicate_ids.select(id_column))
    repeated_kept_ids = duplicate_ids.where("kept").select(id_column)
    if repeated_kept_ids.isEmpty():
        return unique_rows
    first_row = min_by(
        struct("*"), struct(text_or_empty(text_column), to_json(struct("*")))
    ).alias("row")
    return unique_rows.union(
        filter_by_ids(docs, id_column, repeated_kept_ids)
        .groupBy(id_column)
        .agg(first_row)
        .select("row.*")
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilaritySettings, banding: TensoredBanding
) -> DataFrame:
    return materialize(
        texts.mapInArrow(
            partial(_sketch_batches, width=similarity.shingle_words, banding=banding),
            _SKETCH_SCHEMA,
        )
    )


def _cluster_lsh_buckets(
    entries: DataFrame,
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Compute connected component labels from all links between documents that share a bucket key in ``entries``."""
    buckets = materialize(
        entries.groupBy("key")
        .agg(F.min("id").alias("hub"), count("*").alias("n_members"))
        .where("n_members > 1"),
        like=entries,
    )
    hub_pairs = materialize(
        entries.join(buckets, "key")
        .where(col("id") != col("hub"))
        .groupBy("id", "hub")
        .agg((F.max("n_members") > 2).alias("has_company")),
        like=entries,
    )
    candidate_ids = hub_pairs.select(explode(array("id", "hub")))
    candidates = materialize(
        filter_by_ids(texts, "id", candidate_ids).distinct(), like=entries
    )
    signature = struct("n_shingles", "parities").alias("outline")
    signatures = materialize(
        sketches.join(candidates, "id", "left_semi").select("id", signature).distinct(),
        like=entries,
    )
    hub_signatures = signatures.toDF("hub", "hub_outline")
    pairs = (
        hub_pairs.join(signatures, "id")
        .join(hub_signatures, "hub")
        .where(_passes_parity_filter(similarity))
    )
    pairs = materialize(pairs.select("id", "hub"), like=hub_pairs)
    labels = connected_components(
        materialize(_links(pairs, candidates, similarity), like=candidates)
    )

    component_pairs = with_component(
        with_component(hub_pairs.where("has_company"), "id", labels, "id"),
        "hub",
        labels,
        "hub",
    )
    unresolved = component_pairs.where(col("id") != col("hub")).select(
        explode(array("id", "hub")).alias("component")
    )
    members = with_component(candidates, "id", labels).join(
        materialize(unresolved.distinct(), like=hub_pairs), "component"
    )
    members = materialize(
        members.withColumn("member", xxhash64("id", "text")), like=candidates
    )
    return _resolve_remaining_links(members, signatures, labels, pairs, similarity)


def _resolve_remaining_links(
    members: DataFrame,
    signatures: DataFrame,
    labels: DataFrame,
    compared_pairs: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Update ``labels`` with every link between ``members`` of different components.

    Linked texts always share a prefix shingle, so members are grouped by those shingles. Each iteration compares a
    group's hubs with its members from other components, then removes the hubs from the group. Groups that have merged
    into one component are dropped; the rest continue with sixteen times as many hubs, until no groups remain.
    ``compared_pairs`` ensures that no pair is compared twice.
    """
    groups = _select_prefix_shingles(members, similarity)
    n_hubs = _HUB_GROWTH_FACTOR
    while not (groups := _select_hubs(groups, n_hubs)).isEmpty():
        pairs = _generate_hub_pairs(groups.join(signatures, "id"), similarity).join(
            compared_pairs, ["id", "hub"], "left_anti"
        )
        pairs = materialize(pairs, like=members)
        compared_pairs = compared_pairs.union(pairs.select("id", "hub"))
        links = _links(pairs, members, similarity).select("component", "hub_component")
        labels = connected_components(materialize(links, like=members), labels)
        pending = groups.where(~col("is_hub") & ~col("is_last_pass"))
        if pending.isEmpty():
            break
        groups = materialize(with_component(pending, "component", labels), like=groups)
        n_hubs *= _HUB_GROWTH_FACTOR
    return labels


def _generate_hub_pairs(groups: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Generate candidate pairs between each group's members and hubs, with the smaller id as ``hub``.

    Large groups are salted to avoid skew: members are spread across tasks, and hubs are replicated for every salt.
    """
    hub_columns = [
        col(name).alias(f"hub_{name}")
        for name in ("id", "component", "size", "room", "outline")
    ]
    all_salts = explode(sequence(lit(0).cast("long"), col("n_salts") - 1)).alias("salt")
    hubs = groups.where("is_hub").select("shingle", all_salts, *hub_columns)
    # Set the partition count explicitly, because Spark would size partitions by input rows rather than output pairs.
    n_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = groups.withColumn("salt", pmod(xxhash64("id"), "n_salts")).repartition(
        n_partitions, "shingle", "salt"
    )
    sizes_compatible = (col("size") <= col("hub_room")) & (
        col("hub_size") <= col("room")
    )
    is_canonical_pair = ~col("is_hub") | (col("id") > col("hub_id"))
    ordered_ids = greatest("id", "hub_id").alias("id"), least("id", "hub_id").alias(
        "hub"
    )
    return (
        salted.join(hubs.hint("shuffle_hash"), ["shingle", "salt"])
        .where(
            (col("component") != col("hub_component"))
            & sizes_compatible
            & is_canonical_pair
            & _passes_parity_filter(similarity)
        )
        .select(*ordered_ids, "component", "hub_component")
        .dropDuplicates(["id", "hub"])
    )


def _passes_parity_filter(similarity: SimilaritySettings) -> Column:
    """Return a predicate that is false only if ``outline`` and ``hub_outline`` rule out the required similarity."""
    left = col("outline")
    right = col("hub_outline")
    bit_counts = [
        bit_count(left["parities"][i].bitwiseXOR(right["parities"][i]))
        for i in range(_PARITY_WORDS)
    ]
    min_differing = greatest(
        sum(bit_counts), F.abs(left["n_shingles"] - right["n_shingles"])
    )
    total_shingles = left["n_shingles"] + right["n_shingles"]
    return (100 + similarity.percent) * min_differing <= (
        100 - similarity.percent
    ) * total_shingles


def _select_prefix_shingles(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Select the shingles that could be the rarest one a member shares with a match in another component.

    Implements the prefix and positional filters of Xiao and others (2008). ``overlap`` counts the member's shared
    shingles from the current one to the most frequent, and ``room`` is the resulting upper bound on a match's shingle
    count. A text that only quotes a common passage has too little overlap and produces no rows.
    """
    add_shingle_hashes = partial(_with_shingle_hashes, width=similarity.shingle_words)
    shingle_sets = members.select("member", "id", "component", "text").mapInArrow(
        add_shingle_hashes,
        "member long, id long, component long, size long, shingles array<long>",
    )
    postings = shingle_sets.select(
        "member", "id", "component", "size", explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(
            count("*").alias("n_holders"),
            (F.min("component") < F.max("component")).alias("crosses"),
        )
        .where("crosses"),
        like=members,
    )
    overlap = (
        row_number()
        .over(Window.partitionBy("member").orderBy(desc("n_holders"), "shingle"))
        .cast("long")
    )
    max_match_size = floor(
        col("overlap") * (100 + similarity.percent) / similarity.percent
    ) - col("size")
    return materialize(
        postings.join(shared_shingles, "shingle")
        .withColumn("overlap", overlap)
        .where(100 * col("overlap") >= similarity.percent * col("size"))
        .select("shingle", "id", "component", "size", max_match_size.alias("room")),
        like=members,
    )


def _select_hubs(groups: DataFrame, n_hubs: int) -> DataFrame:
    """Keep the members that can still match within their shingle group, and flag the hubs for the next iteration.

    Samples about ``n_hubs`` members from the group's largest component and as many from its minority components
    (counted in ``n_strays``). Every unresolved pair includes a minority member, so once all of those can be hubs, the
    group needs no other hubs and this is its last iteration.
    """
    size_bounds = groups.groupBy("shingle").agg(
        F.min("size").alias("least_size"), F.max("room").alias("most_room")
    )
    candidates = materialize(
        groups.join(materialize(size_bounds, like=groups), "shingle")
        .where((col("least_size") <= col("room")) & (col("size") <= col("most_room")))
        .select("shingle", "id", "component", "size", "room"),
        like=groups,
    )
    group_stats = materialize(
        candidates.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            max_by("component", "count").alias("largest"),
            F.max("count").alias("n_largest"),
            (F.sum("count") - F.max("count")).alias("n_strays"),
        )
        .where("n_strays > 0"),
        like=candidates,
    )
    is_minority = col("component") != col("largest")
    is_last_pass = col("n_strays") <= n_hubs
    uniform_hash = xxhash64("id", lit(n_hubs)) / 2.0**64 + 0.5
    is_sampled = (
        uniform_hash * when(is_minority, col("n_strays")).otherwise(col("n_largest"))
        <= n_hubs
    )
    flags = when(is_last_pass, is_minority).otherwise(is_sampled).alias(
        "is_hub"
    ), is_last_pass.alias("is_last_pass")
    n_salts = ceil((col("n_largest") + col("n_strays")) / _MEMBERS_PER_SALT).alias(
        "n_salts"
    )
    return materialize(
        candidates.join(group_stats, "shingle").select(
            *candidates.columns, *flags, n_salts
        ),
        like=candidates,
    )


def _links(
    pairs: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the (``id``, ``hub``) pairs whose full shingle sets meet the similarity threshold."""
    hub_texts = texts.select(col("id").alias("hub"), col("text").alias("hub_text"))
    text_pairs = pairs.join(texts.select("id", "text"), "id").join(hub_texts, "hub")
    schema = text_pairs.drop("text", "hub_text").withColumn("similar", lit(True)).schema
    return (
        text_pairs.mapInArrow(partial(_compare_batches, similarity=similarity), schema)
        .where("similar")
        .drop("similar")
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], width: int, banding: TensoredBanding
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        hashes, offsets = Words.of(batch["text"]).shingle_hashes(width)
        shingle_sets = sorted_unique_hashes(hashes, offsets)
        keys = banding.half_keys(hashes, offsets)
        parities = _compute_parity_bits(shingle_sets)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "half_keys": pa.ListArray.from_arrays(
                    np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
                ),
                "parities": pa.ListArray.from_arrays(
                    np.arange(len(shingle_sets) + 1) * _PARITY_WORDS,
                    parities.view(np.int64),
                ),
            }
        )


def _compute_parity_bits(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return concatenated bitmaps, one per set, where a bit is 1 if an odd number of hashes fall into that bin."""
    n_bins = 64 * _PARITY_WORDS
    bin_offsets = np.repeat(
        np.arange(0, len(shingle_sets) * n_bins, n_bins), list(map(len, shingle_sets))
    )
    bins = bin_offsets + (np.concatenate(shingle_sets).view(np.int64) & n_bins - 1)
    parities = np.zeros(len(shingle_sets) * n_bins // 8, np.uint8)
    np.bitwise_xor.at(parities, bins >> 3, (1 << (bins & 7)).astype(np.uint8))
    return parities


def _with_shingle_hashes(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        shingle_sets = sorted_unique_hashes(
            *Words.of(batch["text"]).shingle_hashes(width)
        )
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        shingles = pa.ListArray.from_arrays(
            counts_to_offsets(sizes), np.concatenate(shingle_sets).view(np.int64)
        )
        yield batch.drop_columns("text").append_column(
            "size", pa.array(sizes)
        ).append_column("shingles", shingles)


def _compare_batches(
    batches: Iterator[pa.RecordBatch], similarity: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", "hub_text"):
        encoded_texts = pa.concat_arrays(
            [batch["text"], batch["hub_text"]]
        ).dictionary_encode()
        get_shingles = lru_cache(None)(
            partial(
                Words.of(encoded_texts.dictionary).shingle_set,
                width=similarity.shingle_words,
            )
        )
        is_similar = []
        for left, right in encoded_texts.indices.to_numpy().reshape(2, -1).T.tolist():
            n_intersection = len(get_shingles(left) & get_shingles(right))
            n_union = (
                len(get_shingles(left)) + len(get_shingles(right)) - n_intersection
            )
            is_similar.append(
                n_intersection > 0
                and 100 * n_intersection >= similarity.percent * n_union
            )
        yield batch.drop_columns(["text", "hub_text"]).append_column(
            "similar", pa.array(is_similar, pa.bool_())
        )
