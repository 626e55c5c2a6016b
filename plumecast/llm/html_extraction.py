"""Main-text extraction from HTML by wrapper induction.

1. Parse each page once into a DOM tree and its text blocks.
2. Align each distinct tree of a host with the host's most common tree. Aligned nodes form a *slot*.
3. Count each slot's texts across the host's distinct pages: constant text is boilerplate, varying text is content.
4. Build a *wrapper* per tree that lists its content nodes and their constant texts, then apply it to the pages.

Pages from the same host are combined only through aggregations, so there is no limit on host size.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    count_distinct,
    floor,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    max_by,
    posexplode,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from plumecast.llm.dom import Tree, parse_page
from plumecast.llm.frames import (
    broadcast_if_small,
    releasing_tables,
    materialize,
    text_or_empty,
)
from plumecast.llm.page_regions import SlotStats, find_article, compute_label_weights
from plumecast.llm.shingles import split_batches
from plumecast.llm.tree_matching import align
from plumecast.runtime import distribute_package

# A text in a varying slot is boilerplate if it appears there on at least this number and share of the host's pages.
MIN_CONSTANT_PAGES = 5
MIN_CONSTANT_SHARE = 0.9

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_TREE_TYPE = pa.struct(
    {"labels": pa.list_(pa.string()), "parents": pa.list_(pa.int32())}
)
_BLOCKS_TYPE = pa.list_(
    pa.struct({"node": pa.int32(), "text": pa.string(), "link_chars": pa.int32()})
)
_ALIGNMENTS_TYPE = pa.list_(pa.struct({"path": pa.int64(), "factor": pa.float64()}))
_ALIGNMENTS_DDL = "array<struct<path: long, factor: double>>"
_PARSED_SCHEMA = (
    "page_id long, url string, tree struct<labels: array<string>, parents: array<int>>, "
    "blocks array<struct<node: int, text: string, link_chars: int>>"
)


@releasing_tables
def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each page (``page_id``, ``url``, ``html``).

    Blocks are joined with two newlines. Null HTML or a page with no article yields empty text. Pages whose URL is null
    or has no host are grouped as one host. Duplicate pages count once in the statistics, but each gets an output row.
    Pages are never truncated by length, depth or width. Other columns are ignored, and empty input yields empty output.
    """
    parsed_df = parse_pages(pages)
    return apply_wrappers(parsed_df, induce_wrappers(parsed_df))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into ``tree`` and ``blocks``, and add ``host``, ``layout`` (host and tree) and ``content`` hashes.

    The result is materialized as Parquet in the shared directory, so later passes read only the columns they need.
    """
    distribute_package(pages.sparkSession)
    html = make_valid_utf8(text_or_empty("html")).alias("html")
    return materialize(
        pages.select(col("page_id").cast("long"), "url", html)
        .mapInArrow(_parse_batches, _PARSED_SCHEMA)
        .withColumn(
            "host",
            xxhash64(lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))),
        )
        .withColumns(
            {"layout": xxhash64("host", "tree"), "content": xxhash64("tree", "blocks")}
        )
    )


def induce_wrappers(parsed_df: DataFrame) -> DataFrame:
    """Build a rule for each node of each ``layout``: null for non-content nodes, else the text hashes to exclude."""
    n_pages = count_distinct("content").alias("n_pages")
    layouts = materialize(
        parsed_df.groupBy("host", "layout", "tree").agg(n_pages), like=parsed_df
    )
    reference_tree = max_by("tree", struct("n_pages", "layout")).alias("model")
    hosts = materialize(
        layouts.groupBy("host").agg(
            reference_tree, F.sum("n_pages").alias("host_pages")
        ),
        like=layouts,
    )
    nodes = materialize(
        layouts.join(hosts, "host")
        .select("host", "layout", "host_pages", "tree", "model")
        .mapInArrow(
            _align_batches,
            f"host long, layout long, host_pages long, places {_ALIGNMENTS_DDL}",
        )
        .select("*", posexplode("places").alias("node", "place"))
        .select(
            "host",
            "layout",
            "node",
            xxhash64("host", "place.path").alias("slot"),
            "place.factor",
            "host_pages",
        ),
        like=layouts,
    )
    slots = materialize(_compute_slot_statistics(parsed_df, nodes), like=nodes)
    max_richness = materialize(
        slots.groupBy("host").agg(F.max("richness").alias("most")), like=hosts
    )
    prominence = when(
        (col("n_pages") > 1) & (col("most") > 0), col("richness") / col("most")
    )
    slots = slots.join(max_richness, "host").withColumn(
        "prominence", prominence.otherwise(0.0)
    )

    node_stats = collect_list(
        struct("node", "constant_texts", struct(*SlotStats._fields).alias("slot"))
    )
    return materialize(
        nodes.join(slots, "slot")
        .groupBy("layout")
        .agg(node_stats.alias("nodes"))
        .join(layouts.select("layout", "tree"), "layout")
        .mapInArrow(_induce_wrapper_batches, "layout long, rules array<array<long>>"),
        like=nodes,
    )


def apply_wrappers(parsed_df: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the ``text`` selected by each page's wrapper."""

    def is_content(block: Column) -> Column:
        return ~array_contains(col("rules")[block["node"]], xxhash64(block["text"]))

    text = array_join(F.filter("blocks", is_content)["text"], "\n\n")
    return parsed_df.join(broadcast_if_small(wrappers), "layout", "left").select(
        "page_id", "url", text.alias("text")
    )


def _compute_slot_statistics(parsed_df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the metrics needed for ``SlotStats`` and the ``constant_texts`` hashes for each slot."""
    blocks = (
        parsed_df.select("layout", "content", inline("blocks"))
        .withColumns({"text": xxhash64("text"), "chars": length("text")})
        .join(broadcast_if_small(nodes), ["layout", "node"])
    )
    n_pages = count_distinct("content").alias("n_pages")
    slot_page_counts = blocks.groupBy("slot").agg(n_pages)
    text_counts = blocks.groupBy(
        "host", "slot", "factor", "host_pages", "text", "chars", "link_chars"
    ).agg(n_pages)

    chars = col("chars")
    frequency = col("n_pages")
    is_constant = frequency >= greatest(
        lit(MIN_CONSTANT_PAGES), MIN_CONSTANT_SHARE * col("host_pages")
    )
    # An article may be served a few times with different ads. On larger hosts, more such repeats can be distinguished
    # from boilerplate.
    is_varying = frequency <= greatest(lit(1), floor(log2("host_pages")) - 1)
    slot_totals = text_counts.groupBy("host", "slot", "factor", "host_pages").agg(
        F.sum(chars * frequency).alias("chars"),
        F.sum(when(is_varying, chars).otherwise(0)).alias("varying_chars"),
        F.sum(col("link_chars") * frequency).alias("link_chars"),
        collect_list(when(is_constant, col("text"))).alias("constant_texts"),
    )
    return slot_totals.join(slot_page_counts, "slot").select(
        "host",
        "slot",
        "n_pages",
        (col("varying_chars") * col("factor")).alias("richness"),
        (col("n_pages") / col("host_pages")).alias("page_share"),
        (chars / col("n_pages")).alias("chars_per_page"),
        (col("varying_chars") / chars).alias("varying_share"),
        (col("link_chars") / chars).alias("link_share"),
        "constant_texts",
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "html"):
        trees, blocks = zip(*map(parse_page, batch["html"].to_pylist()), strict=True)
        with_tree = batch.drop_columns("html").append_column(
            "tree", pa.array(map(vars, trees), _TREE_TYPE)
        )
        yield with_tree.append_column("blocks", pa.array(blocks, _BLOCKS_TYPE))


def _align_node_paths(tree: Tree, reference_tree: Tree) -> list[tuple[int, float]]:
    """Return a path hash and a label weight for each node.

    A node is identified by its match in the reference tree or, if unmatched, by its path from the nearest matched
    ancestor.
    """
    matches = align(tree, reference_tree)
    path_hashes = []
    for node, (label, parent) in enumerate(zip(tree.labels, tree.parents, strict=True)):
        path = (
            f"{matches[node]}" if node in matches else f"{path_hashes[parent]}/{label}"
        )
        path_hashes.append(xxhash.xxh3_64_intdigest(path.encode()) >> 1)
    return list(zip(path_hashes, compute_label_weights(tree), strict=True))


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["tree"], batch["model"], strict=True)
        alignments = [
            _align_node_paths(Tree(**tree.as_py()), Tree(**reference.as_py()))
            for tree, reference in pairs
        ]
        yield batch.drop_columns(["tree", "model"]).append_column(
            "places", pa.array(alignments, _ALIGNMENTS_TYPE)
        )


def _induce_wrapper_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rules = []
        for tree_struct, node_stats in zip(batch["tree"], batch["nodes"], strict=True):
            tree, nodes = Tree(**tree_struct.as_py()), {
                entry["node"]: entry for entry in node_stats.as_py()
            }
            article = find_article(
                tree,
                {node: SlotStats(**entry["slot"]) for node, entry in nodes.items()},
            )
            excluded_hashes = {
                node: nodes[node]["constant_texts"]
                for node in article.may_hold_template
            }
            rules.append(
                [
                    excluded_hashes.get(i, []) if i in article.nodes else None
                    for i in range(len(tree.labels))
                ]
            )
        yield pa.record_batch(
            {
                "layout": batch["layout"],
                "rules": pa.array(rules, pa.list_(pa.list_(pa.int64()))),
            }
        )
