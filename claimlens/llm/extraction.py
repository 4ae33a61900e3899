"""Main-text extraction from web pages using site style trees.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). Each host's pages are
merged node by node, and entropy measures how much a node's layout and text vary across them. Nodes that barely vary
are template; the rest are content. The merge aggregates hashes, so it scales to any number of pages per host and
shuffles no text. :mod:`page_pruning` then applies the tree to each page.

Null HTML is treated as an empty page. Pages are deduplicated by outline and text, so copies of an article are not
mistaken for template. A page whose URL has no host is processed on its own, as if it were a single-page site.
"""

import math
from collections import ChainMap
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, lower, make_valid_utf8, regexp_extract
from xxhash import xxh3_64_intdigest

from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.llm import page_markup, page_pruning
from claimlens.llm.page_outline import Block, Outline
from claimlens.llm.page_pruning import SiteTree, Standing
from claimlens.llm.texts import null_to_empty
from claimlens.operators.skew import salted_left_join, with_group_aggregates
from claimlens.storage import materialize_table

# Nodes found on at least this fraction of a host's pages (at most 100 average pages' worth) are joined to all its
# pages. Rarer nodes are joined only to the pages that contain them. Any value up to 0.5 gives the same result.
COMMON_SHARE = 0.01

# Broadcast the trees up to this total node count (about 40 MB). Above it, fall back to a shuffle join.
BROADCAST_NODES = 500_000

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]{1,253})"
_OBSERVATION_COLUMNS = ("node", "holder", "feature", "prose")
_PAGE_BATCH_SIZE = 256


def build_site_trees(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Return the key and :class:`Standing` of every node that appears on at least two pages of a ``host``.

    A host's common nodes are collected into the ``tree`` of a single row with a null ``rare_node``. Each rare node gets
    its own row. The result can be persisted and reused.

    A layout or line of text that occurs on ``k`` of the ``m`` pages containing a node has entropy
    ``log(k) / log(m)``. Importance is 1 minus the mean entropy, with lines weighted by length.
    """

    def parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            observations = [
                _extract_observations(Outline(html), trust_markup)
                for html in batch["html"].to_pylist()
            ]
            offsets = np.cumsum([0, *map(len, observations)], dtype=np.int32)
            arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in np.concatenate(observations).T
            ]
            signatures = [
                xxh3_64_intdigest(page.tobytes()) >> 1 for page in observations
            ]
            yield pa.record_batch(
                [batch["host"], signatures, *arrays],
                ["host", "signature", *_OBSERVATION_COLUMNS],
            )

    schema = f"host string, signature bigint, {', '.join(f'{name} array<bigint>' for name in _OBSERVATION_COLUMNS)}"
    host_pages = pages.select(_host().alias("host"), _html().alias("html")).filter(
        "host <> ''"
    )
    unique_pages = host_pages.mapInArrow(parse_pages, schema).dropDuplicates(
        ["host", "signature"]
    )
    exploded = unique_pages.selectExpr(
        "host", f"inline(arrays_zip({', '.join(_OBSERVATION_COLUMNS)}))"
    )
    features = aggregate_by(
        exploded,
        ["host", "node", "feature", "prose"],
        k="count(*)",
        holder="max(holder)",
    )
    nodes = aggregate_by(
        features,
        ["host", "node"],
        pages="sum(k) FILTER (WHERE prose = 0)",
        styles="count_if(prose = 0)",
        layout_logs="sum(k * ln(k)) FILTER (WHERE prose = 0)",
        characters="sum(k * prose)",
        text_logs="sum(k * prose * ln(k))",
        holder="max(holder)",
    )
    recurring = with_group_aggregates(
        materialize_table(nodes.filter("pages > 1")),
        ["host"],
        "node",
        site="max(pages)",
    )
    node_stats = with_columns(
        recurring,
        share="pages / site",
        presentation="round(1 - layout_logs / (pages * ln(pages)), 9)",
        content="round(coalesce(1 - try_divide(text_logs, characters * ln(pages)), 1), 9)",
    )
    container_totals = aggregate_by(
        node_stats.selectExpr("host", "holder AS node", "characters", "content"),
        ["host", "node"],
        all_text="sum(characters)",
        varying_text=f"sum(characters * greatest(content, {page_pruning.MIN_IMPORTANCE}))",
    )
    scored_nodes = with_columns(
        node_stats.join(container_totals, ["host", "node"], "left"),
        held="coalesce(all_text / pages, 0)",
        informative="round(coalesce(varying_text / pages, 0), 9)",
        rare_node=f"IF(share < {COMMON_SHARE}, node, NULL)",
    )
    tree_expr = f"sort_array(collect_list(struct(node, {', '.join(Standing._fields)})))"
    return materialize_table(
        aggregate_by(scored_nodes, ["host", "rare_node"], tree=tree_expr)
    )


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame,
    trust_markup: bool = True,
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Return the ``page_id``, ``url`` and main ``text`` of each row. The text is empty if the page has none.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    With ``trust_markup``, elements, roles and class names are also used as signals, because entropy cannot distinguish
    an article from adverts or comments that vary just as much. Other columns are ignored; empty input returns no rows.
    """

    def prune_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            common, texts = {}, []
            hosts = batch["host"].to_pylist()
            html_docs = batch["html"].to_pylist()
            for host, html, tree, rare in zip(
                hosts, html_docs, batch["tree"], batch["rare"]
            ):
                if host not in common:
                    common[host] = _parse_node_stats(tree)
                site = SiteTree(
                    ChainMap(common[host], _parse_node_stats(rare))
                    if rare.is_valid
                    else common[host]
                )
                texts.append(page_pruning.main_text(Outline(html), site, trust_markup))
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    host_pages = pages.select(
        "page_id", "url", _host().alias("host"), _html().alias("html")
    )
    host_pages = _with_rare_nodes(
        host_pages, trees.filter("rare_node IS NOT NULL"), broadcast_nodes
    )
    joined = _join_node_lists(
        host_pages, trees.filter("rare_node IS NULL"), "host", "tree", broadcast_nodes
    )
    return joined.mapInArrow(
        prune_pages, pages.select("page_id", "url", lit("").alias("text")).schema
    )


def _with_rare_nodes(
    pages: DataFrame, rare_nodes: DataFrame, broadcast_nodes: int
) -> DataFrame:
    """Add a ``rare`` column with the statistics of each page's rare nodes, or null. Requires an extra HTML parse."""

    def extract_node_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            keys = [
                [node.key for node in Outline(html).nodes]
                for html in batch["html"].to_pylist()
            ]
            yield batch.select(["host", "digest"]).append_column(
                "nodes", pa.array(keys, pa.list_(pa.int64()))
            )

    hosts = rare_nodes.select("host").distinct()
    if not (host_count := hosts.count()):
        return pages.withColumn(
            "rare", lit(None).cast(rare_nodes.schema["tree"].dataType)
        )
    candidates = hashed = with_columns(
        pages, digest="sha2(concat(host, ' ', html), 256)"
    )
    if host_count <= broadcast_nodes:
        candidates = hashed.join(broadcast(hosts), "host", "semi")
    schema = "host string, digest string, nodes array<bigint>"
    keys = (
        candidates.select("host", "digest", "html")
        .mapInArrow(extract_node_keys, schema)
        .dropDuplicates(["digest"])
    )
    page_nodes = materialize_table(keys).selectExpr(
        "host", "digest", "explode(nodes) AS node"
    )
    joined = salted_left_join(
        page_nodes.selectExpr("digest", "concat(host, ' ', node) AS place"),
        rare_nodes.selectExpr(
            "concat(host, ' ', rare_node) AS place", "tree[0] AS standing"
        ),
        "place",
        "digest",
    )
    rare_by_page = aggregate_by(
        joined, ["digest"], rare="collect_list(standing)"
    ).filter("size(rare) > 0")
    return _join_node_lists(
        hashed, materialize_table(rare_by_page), "digest", "rare", broadcast_nodes
    ).drop("digest")


def _join_node_lists(
    pages: DataFrame, lookup: DataFrame, key: str, nodes_col: str, broadcast_nodes: int
) -> DataFrame:
    """Left-join ``nodes_col`` to the pages on ``key``, using a broadcast join for small lookups and salting otherwise."""
    lookup = lookup.select(key, nodes_col)
    if (
        lookup.selectExpr(f"coalesce(sum(size({nodes_col})), 0)").first()[0]
        <= broadcast_nodes
    ):
        return pages.join(broadcast(lookup), key, "left")
    return salted_left_join(pages, lookup, key, "page_id, url")


def _host() -> Column:
    return regexp_extract(lower(null_to_empty("url")), _HOST_PATTERN, 1)


def _html() -> Column:
    return make_valid_utf8(null_to_empty("html"))


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _PAGE_BATCH_SIZE)
            for start in range(0, batch.num_rows, _PAGE_BATCH_SIZE)
        )


def _extract_observations(outline: Outline, trust_markup: bool) -> np.ndarray:
    """Return a page's observations as rows of ``_OBSERVATION_COLUMNS``.

    There is one row per distinct line of prose, plus a layout row (``prose = 0``) for the root and for each node with
    prose in its subtree.
    """
    containers = page_pruning.find_text_containers(outline)
    weights = page_pruning.compute_char_weights(
        page_markup.compute_priors(outline, trust_markup)
    )
    lines = {
        Block(node, text, math.ceil(prose * weights[node]))
        for node, text, prose in outline.blocks
        if prose
    }
    layout_nodes = {outline.nodes[0], *(block.node for block in lines)}
    for node in reversed(outline.nodes[1:]):
        if node in layout_nodes:
            layout_nodes.add(node.parent)
    features = [*lines, *((node, " ".join(node.layout), 0) for node in layout_nodes)]
    rows = [
        (n.key, containers[n].key, xxh3_64_intdigest(text.encode()) >> 1, prose)
        for n, text, prose in features
    ]
    return np.array(sorted(rows), np.int64)


def _parse_node_stats(tree: pa.ListScalar) -> dict[int, Standing]:
    columns = (
        [column.to_numpy().tolist() for column in tree.values.flatten()]
        if tree.is_valid
        else []
    )
    return {node: Standing(*stats) for node, *stats in zip(*columns)}
