"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Each text gets two small collections of *half keys*, and every (left, right) pair forms the key of one LSH table, so 225
tables of 8 minhashes need 120 minhashes instead of 1,800. Texts can only share a table key if they share both halves,
so half keys are counted first and most texts never generate a table key.

Every edge is verified on the full shingle sets, but only edges that could merge two components are considered:

1. Identical sets are deduplicated into one *node*. Each node is compared with the leader of most of its tables, which
   resolves a group of near-duplicates of any size with one comparison per member.
2. Buckets that still span several components are split into tiles of bounded size. Within a task, sketches with no
   false negatives narrow each node down to a few candidates.
3. The top candidates are verified. While any node has more, the step repeats with a higher limit, so none is dropped.

A very common passage would create oversized buckets of dissimilar texts. Nodes in those buckets are rebucketed by
prefix filtering: two similar sets must share one of their rarest shingles (Chaudhuri et al., 2006).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from claimlens.functions.sql import with_columns, aggregate_by, filter_without_pushdown
from claimlens.llm import shingles
from claimlens.llm.survivors import DOC_KEY_EXPR, keep_first_per_group
from claimlens.llm.texts import apply_text_udf, null_to_empty
from claimlens.operators.components import find_component_roots
from claimlens.operators.skew import (
    filter_by_keys,
    aggregate_salted,
    find_hot_keys_from_counts,
    find_hot_keys,
    join_group_aggregates,
    salted_left_join,
    with_salt,
    with_group_aggregates,
)
from claimlens.storage import materialize_table


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters. ``tile_rows`` and ``first_partners`` affect only the execution plan."""

    shingle_words: int = 5
    min_percent: int = 80
    keys_per_side: int = 20
    minhashes_per_key: int = 4
    tile_rows: int = 512
    first_partners: int = 8

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.min_percent > 100:
            raise ValueError(
                "All settings must be at least 1, and the similarity at most 100 percent"
            )

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity collide in no LSH table."""
        side_miss_prob = (1 - similarity**self.minhashes_per_key) ** self.keys_per_side
        return side_miss_prob * (2 - side_miss_prob)


DEFAULT_CONFIG = MinHashConfig()


def group_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``min_percent``. Each connected
    component is identified by its smallest id. There are no false positives, and :meth:`MinHashConfig.miss_chance`
    bounds the false negative rate. Null texts and texts without words match nothing. Duplicate rows are preserved. A
    row with a null id can connect others, but never identifies a component and isn't kept. Each text is hashed whole,
    using about 20 times its size in memory. Other columns are ignored, and empty input gives empty output. The input
    is read twice.
    """
    components = _find_components(docs, settings).selectExpr(
        "IF(name.lacks_id, NULL, name.id) AS doc_id",
        "size AS n_shingles",
        "IF(first_name.lacks_id, NULL, first_name.id) AS component_id",
    )
    return with_columns(components, kept="(doc_id = component_id) IS TRUE")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`group_near_duplicates` component, with all its columns.

    Null ids sort last. Rows with the same id and text count as one document, and are kept or dropped together.
    """
    return keep_first_per_group(docs, _find_components(docs, settings))


def _find_components(docs: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return each row's key (``name``), shingle count (``size``) and its component's smallest key (``first_name``)."""
    texts = docs.select(expr(DOC_KEY_EXPR).alias("name"), null_to_empty().alias("text"))
    signature_col = apply_text_udf(
        partial(_compute_signatures, settings),
        "size bigint, digest binary, halves array<bigint>",
        col("text"),
    )
    signatures = texts.select("name", signature_col.alias("signature"))
    signatures = materialize_table(
        signatures.selectExpr(
            "name", "signature.*", "monotonically_increasing_id() AS node"
        )
    )

    nodes = aggregate_by(
        signatures.filter("size > 0"), ["digest", "halves"], node="min(node)"
    )
    half_keys = materialize_table(_find_shared_half_keys(nodes, settings))
    candidate_nodes = aggregate_by(
        half_keys, ["node"], meets="min(is_left) <> max(is_left)"
    ).filter("meets")
    candidates = materialize_table(
        signatures.join(candidate_nodes, "node", "left_semi").select(
            "node", "name", "digest"
        )
    )
    labels = _label_components(
        half_keys, _build_candidate_sets(texts, candidates, settings), settings
    )

    # Identify each component by its root's digest. Unmatched sets use their own digest.
    root_digests = candidates.selectExpr("node AS component", "digest AS root")
    node_roots = salted_left_join(
        labels.filter("node <> component"), root_digests, "component", "node"
    ).join(candidates, "node")
    rows = salted_left_join(
        signatures.select("name", "size", "digest", "node"),
        node_roots.select("digest", "root"),
        "digest",
        "node",
    )
    grouped = with_group_aggregates(
        with_columns(rows, root="coalesce(root, digest)"),
        ["root"],
        "node",
        least_name="min(name)",
    )
    return grouped.selectExpr(
        "name", "size", "IF(size = 0, name, least_name) AS first_name"
    )


def _find_shared_half_keys(nodes: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return one row per ``node`` and shared ``half`` key, with the smallest node that has the key as ``leader``."""
    half_keys = materialize_table(nodes.drop("digest")).selectExpr(
        "node", "posexplode(halves) AS (place, half)"
    )
    key_counts = aggregate_by(
        half_keys, ["half"], leader="min(node)", members="count(*)"
    )
    shared_keys = materialize_table(key_counts.filter("members > 1"))
    with_leaders = salted_left_join(
        half_keys,
        shared_keys,
        "half",
        "node",
        find_hot_keys_from_counts(shared_keys, "half", "members"),
    )
    return filter_without_pushdown(with_leaders, "leader IS NOT NULL").selectExpr(
        "node", "half", f"place < {settings.keys_per_side} AS is_left", "leader"
    )


def _build_candidate_sets(
    texts: DataFrame, candidates: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Compute ``size``, ``shingles`` and ``sketch`` for each ``node`` that may collide with another in an LSH table."""
    prefiltered = filter_by_keys(
        with_columns(texts, key="xxhash64(name)"),
        candidates.selectExpr("xxhash64(name) AS key"),
    )
    candidate_texts = prefiltered.dropDuplicates(["name"]).join(candidates, "name")
    schema = "size bigint, shingles array<bigint>, sketch binary"
    content_col = apply_text_udf(
        partial(_compute_shingles_and_sketches, settings), schema, col("text")
    )
    return materialize_table(
        candidate_texts.select("node", content_col.alias("content")).select(
            "node", "content.*"
        )
    )


def _label_components(
    half_keys: DataFrame, sets: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Label each ``node`` in ``sets`` with its ``component``, the smallest node reachable through verified edges."""
    leader_collisions = aggregate_by(
        half_keys.filter("node <> leader"),
        ["node", "leader"],
        tables="count_if(is_left) * count_if(NOT is_left)",
    )
    # Defer pairs with far fewer collisions than expected at the threshold to the sketch comparison.
    expected_collisions = (
        settings.keys_per_side
        * (settings.min_percent / 100) ** settings.minhashes_per_key
    ) ** 2
    likely_pairs = leader_collisions.filter(f"tables > {expected_collisions / 2}")
    best_pairs = aggregate_by(
        likely_pairs, ["node"], other="-max(struct(tables, -leader AS lowest)).lowest"
    )
    initial_pairs = materialize_table(
        with_columns(best_pairs, component="node", other_component="other")
    )
    labels = _merged(
        sets.selectExpr("node", "node AS component"),
        _confirmed(initial_pairs, sets, settings),
    )

    unresolved = _filter_unresolved_buckets(_lsh_bucket_entries(half_keys, labels))
    is_oversized = f"members > {settings.tile_rows}"
    if not unresolved.filter(is_oversized).isEmpty():
        sets_to_rebucket = sets.join(
            unresolved.filter(is_oversized).select("node", "component").distinct(),
            "node",
        )
        small_buckets = unresolved.filter(f"NOT {is_oversized}")
        unresolved = small_buckets.unionByName(
            _filter_unresolved_buckets(
                _prefix_filter_entries(sets_to_rebucket, settings)
            )
        )

    max_candidates = settings.first_partners
    while True:
        pairs = materialize_table(
            _find_candidate_pairs(
                _tile_buckets(unresolved, settings), sets, settings, max_candidates + 1
            )
        )
        labels = _merged(
            labels,
            _confirmed(pairs.filter(f"rank <= {max_candidates}"), sets, settings),
        )
        if pairs.filter(f"rank > {max_candidates}").isEmpty():
            return labels
        unresolved = _filter_unresolved_buckets(
            unresolved.select("bucket", "node").join(labels, "node")
        )
        max_candidates = 8 * max_candidates


def _lsh_bucket_entries(half_keys: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each node a ``bucket`` per (left, right) pair of the half keys it shares with other components."""
    labelled = with_salt(half_keys.join(labels, "node"), "node")
    cross_component_keys = aggregate_salted(
        labelled, ["half"], is_mixed="min(component) < max(component)"
    ).filter("is_mixed")
    keys_by_side = aggregate_by(
        filter_without_pushdown(
            join_group_aggregates(labelled, cross_component_keys, ["half"]), "is_mixed"
        ),
        ["node", "component"],
        lefts="collect_list(IF(is_left, half, NULL))",
        rights="collect_list(IF(is_left, NULL, half))",
    )
    bucket_keys = (
        "flatten(transform(lefts, l -> transform(rights, r -> xxhash64(l, r))))"
    )
    return materialize_table(keys_by_side).selectExpr(
        "node", "component", f"explode({bucket_keys}) AS bucket"
    )


def _prefix_filter_entries(sets: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Assign each node a ``bucket`` for each of its rarest shingles, using one more than a similar set could lack."""
    exploded = sets.selectExpr(
        "node", "component", "size", "explode(shingles) AS bucket"
    )
    with_counts = with_group_aggregates(
        exploded, ["bucket"], "node", holders="count(*)"
    )
    ranked = with_columns(
        with_counts,
        rank="row_number() OVER (PARTITION BY node ORDER BY holders, bucket)",
    )
    prefixes = ranked.filter(
        f"holders > 1 AND rank <= size * {100 - settings.min_percent} div 100 + 1"
    )
    return materialize_table(prefixes.select("node", "component", "bucket"))


def _filter_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries of multi-component buckets, adding each bucket's node (``members``) and probe (``askers``) counts.

    Nodes in a bucket's largest component don't probe that bucket, since their matches are found from the other side.
    """
    bucket_stats = aggregate_by(
        aggregate_by(entries, ["bucket", "component"], members="count(*)"),
        ["bucket"],
        members="sum(members)",
        askers="sum(members) - max(members)",
        largest="max_by(component, members)",
    )
    unresolved = materialize_table(bucket_stats.filter("askers > 0"))
    with_stats = salted_left_join(
        entries,
        unresolved,
        "bucket",
        "node",
        find_hot_keys_from_counts(unresolved, "bucket", "members"),
    )
    return materialize_table(
        with_columns(
            filter_without_pushdown(with_stats, "askers > 0"),
            asks="component <> largest",
        ).drop("largest")
    )


def _tile_buckets(unresolved: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Split each bucket's probe-by-member grid into deduplicated tiles, returning one row per ``tile`` and node."""
    grid = with_columns(
        unresolved,
        height=f"ceil(askers / {settings.tile_rows})",
        width=f"ceil(members / {settings.tile_rows})",
        own_row="IF(asks, pmod(xxhash64(node, 'row'), height), NULL)",
        own_column="pmod(xxhash64(node, 'column'), width)",
    )
    row_cells = (
        "IF(asks, sequence(own_row * width, own_row * width + width - 1), array())"
    )
    column_cells = "sequence(own_column, height * width - 1, width)"
    exploded = grid.selectExpr(
        "*", f"explode(array_union({row_cells}, {column_cells})) AS cell"
    )
    member_expr = "struct(node, component, cell div width <=> own_row AS asks, cell % width = own_column AS answers)"
    tiles = aggregate_by(
        exploded, ["bucket", "cell"], members=f"sort_array(collect_list({member_expr}))"
    )
    return aggregate_by(
        tiles, ["members"], tile="min(xxhash64(bucket, cell))"
    ).selectExpr("tile", "inline(members)")


def _find_candidate_pairs(
    tiles: DataFrame, sets: DataFrame, settings: MinHashConfig, most: int
) -> DataFrame:
    """Pair each ``node`` with up to ``most`` ``other`` nodes that pass the sketch filter, ranked closest first."""
    with_sketches = tiles.join(sets.select("node", "size", "sketch"), "node")
    member_expr = "struct(node, component, asks, answers, size, sketch)"
    tile_members = aggregate_by(
        with_sketches, ["tile"], members=f"collect_list({member_expr})"
    )
    schema = "node bigint, component bigint, other bigint, other_component bigint, differing bigint"
    pairs = tile_members.select("members").mapInArrow(
        partial(_screen_tile_pairs, settings.min_percent, most), schema
    )
    rank_expr = "dense_rank() OVER (PARTITION BY node ORDER BY differing, other)"
    return with_columns(pairs, rank=rank_expr).filter(f"rank <= {most}").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Return an edge between the components of each pair whose exact Jaccard similarity meets the threshold."""
    with_shingles = pairs.join(
        filter_by_keys(sets.select("node", "shingles"), pairs.select("node")),
        "node",
        "left",
    )
    other_sets = filter_by_keys(
        sets.selectExpr("node AS other", "shingles AS other_shingles"),
        pairs.select("other"),
    )
    joined = salted_left_join(
        with_shingles,
        other_sets,
        "other",
        "node",
        find_hot_keys(pairs, ["other"])["other"],
    )
    with_overlap = with_columns(
        joined, common="bigint(size(array_intersect(shingles, other_shingles)))"
    )
    is_match = f"100 * common >= {settings.min_percent} * (size(shingles) - common + size(other_shingles))"
    return filter_without_pushdown(with_overlap, is_match).selectExpr(
        "greatest(component, other_component) AS node",
        "least(component, other_component) AS parent",
    )


def _merged(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated labels."""
    new_roots = find_component_roots(edges).withColumnRenamed("node", "component")
    joined = salted_left_join(labels, new_roots, "component", "node")
    return materialize_table(
        joined.selectExpr("node", "coalesce(parent, component) AS component")
    )


def _compute_signatures(settings: MinHashConfig, texts: pa.Array) -> pa.Array:
    sets = shingles.build_shingle_sets(texts, settings.shingle_words)
    num_keys = 2 * settings.keys_per_side
    half_keys = shingles.compute_half_keys(sets, num_keys, settings.minhashes_per_key)
    key_lists = pa.ListArray.from_arrays(
        np.arange(len(half_keys) + 1, dtype=np.int32) * num_keys, half_keys.ravel()
    )
    return pa.StructArray.from_arrays(
        [sets.sizes(), sets.digests(), key_lists], ["size", "digest", "halves"]
    )


def _compute_shingles_and_sketches(
    settings: MinHashConfig, texts: pa.Array
) -> pa.Array:
    sets = shingles.build_shingle_sets(texts, settings.shingle_words)
    shingle_lists = pa.ListArray.from_arrays(
        sets.bounds.astype(np.int32), sets.hashes.view(np.int64)
    )
    sketches = [shingles.parity_sketch(shingle_set) for shingle_set in sets.each()]
    return pa.StructArray.from_arrays(
        [sets.sizes(), shingle_lists, sketches], ["size", "shingles", "sketch"]
    )


def _screen_tile_pairs(
    percent: int, most: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [np.zeros((5, 0), np.int64)]
        for tile in batch["members"]:
            node_labels = np.array(
                [tile.values.field("node"), tile.values.field("component")]
            )
            probe_indices, other_indices, distances = shingles.find_candidate_pairs(
                tile.values, percent, most
            )
            pairs.append(
                np.vstack(
                    [
                        node_labels[:, probe_indices],
                        node_labels[:, other_indices],
                        distances,
                    ]
                )
            )
        yield pa.record_batch(
            list(np.hstack(pairs)),
            ["node", "component", "other", "other_component", "differing"],
        )
