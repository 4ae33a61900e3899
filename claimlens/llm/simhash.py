"""Near-duplicate detection by SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016).

A covering family of bit masks has no false negatives: for any two fingerprints within the maximum Hamming distance,
some mask excludes all their differing bits, so they share a bucket in that mask's table. An oversized bucket is split
with another covering family over the bits in which its members may still differ. Each round halves those bits, so every
bucket ends up small and no match is lost. Identical fingerprints are deduplicated, and a bucket emits at most one edge
per member rather than all its pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit
from xxhash import xxh64_intdigest

from claimlens.functions.sql import with_columns, aggregate_by, filter_without_pushdown
from claimlens.llm.survivors import DOC_KEY_EXPR, keep_first_per_group
from claimlens.llm.texts import apply_text_udf, null_to_empty
from claimlens.operators.components import find_component_roots
from claimlens.operators.skew import salted_left_join, with_group_aggregates
from claimlens.storage import materialize_table

SHINGLE_WORDS, MAX_DISTANCE, SEED = 3, 3, 42
BUCKET_ROWS = 1024

_BITS = 64
_SHINGLE_BATCH_SIZE = 2**16 - 1


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a non-null text: a strict bitwise majority vote over its word shingles' XXH64s.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_simhash(text.lower().split(), shingle_words)
            for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return apply_text_udf(fingerprint_block, "bigint", text.cast("binary"))


def group_near_copies(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicates, returning each row's ``doc_id``, hexadecimal ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is identified by its
    smallest document id. Null texts and texts with no words are linked like any other. Duplicate rows are preserved. A
    row with a null id can connect other rows but never supplies the component id. Other columns are ignored, and empty
    input yields empty output. Even a very long text is hashed whole, which takes about ten times its size in memory.
    """
    return _find_components(
        docs, col("doc_id"), shingle_words, max_distance
    ).selectExpr(
        "name AS doc_id",
        "format_string('%016x', node) AS fingerprint",
        "first_name AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    Null ids sort last and a hash of the text breaks ties, so different texts that share an id are evaluated separately.
    Rows with the same id and text count as one document and are kept or dropped together. Empty input yields empty
    output.
    """
    return keep_first_per_group(
        docs, _find_components(docs, expr(DOC_KEY_EXPR), shingle_words, max_distance)
    )


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return edges from a 64-bit ``node`` to a smaller ``parent`` that connect near-duplicate fingerprints.

    The edges form the same connected components as linking every pair within ``max_distance``. Buckets of up to
    ``bucket_rows`` rows are compared within a task and larger ones are split, which doesn't change the result.
    """
    # A mask that excludes few enough bits bounds the distinct nodes in a bucket, even if refinement duplicates them.
    is_oversized = f"members > {bucket_rows} AND bit_count(~mask) > {max(bucket_rows.bit_length() - 1, max_distance)}"
    initial_masks = lit(build_covering_masks(0, max_distance)).cast("array<bigint>")
    node_masks = materialize_table(nodes.distinct()).withColumn(
        "mask", explode(initial_masks)
    )
    edges = []
    while True:
        entries = node_masks.selectExpr(
            "node", "mask", "xxhash64(mask, node & mask) AS bucket"
        )
        bucket_sizes = materialize_table(
            aggregate_by(entries, ["bucket"], members="count(*)").filter("members > 1")
        )
        collisions = materialize_table(
            filter_without_pushdown(
                salted_left_join(entries, bucket_sizes, "bucket", "node"), "members > 1"
            )
        )

        small_buckets = aggregate_by(
            collisions.filter(f"NOT ({is_oversized})"),
            ["bucket"],
            nodes="sort_array(collect_set(node))",
        )
        edges.append(
            small_buckets.select("nodes").mapInArrow(
                partial(_link_near_duplicates, max_distance),
                "node bigint, parent bigint",
            )
        )
        masks = [
            row.mask
            for row in collisions.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not masks:
            return reduce(lambda acc, df: acc.union(df), edges)

        # The possible masks depend only on the settings, not the data. With the defaults there are at most 15 ** 3.
        refined = [
            {"coarse": coarse, "mask": mask}
            for coarse in masks
            for mask in build_covering_masks(coarse, max_distance)
        ]
        pending = (
            collisions.filter(is_oversized)
            .selectExpr("node", "mask AS coarse")
            .distinct()
        )
        node_masks = pending.join(
            broadcast(
                nodes.sparkSession.createDataFrame(pa.Table.from_pylist(refined))
            ),
            "coarse",
        )


def build_covering_masks(mask: int, max_distance: int) -> list[int]:
    """Build masks that extend ``mask``, such that any ``max_distance`` of its unset bits stay unset in at least one.

    Each unset bit is assigned a non-zero vector of ``max_distance + 1`` bits. The mask for a vector sets the bits whose
    assigned vector has an odd dot product with it. For any ``max_distance`` vectors, some vector is orthogonal to all
    of them over GF(2), so its mask leaves their bits unset.
    """
    # Assign unit vectors first, so that every mask sets a new bit as long as enough bits are unset.
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    unset_bits = [bit for bit in range(_BITS) if not mask >> bit & 1]
    bit_vectors = [(bit, vectors[i % len(vectors)]) for i, bit in enumerate(unset_bits)]
    extensions = {
        sum(
            1 << bit
            for bit, bit_vector in bit_vectors
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    }
    return sorted(((mask | bits) + 2**63) % 2**64 - 2**63 for bits in extensions)


def _find_components(
    docs: DataFrame, doc_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``name``), fingerprint (``node``) and its component's smallest key (``first_name``)."""
    fingerprints = materialize_table(
        docs.select(
            doc_key.alias("name"),
            fingerprint(null_to_empty(), shingle_words).alias("node"),
        )
    )
    roots = find_component_roots(
        find_near_duplicate_edges(fingerprints.select("node"), max_distance)
    )
    components = with_columns(
        salted_left_join(fingerprints, roots, "node", "name"),
        root="coalesce(parent, node)",
    )
    return with_group_aggregates(components, ["root"], "name", first_name="min(name)")


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _link_near_duplicates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = batch["nodes"].flatten().to_numpy()
        sizes = batch["nodes"].value_lengths().to_numpy()
        roots = _find_bucket_components(
            nodes.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), max_distance
        )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )


def _find_bucket_components(
    nodes: np.ndarray, bucket_ends: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each node's connected component within its bucket, vectorized over all buckets."""
    parents = np.arange(len(nodes))
    left, offset = np.arange(len(nodes)), 1
    while len(left := left[left + offset < bucket_ends[left]]):
        matches = left[
            np.bitwise_count(nodes[left] ^ nodes[left + offset]) <= max_distance
        ]
        while len(matches := matches[parents[matches] != parents[matches + offset]]):
            roots = parents[matches], parents[matches + offset]
            parents[np.maximum(*roots)] = np.minimum(*roots)
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
        offset += 1
    return parents
