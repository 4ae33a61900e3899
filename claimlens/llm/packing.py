"""Pack tokenized documents into training sequences with little padding.

Call :func:`tokenize_and_split`, then :func:`pack` or :func:`pack_with_padding_limit`, then :func:`build_sequences`.
Documents longer than the context window are split, and :func:`pack_with_padding_limit` also splits those that would
cause excessive padding. Only the length histogram is collected to the driver; :mod:`packing_plan` turns it into packing
patterns, and each piece is assigned a position by rank. Ranking shuffles only the pieces' keys. Token ids are
materialized once and stay in their partitions.
"""

import os
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)

from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.llm import packing_plan
from claimlens.llm.rows import nest_columns, pinned, unnest_columns, zip_dataframes
from claimlens.llm.texts import blocks, null_to_empty
from claimlens.llm.tokens import ID_BYTES, Encoder
from claimlens.operators.ordering import with_dense_key
from claimlens.storage import materialize_table

WINDOW = 4096
END_ID = 2
TOKENIZER = "word_bpe_49k.json"

_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64()),
        "ids": pa.binary(),
    }
)
_SORT_COLUMNS = ("length", "draw", "serial")
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "first_sequence",
    "repeats",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = WINDOW,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the tokens into full windows and a remainder.

    Each piece has its ``doc_id``, its token offset in the document (``start``), the document's token count
    (``doc_tokens``), its ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text
    yields one piece containing only ``end_id``. Duplicate rows and rows with a null id are processed too. Other columns
    are ignored. The tokenizer is a ``tokenizers`` file on the driver, by default ``TOKENIZER`` in ``$TOKENIZER_DIR``.
    Even very long texts are tokenized whole, using tens of times their size in memory.
    """
    path = (
        Path(tokenizer_path)
        if tokenizer_path
        else Path(os.environ["TOKENIZER_DIR"], TOKENIZER)
    )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )
    end_bytes = struct.pack("<I", end_id)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        for block in blocks(batches):
            pieces = []
            for doc_id, encoded in zip(
                block["doc_id"].to_pylist(),
                tokenizer_bc.value["encoder"].encode(block["text"]),
            ):
                ids = encoded.as_py() + end_bytes
                num_tokens = len(ids) // ID_BYTES
                for start in range(0, num_tokens, window):
                    piece_ids = ids[start * ID_BYTES : (start + window) * ID_BYTES]
                    pieces.append(
                        (
                            doc_id,
                            start,
                            len(piece_ids) // ID_BYTES,
                            num_tokens,
                            piece_ids,
                        )
                    )
            yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)
        tokenizer_bc.value["encoder"].release_working_memory()

    texts = docs.select("doc_id", make_valid_utf8(null_to_empty()).alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack(
    pieces: DataFrame, window: int = WINDOW, max_depth: int = packing_plan.DEPTH
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset`` in that sequence, both zero-based and without gaps.

    Pieces need a ``doc_id``, a ``start`` and a ``length`` from 1 to ``window``; other columns are preserved. Pieces of
    equal length are placed in hash order. ``max_depth`` limits the pieces per combination in the least-squares step;
    the greedy step that packs the remainder has no such limit. Empty input gives empty output.
    """
    materialized, histogram = _materialize_with_histogram(pieces, window)
    return _assign_placements(
        materialized, histogram, packing_plan.plan(histogram, window, max_depth)
    )


def pack_with_padding_limit(
    pieces: DataFrame,
    window: int = WINDOW,
    max_depth: int = packing_plan.DEPTH,
    max_padding: float = packing_plan.MAX_PADDING,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Like :func:`pack`, but limit the padding fraction to ``max_padding`` for any lengths, excluding one sequence.

    Pieces also need their ``ids``. They are split further only if the limit can't be met otherwise, which reads
    ``pieces`` a second time. ``columns`` are the SQL expressions to include in the output, evaluated after all splits.
    """
    materialized, histogram = _materialize_with_histogram(
        pieces.selectExpr(*columns), window
    )
    splits, patterns = packing_plan.plan_with_splits(
        histogram, window, max_depth, max_padding
    )
    if splits:
        materialized, histogram = _materialize_with_histogram(
            _split_pieces(pieces, splits).selectExpr(*columns), window
        )
    return _assign_placements(materialized, histogram, patterns)


def build_sequences(
    packed: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return, per ``sequence_id``, the ``ids`` padded to the window and the piece ``lengths`` for attention masks."""
    sequences = aggregate_by(
        packed,
        ["sequence_id"],
        ids="listagg(ids) WITHIN GROUP (ORDER BY offset)",
        lengths="sort_array(collect_list(struct(offset, length))).length",
    )
    return with_columns(
        sequences,
        ids=f"rpad(ids, {window * ID_BYTES}, X'{struct.pack('<I', pad_id).hex()}')",
    )


def _materialize_with_histogram(
    pieces: DataFrame, window: int
) -> tuple[DataFrame, dict[int, int]]:
    """Materialize the pieces with their sort keys, and return them with a histogram of their lengths."""
    sort_keys = (
        col("length"),
        xxhash64("doc_id", "start"),
        monotonically_increasing_id(),
    )
    materialized = materialize_table(
        nest_columns(pieces, **dict(zip(_SORT_COLUMNS, sort_keys)))
    )
    validated_length = f"IF(length BETWEEN 1 AND {window}, length, raise_error('A piece is empty or exceeds the window'))"
    return materialized, dict(
        materialized.groupBy(expr(validated_length)).count().collect()
    )


def _split_pieces(pieces: DataFrame, splits: Mapping[int, Sequence[int]]) -> DataFrame:
    """Split each piece whose length is in ``splits``. The window size bounds the broadcast lookup table."""
    split_rows = [
        {"whole": length, "skipped": offset, "part": part_length}
        for length, part_lengths in splits.items()
        for offset, part_length in zip(
            accumulate(part_lengths, initial=0), part_lengths
        )
    ]
    split_lookup = broadcast(
        pieces.sparkSession.createDataFrame(pa.Table.from_pylist(split_rows))
    )
    parts = with_columns(
        nest_columns(pieces, whole=col("length")).join(split_lookup, "whole", "left"),
        start="row.start + coalesce(skipped, 0)",
        length="coalesce(part, whole)",
        ids=f"coalesce(substring(row.ids, int(skipped) * {ID_BYTES} + 1, int(part) * {ID_BYTES}), row.ids)",
    )
    return unnest_columns(parts, "start", "length", "ids")


def _assign_placements(
    materialized: DataFrame,
    histogram: Mapping[int, int],
    patterns: Iterable[packing_plan.Pattern],
) -> DataFrame:
    """Rank only the keys, then zip the placements onto the original partitions. A join would shuffle the token ids."""
    if not histogram:
        return unnest_columns(
            with_columns(
                materialized, sequence_id="bigint(NULL)", offset="bigint(NULL)"
            ),
            "sequence_id",
            "offset",
        )
    pieces = pinned(materialized)
    keys = with_columns(
        pieces.select(*_SORT_COLUMNS),
        home="spark_partition_id()",
        line="monotonically_increasing_id()",
    )
    ranked = with_dense_key(materialize_table(keys), "rank", _SORT_COLUMNS)
    # Each pattern nearly exhausts a length or a solved combination, so the window size bounds this table.
    rank_ranges = materialized.sparkSession.createDataFrame(
        _build_placement_table(histogram, patterns)
    )
    matched = with_columns(
        ranked.join(broadcast(rank_ranges), "length"), nth="rank - first_rank"
    ).filter("nth >= 0 AND nth < pieces")
    placements = with_columns(
        matched,
        sequence_id="first_sequence + nth % repeats",
        offset="first_offset + nth div repeats * length",
    )
    aligned = placements.repartitionById(
        pieces.rdd.getNumPartitions(), "home"
    ).sortWithinPartitions("line")
    return unnest_columns(
        zip_dataframes(pieces.select("row"), aligned.select("sequence_id", "offset")),
        "sequence_id",
        "offset",
    )


def _build_placement_table(
    histogram: Mapping[int, int], patterns: Iterable[packing_plan.Pattern]
) -> pa.Table:
    """Build one row per pattern and length, mapping a range of piece ranks to their sequences and offsets."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=1))
    )
    placements, sequence_id = [], 0
    for pieces, repeats in patterns:
        offset = 0
        for length, count in pieces.items():
            placements.append(
                dict(
                    zip(
                        _PLACEMENT_COLUMNS,
                        (
                            length,
                            next_rank[length],
                            count * repeats,
                            sequence_id,
                            repeats,
                            offset,
                        ),
                    )
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.Table.from_pylist(
        placements, pa.schema(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))
    )
