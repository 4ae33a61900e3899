"""Arrow helpers for processing texts within a task: splitting batches into blocks and blocks into words."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are tens of times larger than the input text, so tasks process this many bytes at a time.
BLOCK_BYTES = 1 << 22
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class DictionaryEncodedWords(NamedTuple):
    """Dictionary-encoded words of a block. Text ``i`` consists of ``distinct[index[bounds[i] : bounds[i + 1]]]``."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` within each text."""
        totals = np.zeros(len(self.bounds) - 1)
        non_empty = self.counts() > 0
        totals[non_empty] = np.add.reduceat(
            values, self.bounds[:-1][non_empty], dtype=np.float64
        )
        return totals


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches that the session sends to Python to about one block, which saves executor memory."""
    spark.conf.set(ARROW_BATCH_BYTES_CONF, BLOCK_BYTES * 15 // 16)


@contextmanager
def single_blocks(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`limit_arrow_batch_size` to jobs run within the context, then restore the previous setting."""
    previous_limit = spark.conf.get(ARROW_BATCH_BYTES_CONF)
    limit_arrow_batch_size(spark)
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, previous_limit)


def null_to_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    encoded = tokens.filter(is_word).dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_offsets[token_lists.offsets.to_numpy()],
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the start offset of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]],
        bounds[:-1] - bounds[0],
    )


def fibonacci_hash(keys: np.ndarray, num_bits: int) -> np.ndarray:
    """Hash 64-bit keys to the top ``num_bits`` bits of their product with 2 ** 64 divided by the golden ratio."""
    return (
        keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - num_bits)
    ).view(np.int64)


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``BLOCK_BYTES`` in their ``text`` column. Individual texts are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        _, starts, sizes = np.unique(
            cumulative_bytes // BLOCK_BYTES, return_index=True, return_counts=True
        )
        for start, size in zip(starts, sizes):
            yield batch.slice(start, size)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` blockwise as an Arrow UDF, giving one value per non-null text. Only the text leaves the JVM."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(block["text"])
                for block in blocks([pa.record_batch({"text": texts})])
            ]
        )

    return arrow_udf(apply_to_blocks, return_type)(text)
