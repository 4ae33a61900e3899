"""Tokenization of texts into token ids, packed as little-endian unsigned 32-bit integers."""

import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from claimlens.llm.texts import split_words

ID_BYTES = 4

# Infrequent words are evicted once the cached words and ids exceed this size. Appending briefly doubles the memory.
_MEMORY_BYTES = 16 << 20
_OFFSET_BYTES_PER_WORD = 12
_WORDS_PER_CALL = 4096

# Covers every ASCII whitespace character, adjacent to letters, digits, punctuation and a combining accent.
_PROBE_TEXT = (
    " One two,\tthree's  4 5\r\n\x0b(six) .\x0će of the \n\nSeven. EIGHT, Ärger. "
)

# Once normalized, the dotted I and some letters from Devanagari onward end in a combining mark, which is tokenized
# together with a following period.
_SAFE_LAST_CHAR_PATTERN = r"[^\x{130}\x{900}-\x{10FFFF}]$"


class Encoder:
    """Encodes blocks of text using a serialized ``tokenizers`` definition.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Frequent words are then
    encoded once and cached, which is several times faster. If it also ignores case and splits a trailing period or
    comma from a word, those variants share one cache entry. Both properties are detected with a probe text; any other
    tokenizer encodes the full texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0)
        probe = pa.array([_PROBE_TEXT])
        self.drops_white_space = _encode_by_word(probe, self._recall).equals(
            self._whole(probe)
        )
        self._shares_stems = _encode_by_word(probe, self._recall_stems).equals(
            self._whole(probe)
        )

    def __del__(self) -> None:
        """Release memory to the OS, since the worker is reused for other jobs."""
        vars(self).clear()
        self.release_working_memory()

    def release_working_memory(self) -> None:
        """Release unused Arrow pool memory that an idle worker would otherwise retain. The word cache is kept."""
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text as one binary value of token ids, without adding special tokens."""
        if not self.drops_white_space:
            return self._whole(texts)
        return _encode_by_word(
            texts, self._recall_stems if self._shares_stems else self._recall
        )

    def _forget_rare(self) -> None:
        """Evict the words seen in the fewest blocks until the cache is half full. Counts decay to admit new words."""
        sizes = (
            pc.add(
                pc.binary_length(self._words), pc.binary_length(self._ids)
            ).to_numpy()
            + _OFFSET_BYTES_PER_WORD
        )
        ranking = np.argsort(-self._uses, kind="stable")
        retained = ranking[np.cumsum(sizes[ranking]) <= _MEMORY_BYTES // 2]
        self._words, self._ids, self._uses = (
            self._words.take(retained),
            self._ids.take(retained),
            self._uses[retained] / 2,
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        packed_ids = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts.slice(start, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            packed_ids += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return pa.array(packed_ids, pa.large_binary())

    def _recall_stems(self, distinct_words: pa.Array) -> pa.Array:
        normalized = pc.replace_substring(
            pc.replace_substring(pc.ascii_lower(distinct_words), ".", " ."), ",", " ,"
        )
        stems = pc.ascii_rtrim(distinct_words, ".,")
        suffix_lengths = pc.subtract(
            pc.binary_length(distinct_words), pc.binary_length(stems)
        )
        can_normalize = pc.and_(
            pc.utf8_is_alpha(stems), pc.less_equal(suffix_lengths, 1)
        )
        can_normalize = pc.and_(
            can_normalize, pc.match_substring_regex(stems, _SAFE_LAST_CHAR_PATTERN)
        )
        return _encode_by_word(
            pc.if_else(can_normalize, normalized, distinct_words), self._recall
        )

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget_rare()
        # Look up the cached words in the block, so that the hash table is built on the smaller side.
        block_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[block_indices[block_indices >= 0]] = np.flatnonzero(
            block_indices >= 0
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._whole(uncached_words)])
        self._uses = np.concatenate(
            [self._uses + (block_indices >= 0), np.ones(len(uncached_words))]
        )
        return self._ids.take(cache_indices)


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    words = split_words(texts)
    ids = encode_words(words.distinct.cast(pa.string())).take(words.index)
    return pc.binary_join(
        pa.LargeListArray.from_arrays(words.bounds, ids), pa.scalar(b"", ids.type)
    )
