"""Language identification with a byte-level recurrent network.

The full text is split into windows and processed in both directions. The network predicts language probabilities for
every byte, which are mean-pooled over the document. In a bilingual text, each language therefore scores roughly its
fraction of the text.

The network can only predict languages it was trained on. Unknown languages are detected by a text's *novelty*: the
fraction of its letter-byte trigrams that do not appear in the training sample.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, expr, length, lit

from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.llm import gru
from claimlens.llm.rows import uniform
from claimlens.llm.texts import apply_text_udf, null_to_empty

UNDETERMINED = "und"
WINDOW_BYTES = 64
WINDOWS_PER_LANGUAGE = 4096
TRAINING_WINDOWS = 1 << 18
UNITS, TRAINING_STEPS = 12, 300

# Set below 0.5 so that a text mixing two known languages passes the filter.
MIN_SCORE = 0.4

# A text's language is treated as unknown if more than this fraction of the trigrams expected to be known are unseen.
MAX_NOVELTY = 0.5

# Windows per inference batch, reduced when there are many languages, so that hidden states fit in the CPU cache.
_LANES, _LANES_TIMES_LANGUAGES = 512, 1 << 14

_IS_LETTER = np.array(
    [chr(byte).islower() or 0x80 <= byte for byte in range(gru.PAD)] + [False]
)


@dataclass(frozen=True)
class LanguageModel:
    """The known languages and the network that classifies them, which is ``None`` if there are no languages.

    ``familiar`` holds the training sample's letter trigrams, and ``usual_novelty`` is each language's expected novelty.
    """

    languages: tuple[str, ...]
    network: gru.Network | None
    familiar: np.ndarray | None = None
    usual_novelty: tuple[float, ...] = ()

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each non-null text and its mean-pooled probability."""
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = _has_letters(texts)
        if self.languages and has_letters.any():
            windows, offsets = _to_windows(
                texts.filter(has_letters).cast(pa.large_binary()).to_pylist()
            )
            batches = _batch_windows(
                windows,
                min(_LANES, math.ceil(_LANES_TIMES_LANGUAGES / len(self.languages))),
            )
            window_sums = np.hstack(
                [
                    gru.predict_positions(self.network, batch).sum(axis=1)
                    for batch in batches
                ]
            )
            pooled = np.add.reduceat(window_sums, offsets, axis=1, dtype=np.float64)
            langs[has_letters] = np.array(self.languages, object)[pooled.argmax(axis=0)]
            scores[has_letters] = pooled.max(axis=0) / pooled.sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    def recognizes(
        self,
        texts: pa.Array,
        min_score: float = MIN_SCORE,
        max_novelty: float = MAX_NOVELTY,
    ) -> pa.Array:
        """Return whether each non-null text is in a known language. With no known languages, only check for letters."""
        mask = _has_letters(texts)
        if self.languages and mask.any():
            candidates = texts.filter(mask)
            predictions = self.predict(candidates)
            novelty_by_lang = dict(zip(self.languages, self.usual_novelty))
            expected = np.array(
                [
                    novelty_by_lang[lang]
                    for lang in predictions.field("lang_pred").to_pylist()
                ]
            )
            is_known = self.novelty(candidates) <= expected + max_novelty * (
                1 - expected
            )
            mask[mask] = is_known & (predictions.field("score").to_numpy() >= min_score)
        return pa.array(mask)

    def novelty(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of unseen trigrams in each non-empty text, or 0 if it has no letter trigrams."""
        is_known = np.zeros(1 << 24, bool)
        is_known[self.familiar] = True
        windows, offsets = _to_windows(texts.cast(pa.large_binary()).to_pylist())
        counts = [
            (np.count_nonzero(trigrams, axis=1), is_known[trigrams].sum(axis=1))
            for trigrams in map(_letter_trigrams, _batch_windows(windows, _LANES))
        ]
        num_trigrams, num_known = np.add.reduceat(np.hstack(counts), offsets, axis=1)
        return (num_trigrams - num_known) / np.maximum(num_trigrams, 1)


def fit(
    docs: DataFrame,
    windows_per_language: int = WINDOWS_PER_LANGUAGE,
    units: int = UNITS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
    training_windows: int = TRAINING_WINDOWS,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and non-empty ``text``. Return an empty model if there are none.

    Training uses a bounded, hash-based sample from anywhere in the texts: at most ``windows_per_language`` distinct
    windows per language, and at most ``training_windows`` in total, split evenly across languages. If there are more
    labels than ``training_windows``, only the most frequent are sampled. ``doc_id`` is used only for sampling. Increase
    ``units`` and ``steps`` for more than a dozen languages.
    """
    valid_docs = docs.selectExpr("doc_id", "lang", "binary(text) AS text").filter(
        "lang IS NOT NULL AND text <> X''"
    )
    with_counts = with_columns(
        valid_docs, windows=f"int(ceil(length(text) / {WINDOW_BYTES}))"
    )
    totals = aggregate_by(with_counts, ["lang"], total="sum(windows)").orderBy(
        desc("total"), "lang"
    )
    totals = totals.limit(training_windows).toArrow()
    if not totals.num_rows:
        return LanguageModel((), None)
    quota = min(windows_per_language, training_windows // totals.num_rows)

    def sample_key(idx: Column) -> Column:
        return uniform("doc_id", length("text"), idx, lit(seed))

    # Sample just over twice the quota during the scan, to keep the shuffle small while still meeting the quota.
    rates = docs.sparkSession.createDataFrame(totals).selectExpr(
        "lang", f"{2 * quota + 32} / total AS rate"
    )
    sampled_indices = F.filter(
        expr("sequence(0, windows - 1)"), lambda idx: sample_key(idx) < col("rate")
    )
    candidates = with_counts.join(broadcast(rates), "lang").withColumn(
        "nth", explode(sampled_indices)
    )
    window = expr(f"substring(text, nth * {WINDOW_BYTES} + 1, {WINDOW_BYTES})")
    deduplicated = candidates.groupBy("lang", window.alias("bytes")).agg(
        F.min(sample_key(col("nth"))).alias("draw")
    )
    ranked = with_columns(
        deduplicated, rank="row_number() OVER (PARTITION BY lang ORDER BY draw, bytes)"
    )
    sample = sorted(ranked.filter(f"rank <= {quota}").select("lang", "bytes").collect())
    if not sample:
        return LanguageModel((), None)

    languages, labels = np.unique(
        np.array([row.lang for row in sample], object), return_inverse=True
    )
    windows, _ = _to_windows([row.bytes for row in sample])
    network = gru.train(windows, labels, units, steps, seed)
    return LanguageModel(
        tuple(languages), network, *_fit_trigram_profile(windows, labels)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its ``score`` (0 to 1), computed solely from each row's full text.

    Null texts and texts without letters get ``und`` with a score of 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Row count is preserved. Memory use is about three times the text size.
    """
    prediction = _predict_language(model)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    max_novelty: float = MAX_NOVELTY,
) -> DataFrame:
    """Keep rows whose text has letters, scores at least ``min_score`` in a known language and passes the novelty check.

    Rows are returned unchanged. A model with no languages cannot reject any, so it keeps every text with letters.
    """
    predicate = partial(model.recognizes, min_score=min_score, max_novelty=max_novelty)
    return docs.filter(apply_text_udf(predicate, "boolean", null_to_empty()))


def _predict_language(model: LanguageModel) -> Column:
    return apply_text_udf(
        model.predict, "lang_pred string, score double", null_to_empty()
    )


def _has_letters(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _fit_trigram_profile(
    windows: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, tuple[float, ...]]:
    """Return the sample's distinct trigrams and each language's expected novelty.

    Expected novelty is the Good-Turing estimate: the fraction of a language's trigrams seen only once in the sample.
    """
    trigrams = _letter_trigrams(windows)
    vocab, counts = np.unique(trigrams[trigrams > 0], return_counts=True)
    singletons = np.isin(trigrams, vocab[counts == 1]).sum(axis=1)
    return vocab, tuple(
        (np.bincount(labels, singletons) + 1)
        / (np.bincount(labels, np.count_nonzero(trigrams, axis=1)) + 1)
    )


def _letter_trigrams(windows: np.ndarray) -> np.ndarray:
    """Pack each byte trigram into an integer, using 0 unless all three bytes are letters or non-ASCII."""
    is_letter = _IS_LETTER[windows]
    byte_values = windows.astype(np.int32)
    trigrams = (
        byte_values[:, :-2] << 16 | byte_values[:, 1:-1] << 8 | byte_values[:, 2:]
    )
    return trigrams * (is_letter[:, :-2] & is_letter[:, 1:-1] & is_letter[:, 2:])


def _batch_windows(windows: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return np.split(windows, range(batch_size, len(windows), batch_size))


def _to_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return ASCII-lowercased texts as padded rows of ``WINDOW_BYTES`` bytes, along with each text's row offset."""
    counts = np.array([math.ceil(len(text) / WINDOW_BYTES) for text in texts])
    padded = b"".join(
        text.ljust(size, bytes([gru.PAD]))
        for text, size in zip(texts, (counts * WINDOW_BYTES).tolist())
    )
    return (
        np.frombuffer(padded.lower(), np.uint8).reshape(-1, WINDOW_BYTES),
        np.cumsum(counts) - counts,
    )
