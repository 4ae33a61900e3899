"""Exact deduplication that shuffles only candidate duplicates.

Based on Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data Problems" (2013):

1. Each partition hashes its texts to short fingerprints and sends them to the *owner* of their fingerprint range,
   sorted and Golomb-coded, at a few bytes per document.
2. Each owner responds to every message with a bitmap of the fingerprints that it received more than once.
3. Texts with those fingerprints are *candidates*. Only these are shuffled and compared byte by byte.

Responses are zipped with the sending partitions, since a join would shuffle the whole corpus.
Texts are equal if they are identical after lower-casing A to Z. Null texts are treated as empty.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from claimlens.functions.sql import with_columns, aggregate_by
from claimlens.llm import golomb
from claimlens.llm.rows import nest_columns, pinned, unnest_columns, zip_dataframes
from claimlens.operators.skew import salted_left_join
from claimlens.storage import materialize_table

# One in 2 ** SPARE_BITS unique texts is a false positive caused by a fingerprint collision.
SPARE_BITS = 10
FINGERPRINTS_PER_OWNER = 1 << 23

_MESSAGE_SCHEMA = (
    "sender int, owner int, sender_rows bigint, entries bigint, code binary"
)
_RESPONSE_SCHEMA = "sender int, owner int, bitmap binary"
_CANDIDATES_SCHEMA = "sender int, sender_rows bigint, suspects binary"


def group_duplicates(docs: DataFrame, spare_bits: int = SPARE_BITS) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and normalised-text hash ``text_sha256``.

    Exactly one row per duplicate group is kept: the one with the largest ``doc_id``, with nulls ranked lowest. Repeated
    rows count as duplicates. Other columns are ignored, and empty input gives empty output.

    The input is scanned several times, so its partitioning must be deterministic, as it is for a materialised table.
    """
    digests = _flag_duplicate_candidates(
        docs.select("doc_id", "text"), spare_bits
    ).select("row.doc_id", "text_sha256", "suspect")
    rows = materialize_table(
        with_columns(
            digests,
            row_id="monotonically_increasing_id()",
            is_suspect="suspect IS NOT NULL",
        )
    )
    candidates = rows.filter("is_suspect")
    # Group by the exact bytes, then use the digest as the join key to avoid shuffling the texts a second time.
    groups = aggregate_by(
        candidates,
        ["text_sha256", "suspect"],
        keep_id="max(doc_id)",
        group_size="count(*)",
        kept_row="coalesce(max_by(row_id, doc_id), max(row_id))",
    )
    verified = salted_left_join(
        candidates, materialize_table(groups.drop("suspect")), "text_sha256", "row_id"
    )
    unique = with_columns(
        rows.filter("NOT is_suspect"),
        keep_id="doc_id",
        group_size="1L",
        kept_row="row_id",
    )
    return verified.unionByName(unique).selectExpr(
        "doc_id", "keep_id", "group_size", "row_id = kept_row AS kept", "text_sha256"
    )


def drop_duplicates(docs: DataFrame, spare_bits: int = SPARE_BITS) -> DataFrame:
    """Return the rows that :func:`group_duplicates` keeps, with all columns. The same input requirements apply."""
    flagged = _flag_duplicate_candidates(docs, spare_bits)
    candidates = flagged.filter("suspect IS NOT NULL")
    canonical_rows = aggregate_by(
        candidates, ["suspect"], row="max_by(row, struct(row.doc_id, row.text))"
    ).select("row")
    deduplicated = unnest_columns(
        flagged.filter("suspect IS NULL").select("row").union(canonical_rows)
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _flag_duplicate_candidates(docs: DataFrame, spare_bits: int) -> DataFrame:
    """Return each ``row``, unshuffled, with ``text_sha256`` and, for candidates, the normalised text in ``suspect``."""
    nested = nest_columns(docs.withColumn("text", col("text").cast("binary")))
    num_rows = docs.count()
    unflagged = with_columns(nested, text_sha256="string(NULL)", suspect="binary(NULL)")
    if num_rows == 0:
        return unflagged
    num_owners = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_rows / FINGERPRINTS_PER_OWNER),
    )
    exchange = _FingerprintExchange(
        num_owners, span=math.ceil((num_rows << spare_bits) / num_owners)
    )

    rows = pinned(nested)
    num_senders = rows.rdd.getNumPartitions()
    messages = materialize_table(
        rows.selectExpr("struct(row.text) AS row").mapInArrow(
            exchange.send, _MESSAGE_SCHEMA
        )
    )
    responses = messages.repartitionById(num_owners, "owner").mapInArrow(
        exchange.answer, _RESPONSE_SCHEMA
    )
    cogrouped = messages.groupBy("sender").cogroup(responses.groupBy("sender"))
    candidates = cogrouped.applyInArrow(
        lambda sent, received: exchange.receive(sent, received), _CANDIDATES_SCHEMA
    )
    # Zipping requires equal row counts per partition, so pad with nulls. The first row holds the candidates.
    padded_candidates = candidates.repartitionById(num_senders, "sender").selectExpr(
        "explode(array_prepend(array_repeat(binary(NULL), int(sender_rows) - 1), suspects)) AS suspects"
    )
    return zip_dataframes(rows, padded_candidates).mapInArrow(
        exchange.mark, unflagged.schema
    )


def _normalise_texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return ((text.as_py() or b"").lower() for text in batch["row"].field("text"))


@dataclass(frozen=True)
class _FingerprintExchange:
    """Fingerprint exchange protocol. Owner ``n`` handles the range ``[n * span, (n + 1) * span)``."""

    owners: int
    span: int

    def fingerprint(self, text: bytes) -> int:
        """Hash the text into the combined range of all owners."""
        return xxh3_64_intdigest(text) % (self.owners * self.span)

    def send(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one message per owner. Each fingerprint is sent at most twice to avoid skew from large duplicate groups."""
        fingerprints = np.fromiter(
            (
                self.fingerprint(text)
                for batch in batches
                for text in _normalise_texts(batch)
            ),
            np.int64,
        )
        distinct, counts = np.unique(fingerprints, return_counts=True)
        owner_ids, values = np.divmod(
            np.repeat(distinct, np.minimum(counts, 2)), self.span
        )
        owners, offsets, entry_counts = np.unique(
            owner_ids, return_index=True, return_counts=True
        )
        if len(owners):
            yield pa.record_batch(
                {
                    "sender": np.full(
                        len(owners), TaskContext.get().partitionId(), np.int32
                    ),
                    "owner": owners.astype(np.int32),
                    "sender_rows": np.full(len(owners), len(fingerprints)),
                    "entries": entry_counts,
                    "code": [
                        golomb.encode(chunk, self.span)
                        for chunk in np.split(values, offsets[1:])
                    ],
                }
            )

    def answer(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Respond to each of an owner's messages with one bit per entry, set if the fingerprint is duplicated."""
        batches = list(batches)
        if not batches:
            return
        messages = pa.concat_batches(batches)
        payloads = zip(messages["code"].to_pylist(), messages["entries"].to_pylist())
        decoded = [
            golomb.decode(encoded, num_entries, self.span)
            for encoded, num_entries in payloads
        ]
        _, inverse, counts = np.unique(
            np.concatenate(decoded), return_inverse=True, return_counts=True
        )
        flags = np.split(
            (counts > 1)[inverse], np.cumsum(messages["entries"].to_numpy())[:-1]
        )
        yield messages.select(["sender", "owner"]).append_column(
            "bitmap", [np.packbits(bits).tobytes() for bits in flags]
        )

    def receive(self, messages: pa.Table, responses: pa.Table) -> pa.Table:
        """Return one sender's candidate fingerprints by filtering its messages with the response bitmaps."""
        candidates = []
        for message, bitmap in zip(
            messages.sort_by("owner").to_pylist(),
            responses.sort_by("owner")["bitmap"],
            strict=True,
        ):
            is_candidate = np.unpackbits(
                np.frombuffer(bitmap.as_py(), np.uint8), count=message["entries"]
            ).astype(bool)
            values = golomb.decode(message["code"], message["entries"], self.span)
            candidates.append(message["owner"] * self.span + values[is_candidate])
        sender_metadata = messages.select(["sender", "sender_rows"]).slice(0, 1)
        return sender_metadata.append_column(
            "suspects", pa.array([np.concatenate(candidates).tobytes()])
        )

    def mark(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Flag candidates by fingerprint rather than position, since recomputing a partition may reorder its rows."""
        candidates = None
        for batch in batches:
            if candidates is None:
                candidates = set(
                    np.frombuffer(batch["suspects"][0].as_py(), np.int64).tolist()
                )
            digests, texts = [], []
            for text in _normalise_texts(batch):
                digests.append(hashlib.sha256(text).hexdigest())
                texts.append(text if self.fingerprint(text) in candidates else None)
            candidate_texts = pa.array(texts, pa.binary())
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "text_sha256": digests,
                    "suspect": candidate_texts,
                }
            )
