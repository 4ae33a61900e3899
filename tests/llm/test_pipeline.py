"""Test the five pipeline stages end to end on synthetic edge cases."""

import zlib
from collections import Counter

import corpus_pipeline
from claimlens.llm import packing
from claimlens.llm.texts import ARROW_BATCH_BYTES_CONF
from claimlens.llm.tokens import ID_BYTES
from claimlens.storage import materialize_table
from tests.llm import corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (
            n,
            corpus.prose(150, n, ("ka", "zo")[n % 2]),
            ("ka", "zo")[n % 2],
            "abc"[n % 3],
        )
        for n in range(60)
    ]
    long_text = corpus.prose(4000, 99)
    edge_case_rows = [
        (100, None, None, None),
        (101, "", "ka", "a"),
        (102, "123 456 !!!", "ka", "a"),
        (103, clean_rows[0][1].upper(), None, "b"),
        clean_rows[1],
        (104, long_text, "ka", None),
        (105, f"{long_text} kaki", "ka", "c"),
        (106, corpus.prose(150, 1, "ру"), None, "a"),
        (None, corpus.prose(30_000, 98, "zo"), "zo", "c"),
    ]
    docs_df, ids_by_stage = (
        corpus.with_clashing_columns(
            corpus.make_docs_df(spark, clean_rows + edge_case_rows), "score", "size"
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, input_df = (
            materialize_table(stage(spark, docs_df, str(tmp_path))),
            docs_df,
        )
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())

    assert ids_by_stage["language_id"] == Counter([*range(60), 1, 103, 104, 105, None])
    assert ids_by_stage["exact_dedup"] == Counter([*range(1, 60), 103, 104, 105, None])
    assert ids_by_stage["simhash_near_dedup"] == Counter(
        [*range(1, 60), 103, 104, None]
    )
    assert (
        ids_by_stage["source_mixing"].keys() < ids_by_stage["simhash_near_dedup"].keys()
        and max(ids_by_stage["source_mixing"].values()) > 1
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert (
        Counter(piece.doc_id for piece in pieces if piece.start == 0)
        == ids_by_stage["source_mixing"]
    )


def test_packing_stage_retains_token_ids_needed_to_build_sequences(spark, tmp_path):
    docs_df = corpus.make_docs_df(
        spark, [(n, corpus.prose(900 * n, n), "ka", "a") for n in range(6)]
    )
    packed_df = materialize_table(
        corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    )
    sequences = {
        row.sequence_id: row.ids for row in packing.build_sequences(packed_df).collect()
    }
    ids_by_doc = {}
    for piece in packed_df.orderBy("start").collect():
        token_ids = sequences[piece.sequence_id][piece.offset * ID_BYTES :][
            : piece.length * ID_BYTES
        ]
        assert zlib.crc32(token_ids) == piece.ids_crc32
        ids_by_doc[piece.doc_id] = ids_by_doc.get(piece.doc_id, b"") + token_ids
    assert ids_by_doc == {
        row.doc_id: row.ids
        for row in packing.tokenize_and_split(docs_df, window=1 << 20).collect()
    }


def test_empty_input_returns_no_sequences_and_preserves_session_batch_size(
    spark, tmp_path, configure
):
    configure({ARROW_BATCH_BYTES_CONF: "32m"})
    corpus.make_docs_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "32m"
