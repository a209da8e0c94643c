"""Test that each pipeline stage removes only the content it targets. All texts are synthetic."""

import numpy as np

import corpus_pipeline
from normalform.llm.staging import store
from normalform.sources.tables import read_table
from tests.llm.corpus import replace_random_words, generate_text, write_tables
from tests.llm.test_packing import sequence_lengths, encode_text


def test_each_stage_removes_expected_documents(spark, tmp_path):
    boilerplate = generate_text(100, 60)
    benchmark_item = generate_text(101, 30)
    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(10)}
    texts |= {
        10: "too short",
        11: generate_text(11, 200).upper(),
        12: f"{generate_text(12)}\n{boilerplate}",
        13: f"{boilerplate}\n{generate_text(13)}",
        14: texts[1],
        15: replace_random_words(texts[2], 2, 0),
        16: f"{generate_text(16)} {replace_random_words(benchmark_item, 3, 0)} {generate_text(17)}",
    }
    documents = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
    ]
    data_dir = write_tables(
        tmp_path, documents=documents, benchmark=[(1, benchmark_item)]
    )

    docs = input_docs = read_table(spark, data_dir, "documents")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, apply_stage), removed_ids in zip(
        filters, [{10, 11}, {14}, {15}, {16}], strict=True
    ):
        docs = store(apply_stage(spark, docs, data_dir))
        rows = docs.collect()
        assert docs.dtypes == input_docs.dtypes
        assert sorted(row.doc_id for row in rows) == sorted(texts.keys() - removed_ids)
        assert all(row.n_chars == len(row.text) and row["row"] == "row" for row in rows)
        texts = {row.doc_id: row.text for row in rows}
    assert (texts[12], texts[13]) == (
        f"{generate_text(12)}\n{boilerplate}",
        generate_text(13),
    )

    packed = pack(spark, docs, data_dir).collect()
    assert {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in packed} == {
        doc_id: [*encode_text(text), 0] for doc_id, text in texts.items()
    }


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    packed = corpus_pipeline.run(spark, odd_corpus).collect()
    assert sorted(row.doc_id for row in packed if row.piece == 0) == [
        1,
        1,
        10,
        11,
        2**40,
    ]
    assert max(sequence_lengths(packed)) == 2048


def test_empty_corpus_produces_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
