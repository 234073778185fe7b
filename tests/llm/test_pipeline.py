"""End-to-end pipeline tests, from raw documents to token ids. The toxic terms are made up."""

from __future__ import annotations

import random
from collections import Counter

import sentencepiece

import corpus_pipeline
from coterie.plans import scratch
from tests.llm.corpora import (
    documents,
    model_path,
    edge_case_documents,
    random_words,
    tokenize,
)
from tests.support import assert_rows_equal, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def write_input_tables(data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(docs.sparkSession, labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(3)
    clean = {doc_id: " ".join(random_words(rng, 80)) for doc_id in range(100, 400)}
    toxic = {
        doc_id: " ".join([*random_words(rng, 80), "snarf wuzzle"])
        for doc_id in range(400, 460)
    }
    duplicates = {doc_id + 400: clean[doc_id] for doc_id in range(100, 110)}
    near_duplicates = {
        doc_id + 400: clean[doc_id] + " edited" for doc_id in range(110, 120)
    }
    texts = clean | toxic | duplicates | near_duplicates
    rows = [
        (doc_id, text, "many" if doc_id % 4 else "few")
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in range(100, 450)]
    tables_before = set(scratch._owned_tables)

    encoded = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, documents(spark, rows), labels)
    ).collect()

    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path())
    assert all(tokenizer.decode(row.ids) == texts[row.doc_id] for row in encoded)
    copy_counts = Counter(row.doc_id for row in encoded if row.sample == 0)
    assert set(copy_counts) == set(range(110, 400)) | set(duplicates)
    assert all(count == 2 for doc_id, count in copy_counts.items() if doc_id % 4 == 0)
    assert (
        sum(len(tokenize(texts[doc_id])) for doc_id in copy_counts.elements())
        == 1.5 * 300 * 80
    )
    assert Counter(row.doc_id for row in encoded if row.sample == 1) == copy_counts
    assert len({row[:4] for row in encoded}) == len(encoded) == 2 * copy_counts.total()
    assert len({tuple(row.ids) for row in encoded}) == len(encoded)
    assert len(scratch._owned_tables - tables_before) == 1


def test_edge_case_rows(large_scale_spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, edge_case_documents(large_scale_spark), [(1, 0), (None, 1), (2, None)]
    )
    encoded = corpus_pipeline.run(large_scale_spark, data_dir)
    expected = [(doc_id, True) for doc_id in (1, 6, 7, 8, 2**62, -(2**63))]
    assert_rows_equal(encoded.select("doc_id", "round_trip").distinct(), expected)
    keys = encoded.select("doc_id", "content", "copy", "sample").collect()
    assert len(set(keys)) == len(keys)


def test_empty_input(spark, tmp_path):
    assert_rows_equal(
        corpus_pipeline.run(
            spark, write_input_tables(tmp_path, documents(spark, []), [])
        ),
        [],
    )
