"""Tests for the built-in queries and the corpus pipeline on sample and small synthetic tables."""

import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import avg, expr
from tokenizers import Tokenizer

import corpus_pipeline
from pastward.llm import queries, queries_sql
from pastward.llm.tokenization import assemble_sequences, tokenizer_file
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents,
    generate_text,
    words,
)

SQL_BY_QUERY = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES,
    queries.phrase_collocations: queries_sql.PHRASE_COLLOCATIONS,
}


def test_license_scan_finds_plain_phrases_at_any_position(spark, data_folder):
    folder = f"{data_folder}/sf0.01"
    phrases = {"mit": "mit", "apache": "apache", "general public": "gpl"}
    actual = {row.doc_id: row for row in queries.license_scan(spark, folder).collect()}
    for doc_id, text in (
        queries.load(spark, folder, "documents").select("doc_id", "text").collect()
    ):
        tokens = words(text)
        patterns = [
            ([*prefix.split(), "license"], label)
            for prefix, label in phrases.items()
            if "license" in tokens
        ]
        matches = {
            i: label
            for phrase, label in patterns
            for i in range(len(tokens))
            if tokens[i : i + len(phrase)] == phrase
        }
        bounds = (min(matches, default=None), max(matches, default=None))
        labels = ",".join(sorted(set(matches.values())))
        assert actual[doc_id][1:6] == (len(tokens), len(matches), *bounds, labels)


@pytest.mark.parametrize(
    ("query", "table", "right"),
    [
        (queries.language_id, "documents", "lang = lang_pred"),
        (queries.toxicity_scores, "labels", "toxic = predicted"),
    ],
)
def test_held_out_accuracy(spark, data_folder, query, table, right):
    folder = f"{data_folder}/sf0.1"
    predictions_df = (
        query(spark, folder)
        .filter("held_out")
        .join(queries.load(spark, folder, table), "doc_id")
    )
    assert predictions_df.agg(avg(expr(right).cast("int"))).first()[0] > 0.98


def _write_tables(spark, folder, documents, labels):
    docs_df = spark.createDataFrame(
        [(i, text, None, None, len(text or "")) for i, text in documents],
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    docs_df.selectExpr(
        "*", *(f"0 AS {name}" for name in CLASHING_COLUMNS)
    ).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, generate_text(500, 30))], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    # The insults and the credential are fake.
    clean = (
        {i: generate_text(i, 100) for i in range(100)}
        | dict(enumerate(EDGE_CASE_TEXTS[:-1], 100))
        | {110: generate_text(110, 60_000)}
    )
    toxic = {
        i: f"{generate_text(i, 50)} grobble snarf {generate_text(i + 1000, 50)} blagh"
        for i in range(200, 230)
    }
    duplicates = {300: clean[1], 301: f"{clean[2]} more"}
    contaminated = {400: f"{generate_text(400, 80)} {generate_text(500, 12)}"}
    with_secret = {
        401: f'{generate_text(401, 80)} token = "3f9a1c07be5d48e2a6c0917d54fb82ce60d3a7b1"'
    }
    all_texts = clean | toxic | duplicates | contaminated | with_secret
    labels = [(i, int(i in toxic)) for i in all_texts if i % 10]
    folder = _write_tables(
        spark, tmp_path, [*all_texts.items(), (5, clean[5]), (None, "no id")], labels
    )

    docs_df, expected_ids = queries.load(spark, folder, "documents"), {*all_texts, None}
    for (name, stage), removed in zip(
        corpus_pipeline.STAGES, (toxic, duplicates, contaminated, {})
    ):
        result_df = stage(spark, docs_df, folder)
        expected_ids = expected_ids - set(removed)
        assert result_df.dtypes == docs_df.dtypes
        result_df.write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == expected_ids
    actual = {row.doc_id: row for row in docs_df.collect()}
    assert {i: actual[i].text for i in clean} == clean
    assert actual[401].text.endswith('token = "[SECRET]"') and actual[
        401
    ].n_chars == len(actual[401].text)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert dict(
        packed_df.filter("piece = 0").groupBy("doc_id").count().collect()
    ) == dict.fromkeys(expected_ids, 1)


def test_assembles_sequences_from_final_stage_output_only(spark, tmp_path):
    texts = [generate_text(1, 3000), generate_text(2, 40), 'token = "[SECRET]"', None]
    corpus_pipeline.pack_sequences(
        spark, create_documents(spark, texts), ""
    ).write.parquet(f"{tmp_path}/packed")
    packed_df = spark.read.parquet(f"{tmp_path}/packed")
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = [[] for _ in texts]
    for row in packed_df.orderBy("doc_id", "piece").collect():
        token_ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert zlib.crc32(token_ids.tobytes()) == row.ids_crc32
        reconstructed[row.doc_id] += token_ids.tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    assert reconstructed == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def test_pipeline_returns_no_rows_for_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, _write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
