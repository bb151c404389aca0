"""Predefined queries that run the operators with production settings over a folder of Parquet tables.

The tables are `documents`, `labels`, `benchmark`, `pages` and `embeddings`. Models are trained on a fixed split of the
documents and `held_out` flags the rest, so each result also shows how well its model performs on unseen text.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    array_union,
    coalesce,
    col,
    crc32,
    lit,
    log1p,
    sha2,
    size,
)

from pastward.llm import (
    collocations,
    decontamination,
    language_model,
    languages,
    licenses,
    mixing,
    neighbours,
    packing,
    secrets,
    tokenization,
    toxicity,
    warc,
)
from pastward.llm.license_rules import COMMON_PHRASES, RULES
from pastward.llm.similarity import JaccardJoin
from pastward.session import new_work_dir

TOKENIZER = "word_bpe_49k.json"


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _is_held_out(n_folds: int) -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string")) % n_folds == 0, lit(False)
    ).alias("held_out")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag predictions whose margin is too small to be reliable."""
    documents = load(spark, folder, "documents")
    model = languages.train_language_identifier(documents.filter(~_is_held_out(5)))
    return languages.identify_languages(documents, model).select(
        "doc_id",
        _is_held_out(5),
        col("best").alias("lang_pred"),
        "score",
        "margin",
        (col("language") == languages.UNDETERMINED).alias("rejected"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log-probability under a recurrent model and under a unigram baseline."""
    documents = load(spark, folder, "documents")
    model = language_model.train_language_model(documents.filter(~_is_held_out(10)))
    total = lit(model.total).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id", _is_held_out(10), "n_tokens", "n_known", total, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's toxicity probability and count its significant passages."""
    documents = load(spark, folder, "documents")
    model = toxicity.train_toxicity_model(
        documents, load(spark, folder, "labels").filter(~_is_held_out(5))
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        _is_held_out(5),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a WARC archive in the shared folder and read every record back via the capture index."""
    archive_dir = new_work_dir(spark, "archive")
    captures = warc.write_archive(
        load(spark, folder, "pages"), archive_dir, captured_at=datetime.now(UTC)
    )
    records = warc.read_records(captures.select("page_id", "url"), archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses. Common MIT, Apache and GPL phrases are reported regardless of precedence."""
    common_ids = [RULES.index(rule) for rule in COMMON_PHRASES]
    scanned = licenses.scan_licenses(load(spark, folder, "documents"))
    scanned = scanned.withColumn(
        "base",
        F.filter("detections", lambda detection: detection["rule"].isin(common_ids)),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join(array_sort(array_union("base.label", "labels")), ",").alias(
            "labels"
        ),
        "score",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matching benchmark items."""
    contamination = decontamination.find_contamination(
        load(spark, folder, "documents"), load(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates by linking documents with a Jaccard similarity of at least 0.9 on three-word shingles."""
    return JaccardJoin(width=3, threshold=0.9).classes(load(spark, folder, "documents"))


def place_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each piece's position and a checksum of its token ids."""
    pieces = tokenization.tokenize_into_pieces(
        documents, tokenization.tokenizer_file(TOKENIZER)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return place_documents(load(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = load(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how much of each document to sample for a corpus-sized mix, with source weights cycling through 5, 2 and 1.

    Sampling rates are adjusted so that the mix is not biased towards the document lengths of higher-weighted sources.
    """
    documents = load(spark, folder, "documents")
    weights = mixing.cyclic_weights(5, 2, 1)
    plan = mixing.plan_mix(
        documents, weights, share=1.0, max_copies=3, keep_means=[log1p("size")]
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    scored = collocations.score_collocations(
        load(spark, folder, "documents"), min_count=100, max_words=5
    )
    return collocations.top_collocations(scored, 2000)
