"""Turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory, from which it may
load `labels` and `benchmark`. All but the last preserve the schema of `documents`. Null and empty texts pass every
filter and are packed as a single EOS token, extra columns are passed through, and empty input gives empty output.
Duplicate rows are packed once. See the operators' docstrings for details.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from pastward.llm.decontamination import remove_contaminated
from pastward.llm.packing import pack_pieces
from pastward.llm.queries import TOKENIZER, load
from pastward.llm.secret_examples import starter_findings
from pastward.llm.secrets import train_secret_model
from pastward.llm.similarity import JaccardJoin
from pastward.llm.tokenization import tokenize_into_pieces, tokenizer_file
from pastward.llm.toxicity import train_toxicity_model, remove_toxic
from pastward.session import create_session, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Trains a classifier on the labelled documents and removes documents with a toxicity probability above 0.5."""
    return remove_toxic(docs, train_toxicity_model(docs, load(spark, sf_dir, "labels")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keeps the smallest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin(width=5, threshold=0.8).keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return remove_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials and recomputes `n_chars` for redacted texts. No document is removed.

    If `source` is missing, texts are scanned without paths. If `n_chars` is missing, it is not added.
    """
    path_col = "source" if "source" in docs.columns else None
    redacted = train_secret_model(starter_findings(spark)).redact(
        docs, path=path_col, mask="[SECRET]"
    )
    if "n_chars" not in docs.columns:
        return redacted
    length = when(col("text").contains("[SECRET]"), F.length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Returns each document chunk with its token `ids`, their checksum, and its position in a 2048-token sequence.

    `tokenization.assemble_sequences` needs only this result to build one row per sequence.
    """
    chunks = tokenize_into_pieces(docs, tokenizer_file(TOKENIZER))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to `documents`, materializing each stage's output to shared storage."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    input_folder, output_folder = sys.argv[1:]
    run(create_session("corpus pipeline"), input_folder).write.parquet(output_folder)
