"""Compression-based language identification.

A text compresses best with a dictionary built from text in the same language. Each language's dictionary is plain
sample text that zstandard uses as raw content, so training consists only of selecting that sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    row_number,
    try_element_at,
    xxhash64,
)

from pastward.llm.tasks import Columns, map_text

UNDETERMINED = "und"

_EXCERPT_CHARS = 256
# Compress in chunks; otherwise a long text's own earlier content would soon outweigh the dictionary.
_CHUNK_BYTES = 2048
_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


def _normalize_text(text: str) -> bytes:
    """Lowercase and encode the text, collapsing each run of ASCII non-letters into a single space."""
    return b" ".join([b"", *text.lower().encode().translate(_TO_SPACES).split(), b""])


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionaries by language, most common first. A prediction's margin must exceed `min_margin`."""

    dictionaries: Mapping[str, bytes]
    min_margin: float = 0.02
    level: int = 3

    def identify(self, spark: SparkSession, text: Column) -> Column:
        """Classify the full text and return a struct of `best`, `language`, `margin` and `score`.

        `best` is the language with the smallest compressed size; ties go to the most common language. `margin` is
        the relative size reduction over the runner-up. `language` is `best`, or `und` if the margin does not exceed
        `min_margin`. `score` is the best language's normalized weight, where each byte saved doubles the weight.
        Returns `und` and zeros if the text is null or has no letters, or if the model has no languages.
        """
        broadcast_model = spark.sparkContext.broadcast(self)
        schema = "best string, language string, margin double, score double"
        return map_text(
            spark, text, lambda texts: broadcast_model.value._classify(texts), schema
        )

    def _compressor(self, language: str) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            self.dictionaries[language], zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=self.level)
        return zstandard.ZstdCompressor(
            self.level, dict_data=dictionary, write_content_size=False
        )

    def _classify(self, texts: pa.Array) -> Columns:
        languages = list(self.dictionaries)
        compressors = [self._compressor(language) for language in languages]
        columns = {"best": [], "language": [], "margin": [], "score": []}
        for scalar in texts:
            text = scalar.as_py()
            prediction = (UNDETERMINED, UNDETERMINED, 0.0, 0.0)
            if languages and text and any(map(str.isalpha, text)):
                data = _normalize_text(text)
                chunks = [
                    data[start : start + _CHUNK_BYTES]
                    for start in range(0, len(data), _CHUNK_BYTES)
                ]
                sizes = np.array(
                    [
                        sum(len(codec.compress(chunk)) for chunk in chunks)
                        for codec in compressors
                    ]
                )
                best = languages[sizes.argmin()]
                sorted_sizes = np.sort(sizes)
                margin = (
                    1 - sorted_sizes[0] / sorted_sizes[1]
                    if len(sorted_sizes) > 1
                    else 1.0
                )
                language = best if margin > self.min_margin else UNDETERMINED
                prediction = (
                    best,
                    language,
                    margin,
                    1 / np.exp2(sorted_sizes[0] - sorted_sizes).sum(),
                )
            for values, value in zip(columns.values(), prediction):
                values.append(value)
        return columns


def _sample_excerpts(
    df: DataFrame, bytes_by_lang: Mapping[str, int], max_excerpts: int
) -> Iterator[tuple[str, str]]:
    """Yield the `max_excerpts` distinct excerpts with the lowest hashes for each language, in hash order.

    Only excerpts with a hash below a threshold are shuffled. If too few remain after deduplication, the language is
    retried with a higher threshold.
    """
    excerpt = explode(
        regexp_extract_all("text", lit(f"(?s).{{1,{_EXCERPT_CHARS}}}"), 0)
    )
    excerpts = df.select("lang", excerpt.alias("text"))
    text_hash = xxhash64("text")
    rank = row_number().over(Window.partitionBy("lang").orderBy(text_hash, "text"))
    rates = {
        lang: 4 * max_excerpts * _EXCERPT_CHARS / size
        for lang, size in bytes_by_lang.items()
    }
    while rates:
        rate = try_element_at(
            create_map(*(lit(item) for entry in rates.items() for item in entry)),
            "lang",
        )
        candidates = (
            excerpts.filter(text_hash / 2.0**64 + 0.5 <= rate)
            .distinct()
            .withColumn("rank", rank)
        )
        sampled_rows = sorted(
            candidates.filter(col("rank") <= max_excerpts).collect(),
            key=lambda row: row.rank,
        )
        completed_langs = {row.lang for row in sampled_rows if row.rank == max_excerpts}
        rates = {
            lang: 100 * rate
            for lang, rate in rates.items()
            if rate < 1 and lang not in completed_langs
        }
        yield from (
            (row.lang, row.text) for row in sampled_rows if row.lang not in rates
        )


def train_language_identifier(
    labelled: DataFrame,
    *,
    dictionary_bytes: int = 1 << 17,
    max_languages: int = 500,
    min_margin: float = 0.02,
) -> LanguageModel:
    """Build dictionaries from the `text` and `lang` columns, skipping rows with a null language or no letters.

    Each dictionary holds at most `dictionary_bytes` of short excerpts: the distinct ones with the lowest hashes across
    the language's texts. Duplicate texts therefore count once, and the result does not depend on row order.
    Raises `ValueError` for more than `max_languages` labels, which bounds the size of the broadcast model.
    """
    df = labelled.select(col("lang").cast("string"), col("text").cast("string"))
    df = df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sizes = (
        df.groupBy("lang")
        .agg(F.sum(octet_length("text")))
        .limit(max_languages + 1)
        .collect()
    )
    if len(sizes) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    buffers = {
        lang: bytearray(b" " * 8)
        for lang, _ in sorted(sizes, key=lambda row: (-row[1], row[0]))
    }
    for lang, text in _sample_excerpts(
        df, dict(sizes), 2 * dictionary_bytes // _EXCERPT_CHARS + 1
    ):
        buffers[lang] += _normalize_text(text)[1:]
    return LanguageModel(
        {lang: bytes(data[:dictionary_bytes]) for lang, data in buffers.items()},
        min_margin,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id` and the fields of `LanguageModel.identify` for each input row, including duplicates.

    Long texts are compressed in chunks without truncation. Empty input gives empty output. Other columns are ignored.
    """
    prediction = model.identify(documents.sparkSession, col("text"))
    return documents.select("doc_id", prediction.alias("guess")).select(
        "doc_id", "guess.*"
    )
