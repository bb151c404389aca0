import pytest
import zstandard
from pyspark.sql.functions import lit

from pastward.llm.languages import (
    LanguageModel,
    identify_languages,
    train_language_identifier,
)
from tests.llm.corpus import (
    collect_by_id,
    create_documents,
    generate_text,
    create_documents_with_ids,
)

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne", "ru"),
    "bb": ("sch", "ein", "ung", "ver", "ich"),
    "cc": ("ж", "ко", "да", "ни", "ст"),
}
SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(i, 200, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(20)
    ]
    return train_language_identifier(
        spark.createDataFrame(
            [*rows, (None, "dd"), ("123", "ee"), ("text", None)], SCHEMA
        ),
        dictionary_bytes=8192,
    )


def test_dictionaries_are_size_limited_and_skip_languages_without_letters(model):
    assert list(model.dictionaries) == ["cc", "bb", "aa"]
    assert all(4096 < len(content) <= 8192 for content in model.dictionaries.values())


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    cases = [
        (generate_text(100 + size, size, syllables).upper(), lang)
        for lang, syllables in SYLLABLES.items()
        for size in (15, 300, 60_000)
    ]
    actual = collect_by_id(
        identify_languages(create_documents(spark, [text for text, _ in cases]), model)
    )
    assert [(actual[i].language, actual[i].score > 0.9) for i in range(len(cases))] == [
        (lang, True) for _, lang in cases
    ]


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 1000, SYLLABLES['aa'])} {generate_text(2, 9000, SYLLABLES['bb'])}"
    assert (
        identify_languages(create_documents(spark, [text]), model).first().best == "bb"
    )


def test_texts_without_letters_are_undetermined_and_no_rows_are_dropped(spark, model):
    rows = identify_languages(
        create_documents_with_ids(
            spark, [(1, None), (1, None), (None, ""), (2, "12 ½ ... 🙂")]
        ),
        model,
    ).collect()
    assert [(row.best, row.language, row.score) for row in rows] == [
        ("und", "und", 0.0)
    ] * 4


def test_tie_prefers_most_frequent_language_but_is_undetermined(spark):
    row = identify_languages(
        create_documents(spark, ["same"]),
        LanguageModel({"b": b"same text ", "a": b"same text "}),
    ).first()
    assert (row.best, row.language, row.margin, row.score) == ("b", "und", 0.0, 0.5)


def test_handles_empty_tables_and_rejects_too_many_languages(spark, model):
    assert identify_languages(create_documents(spark, []), model).collect() == []
    assert (
        identify_languages(
            create_documents(spark, ["text"]),
            train_language_identifier(spark.createDataFrame([], SCHEMA)),
        )
        .first()
        .best
        == "und"
    )
    with pytest.raises(ValueError, match="languages"):
        train_language_identifier(
            spark.createDataFrame([("a", "x"), ("b", "y")], SCHEMA), max_languages=1
        )


def test_training_ignores_duplicates_and_prediction_minimizes_compressed_size(spark):
    syllables = {"aa": ("ka", "lo", "mi", "ne"), "bb": ("sch", "ung", "ei", "ter")}
    rows = [
        (generate_text(seed, 60, lang_syllables), lang)
        for lang, lang_syllables in syllables.items()
        for seed in range(40)
    ]
    distinct_df = spark.createDataFrame(rows, "text string, lang string")
    duplicates_df = spark.range(30_000).select(*map(lit, rows[0]))
    model = train_language_identifier(distinct_df, dictionary_bytes=4096)
    assert (
        train_language_identifier(
            distinct_df.union(duplicates_df), dictionary_bytes=4096
        ).dictionaries
        == model.dictionaries
    )
    assert list(map(len, model.dictionaries.values())) == [4096, 4096]

    def compressed_size(text, lang):
        dictionary = zstandard.ZstdCompressionDict(
            model.dictionaries[lang], zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=3)
        return len(
            zstandard.ZstdCompressor(
                dict_data=dictionary, write_content_size=False
            ).compress(f" {text} ".encode())
        )

    texts = [
        f"{generate_text(99, count, syllables['aa'])} {generate_text(99, 20 - count, syllables['bb'])}"
        for count in range(1, 20)
    ]
    for row in identify_languages(create_documents(spark, texts), model).collect():
        best_size, runner_up_size = sorted(
            compressed_size(texts[row.doc_id], lang) for lang in syllables
        )
        assert (compressed_size(texts[row.doc_id], row.best), row.margin) == (
            best_size,
            pytest.approx(1 - best_size / runner_up_size),
        )
