"""Small synthetic corpora and pure Python reference implementations of word tokenization."""

import random
import re
import string

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# All intermediate column names used by the operators, added to the input to test for name collisions.
CLASHING_COLUMNS = (
    "text_hash words score count token shingle rank row piece length key guess verdict carried parts path"
).split()


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_text(
    seed,
    word_count,
    syllables=("ka", "lo", "mi", "ne", "ru", "ta", "vo", "shi", "pe", "du"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(word_count)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "...",
    "one",
    "Two WORDS",
    "É é K k İ 東京 🙂 a\x00b",
    "x" * 70_000,
    generate_text(99, 60_000),
]


def create_documents(spark, texts, first_id=0):
    """Create documents numbered from `first_id`, with extra columns that collide with intermediate column names."""
    return create_documents_with_ids(spark, list(enumerate(texts, first_id)))


def create_documents_with_ids(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    return documents.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CLASHING_COLUMNS)
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
