"""Detect credentials in text using only built-in Spark functions.

High-recall regexes extract candidates: private key blocks, the full value after a name containing a secret keyword,
the password in user:password@host, tokens with a known issuer prefix, and long unbroken strings that are not plain
words. Each regex is a single linear-time scan. A random forest trained on labelled findings then filters out false
positives: digests, identifiers, numbers, code and placeholders. Its features are the candidate's length, character
transitions, dictionary coverage, file path and surrounding words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    left,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pastward.functions.comparison import any_of
from pastward.llm.forests import Split, forest_to_sql, train_forest
from pastward.session import materialize

# Words that are common in identifiers and placeholders but not in random strings.
DICTIONARY = tuple("""
    access account admin api app auth base build cache change class client code com config content create data
    default demo dummy error example factory fake field file get goes group handler here host http image index
    info insert item key list local main manager message model name new node none null number object org page
    password path placeholder private project public read replace request response result sample secret server
    service session set source string system table test text the time token type update url user util value
    version view with word write your
    """.split())

_SECRET_KEYWORD = "(?i:key|token|secret|passw(?:or)?d|pass(?:phrase|code|(?![a-z]))|pwd|credential|bearer|auth)"
_SECRET_STEMS = (
    "key",
    "token",
    "secret",
    "pass",
    "pwd",
    "credential",
    "bearer",
    "auth",
)
# A word boundary within an identifier: after a separator, at a camelCase capital, or after a common prefix.
_WORD_START = "(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z])|(?i:(?<=api|app|auth|access|secret|private|client)))"
_ISSUER_PREFIX = "(?<![A-Za-z0-9])(?:AKIA|ASIA|gh[oprsu]_|github_pat_|glpat-|xox[abp]-|[rs]k_live_|sk-|AIza|hf_|npm_|eyJ)"

_TOKEN_CHARS = "A-Za-z0-9+/_.\\-"
# An issuer prefix, or 16 or more characters containing a digit, an underscore or a lower-to-upper case transition.
_TOKEN = (
    f"(?:{_ISSUER_PREFIX}|(?<![{_TOKEN_CHARS}])(?=[{_TOKEN_CHARS}]{{16}})(?=[{_TOKEN_CHARS}]*?(?:[0-9_]|[a-z][A-Z]))[{_TOKEN_CHARS}]{{15}})"
    f"[{_TOKEN_CHARS}]*[A-Za-z0-9+/_\\-]={{0,2}}"
)

_ASSIGNMENT_OPERATOR = r"""(?:\\?["'`])?\]?\h*+(?:=>|:=|={1,3}+|:(?!//))"""
_SECRET_NAME = rf"(?<![\w.\-])(?=[\w.\-]++{_ASSIGNMENT_OPERATOR})(?<!://)(?>[\w.\-]*?{_SECRET_KEYWORD})[\w.\-]*+(?>{_ASSIGNMENT_OPERATOR})"
_OPENING_QUOTE = r"(?:[bru]?(?:\"{3}|'{3}|\\?[\"'`]))?+"
_ASSIGNMENT = rf"{_SECRET_NAME}\h*+(?:\R\h++(?![\w.\-]++:\s))?+{_OPENING_QUOTE}(?i:(?:bearer|basic|token)\h++(?=\w))?+"
_XML_TAG = rf"<(?>[\w.\-]*?{_SECRET_KEYWORD})[\w.\-]*+>(?!<)"
_CLI_OPTION = (
    rf"(?<![\w\-])--?(?>[\w\-]*?{_SECRET_KEYWORD}\h)\h*+(?![\-=:]){_OPENING_QUOTE}"
)
# A secret keyword in prose, followed by anything other than a plain word.
_MENTION = rf"{_SECRET_KEYWORD}\h++(?:(?:is|was):?\h++)?+(?![\-=:]|\p{{L}}++\p{{P}}?(?!\S)|{_SECRET_NAME}){_OPENING_QUOTE}"

_XML_CONTENT = r"(?<=\w>)[^<\r\n]++(?=</)"
_QUOTED_VALUE = "|".join(
    rf"(?<=\\{quote})[^{quote}\r\n]+(?=\\{quote})"
    rf"|(?<=[^\\]{quote})(?:[^{quote}\\\r\n]|\\.|{quote}{quote}(?=\w))++(?={quote})"
    for quote in "\"'`"
)
# An unquoted value ends at the next whitespace or secret name, excluding a short run of trailing punctuation.
_UNQUOTED_VALUE = rf"""(?!["'`]|{_SECRET_NAME}\h)(?:(?![.,;"'`]{{1,8}}+(?!\S)|[&;,?{{(\[]["']?{_SECRET_NAME})\S)++"""

# Look ahead for `@` once from the start of each unbroken run, and try only the first username in that run.
_URL_USER = (
    r"""(?<![^\s"@])(?=[^\s"@]*+@)"""
    r"""(?>[^\s"@]*?(?:://|(?<![^\s"'`(<=])(?!mailto:))[^\s"'`:/(<=]*+:(?!//|\d++/))"""
)
_URL_PASSWORD = r"""[^\s"@]++(?:@[^\s"@/?,]*+(?=@))*+(?=@)"""

# A key block extends through its END line. A truncated block extends through its header and base64 lines.
_PRIVATE_KEY_HEADER = "-----BEGIN [A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
_KEY_LINE = r"(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+|[A-Za-z0-9+/=]++(?![^\r\n\\\"'])"
_KEY_BLOCK = rf"{_PRIVATE_KEY_HEADER}(?:(?:[^\-]|-(?!----))*+-----END [A-Z0-9 ]++-----|(?:(?:\s|\\[nr])++(?:{_KEY_LINE}))*+)"

# Each entry is (prefilter substrings, prefix regex, candidate regex). If substrings are listed, a match needs at
# least one of them. Each pattern scans only the text that earlier patterns did not extract.
_PATTERNS = (
    (("private key",), "", _KEY_BLOCK),
    (
        _SECRET_STEMS,
        f"{_ASSIGNMENT}|{_XML_TAG}|{_CLI_OPTION}|{_MENTION}",
        f"{_XML_CONTENT}|{_QUOTED_VALUE}|{_UNQUOTED_VALUE}",
    ),
    (("@",), _URL_USER, _URL_PASSWORD),
    ((), "", _TOKEN),
)
_CONTEXT_CHARS = 40

_FLAG_FEATURES = {
    "issuer_prefix": ("value", _ISSUER_PREFIX + r"[\w\-]{8}"),
    "reference": (
        "value",
        r"^(?:\$\{.*\}|\$[A-Z_]+|\{.*\}|<.*>|\[[A-Z]+\]|%s|[a-z_.]+[(\[](?:[\w\"']*[)\]])?|\W+)$",
    ),
    "plain_words": ("value", r"^(?:[A-Z]?[a-z]++[ ._\-/]?)++$|^[A-Z_]+=?$|^\d{1,4}$"),
    "key_material": ("value", rf"^{_PRIVATE_KEY_HEADER}(?s:.*?)[A-Za-z0-9+/]{{32}}"),
    "password_next": (
        "before",
        r"(?i)(?:pass(?:w(?:or)?d|phrase|code)|(?<![a-z])pass|pwd)(?:_\w+| is| was)?\W*$|://[^\s:/]*:$",
    ),
    "secret_word_near": ("before", rf"{_WORD_START}{_SECRET_KEYWORD}(?![a-z])"),
    "secret_word_next": (
        "before",
        rf"{_WORD_START}{_SECRET_KEYWORD}(?i:s|_\w+| is| was|orization: basic)?\W*$",
    ),
    "identifier_word_next": (
        "before",
        r"(?i)(?:primary|foreign|unique|sort|partition|shard|row|group|cache|public)[_ \-]?keys?\W*$",
    ),
    "digest_word_next": (
        "before",
        r"(?i)(?:commit|sha\d*|md5|checksum|hash|digest|revision|etag|uuid|\bid)\W*$",
    ),
    "assigned": ("before", r"[=:]\W*$"),
    "option": ("before", r"(?<!\S)--?[\w\-]+[ =][\"']?$"),
    "quoted": ("after", "^[\"'`]"),
    "address_follows": ("after", "^@"),
    "sample_path": ("path", r"(?i)test|example|sample|fixture|mock|docs?/|\.lock$"),
    "settings_path": (
        "path",
        r"(?i)config|settings|credential|secret|\.(?:env|ini|ya?ml|toml|properties)$",
    ),
}
_CHAR_RATIO_FEATURES = {
    "digits": "[0-9]",
    "capitals": "[A-Z]",
    "separators": "[^A-Za-z0-9]",
    "symbols": f"[^{_TOKEN_CHARS}= ]",
    "blanks": " ",
    "brackets": r"[(){}\[\]]",
    "letter_digit_transitions": "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    "case_transitions": "[a-z](?=[A-Z])|[A-Z](?=[a-z])",
    "repeats": r"(.)(?=\1)",
}
FEATURES = ("length", "dictionary_coverage", *_CHAR_RATIO_FEATURES, *_FLAG_FEATURES)


def _extract_features(finding: Column, dictionary: Sequence[str]) -> Column:
    """Build the random forest's features from a struct of `value`, `before`, `after` and `path`."""
    value = finding["value"]
    dictionary_pattern = "(?i)" + "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )

    def match_ratio(pattern: str) -> Column:
        return 1 - length(regexp_replace(value, pattern, "")) / greatest(
            length(value), lit(1)
        )

    return struct(
        length(value).alias("length"),
        match_ratio(dictionary_pattern).alias("dictionary_coverage"),
        *(
            match_ratio(pattern).alias(name)
            for name, pattern in _CHAR_RATIO_FEATURES.items()
        ),
        *(
            finding[field].rlike(pattern).cast("int").alias(name)
            for name, (field, pattern) in _FLAG_FEATURES.items()
        ),
    )


def _part(gap: Column, value: Column, after: Column) -> Column:
    before = right(gap, lit(_CONTEXT_CHARS))
    after = left(after, lit(_CONTEXT_CHARS))
    return struct(
        gap.alias("gap"),
        value.alias("value"),
        before.alias("before"),
        after.alias("after"),
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once instead of letting Catalyst inline it at every reference."""
    return transform(array(value), func)[0]


def _split_on_pattern(
    parts: Column, keywords: Sequence[str], prefix_regex: str, value_regex: str
) -> Column:
    """Split each part's `gap` at every `value_regex` match that follows `prefix_regex`. The prefix stays in the gap."""

    def split_part(part: Column) -> Column:
        def split_gap(sep: Column) -> Column:
            """Return alternating gaps and values. The separator uses the text's own hash, which it cannot contain."""
            replacement = concat(lit("$1"), sep, lit("$2"), sep)
            return split(
                regexp_replace(
                    part["gap"], lit(f"({prefix_regex})({value_regex})"), replacement
                ),
                sep,
            )

        def build_parts(chunks: Column) -> Column:
            def build_part(pos: Column) -> Column:
                tail = when(pos == 0, part).otherwise(
                    part.withField("gap", chunks[pos])
                )
                return when(pos + 1 == size(chunks), tail).otherwise(
                    _part(*(chunks[pos + i] for i in range(3)))
                )

            return transform(sequence(lit(0), size(chunks) - 1, lit(2)), build_part)

        subparts = _bind_once(
            _bind_once(concat(lit("~"), md5(part["gap"])), split_gap), build_parts
        )
        if not keywords:
            return subparts
        has_keyword = _bind_once(
            lower(part["gap"]), lambda lowered: any_of(map(lowered.contains, keywords))
        )
        return when(has_keyword, subparts).otherwise(array(part))

    return flatten(transform(parts, split_part))


def _extract_candidates(text: Column) -> Column:
    """Split text into parts, each with a `gap` of preceding text, a candidate `value` and `before`/`after` context.

    The last part holds the trailing text and has a null value.
    """
    parts = when(
        text.isNotNull(), array(_part(text, lit(None).cast("string"), lit("")))
    )
    for pattern in _PATTERNS:
        parts = _split_on_pattern(parts, *pattern)
    return parts


@dataclass(frozen=True)
class SecretModel:
    """A random forest classifier for secret candidates.

    A candidate is a secret if its mean tree score, or that of a candidate nested in it, is at least `threshold`.
    """

    trees: Sequence[Split | float]
    dictionary: Sequence[str] = DICTIONARY
    threshold: float = 0.5

    def _scan(
        self, documents: DataFrame, passthrough: Column, path: str | None
    ) -> DataFrame:
        """Split each text into `parts` of `gap`, candidate `value` and `score`. The last part has only a gap."""
        text = col("text").cast("string")
        path_col = coalesce(col(path).cast("string") if path else lit(None), lit(""))
        # The explode stops Catalyst from inlining the regex scans into every expression that references them.
        parts = explode(array(_extract_candidates(text))).alias("parts")
        df = documents.select(
            passthrough.alias("carried"), path_col.alias("path"), parts
        )

        def featurize(part: Column) -> Column:
            def add_outer_context(inner: Column) -> Column:
                fields = (
                    concat(part["before"], inner["gap"]),
                    inner["value"],
                    concat(inner["after"], part["after"]),
                )
                return _part(*fields)

            nested = F.filter(
                _extract_candidates(part["value"]),
                lambda inner: inner["value"] != part["value"],
            )
            findings = concat(array(part), transform(nested, add_outer_context))
            findings = transform(
                findings, lambda finding: finding.withField("path", col("path"))
            )
            features = transform(
                findings, lambda finding: _extract_features(finding, self.dictionary)
            )
            return struct(
                part["gap"].alias("gap"),
                part["value"].alias("value"),
                features.alias("features"),
            )

        df = df.select("carried", transform("parts", featurize).alias("parts"))
        score = f"if(p.value IS NULL, NULL, array_max(transform(p.features, f -> {forest_to_sql(self.trees, 'f')})))"
        return df.selectExpr(
            "carried",
            f"transform(parts, p -> struct(p.gap AS gap, p.value AS value, {score} AS score)) AS parts",
        )

    def find(self, documents: DataFrame, path: str | None = None) -> DataFrame:
        """Return one row per candidate: `doc_id`, `start` (0-based character offset), `value`, `score`, `is_secret`.

        `path` names the column holding each text's source path; null paths are treated as empty. Null texts, texts
        without candidates and empty inputs produce no rows. Findings from duplicate rows are deduplicated. Texts are
        never truncated, and other columns are ignored. A string under 16 characters is a candidate only after a secret
        keyword, username or issuer prefix, since nothing else distinguishes it from an identifier.
        """
        doc_key = struct(
            "doc_id", xxhash64("text", *filter(None, [path])).alias("text_hash")
        )
        parts = self._scan(documents, doc_key, path).select(
            "carried.*", posexplode("parts").alias("place", "part")
        )
        candidates = parts.select(
            "doc_id",
            "text_hash",
            "place",
            length("part.gap").alias("gap"),
            "part.value",
            "part.score",
        )
        candidates = (
            candidates.filter("value IS NOT NULL")
            .repartition("doc_id", "text_hash")
            .distinct()
        )
        end = F.sum(col("gap") + length("value")).over(
            Window.partitionBy("doc_id", "text_hash").orderBy("place")
        )
        is_secret = (col("score") >= self.threshold).alias("is_secret")
        return candidates.select(
            "doc_id",
            (end - length("value")).alias("start"),
            "value",
            "score",
            is_secret,
        )

    def redact(
        self, documents: DataFrame, path: str | None = None, mask: str = "[SECRET]"
    ) -> DataFrame:
        """Replace each secret in `text` with `mask`, preserving all rows and columns. Requires no shuffle."""

        def redact_part(part: Column) -> Column:
            return concat_ws(
                "",
                part["gap"],
                when(part["score"] >= self.threshold, mask).otherwise(part["value"]),
            )

        scored = self._scan(documents, struct(documents["*"]), path)
        redacted_text = array_join(transform("parts", redact_part), "")
        return scored.select(
            *(
                (redacted_text if name == "text" else col("carried")[name]).alias(name)
                for name in documents.columns
            )
        )


def train_secret_model(
    findings: DataFrame,
    *,
    max_examples: int = 50_000,
    trees: int = 24,
    depth: int = 9,
    dictionary: Sequence[str] = DICTIONARY,
) -> SecretModel:
    """Train a model on labelled findings with columns `value`, `before`, `after`, `path` and `is_secret`.

    At most `max_examples` distinct findings are sampled by hash. Rows with a null value or label are dropped, and
    other nulls become empty strings. With no training examples, the model classifies every candidate as a secret.
    """
    texts = [
        coalesce(col(name), lit("")).alias(name)
        for name in ("value", "before", "after", "path")
    ]
    df = findings.dropna(subset=["value", "is_secret"]).select(
        *texts, col("is_secret").cast("int").alias("label")
    )
    df = df.withColumns(
        {
            "before": right("before", lit(_CONTEXT_CHARS)),
            "after": left("after", lit(_CONTEXT_CHARS)),
        }
    )
    sample = df.distinct().orderBy(xxhash64(*df.columns)).limit(max_examples)
    examples = sample.select(
        "label",
        _extract_features(struct("value", "before", "after", "path"), dictionary).alias(
            "features"
        ),
    )
    examples = materialize(examples.select("label", "features.*"))
    return SecretModel(
        [1.0] if examples.isEmpty() else train_forest(examples, FEATURES, trees, depth),
        dictionary,
    )
