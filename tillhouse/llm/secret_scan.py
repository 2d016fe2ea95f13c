"""Secret detection with a high-recall regex and a random forest that filters out false positives.

Any long run of key-like characters is a *candidate*. Most are harmless: long words, checksums, identifiers,
placeholders. A random forest is trained on manually labelled candidates to classify them by length,
character class transitions, dictionary word coverage, document path and surrounding words.

The forest is fitted to a bounded sample with Spark ML. Its trees are then compiled into one SQL expression,
so the scan uses only built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import text_or_empty
from tillhouse.workspace import pin, releasing_pins

# Matches runs of the characters used in hexadecimal, Base64 and URL-safe Base64 keys.
CANDIDATE_PATTERN = r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+(?:={1,2}(?![\w\"']))?"
CHARACTER_CLASSES = ("a-z", "A-Z", "0-9")
CONTEXT_CHARS = 48
WORDS_BEFORE, WORDS_AFTER = 3, 2
SHORTEST_WORD, LONGEST_WORD = 3, 8

_CONTEXT_TOKEN_PATTERN = r"\p{L}+|[=:\x22\x27]"


@dataclass(frozen=True)
class SecretModel:
    """Decision trees as SQL over the ``features`` array, with the vocabularies used for feature extraction."""

    dictionary: tuple[str, ...]
    cues: tuple[str, ...]
    trees: tuple[str, ...] = ()

    def features(self, candidates: DataFrame) -> DataFrame:
        """Add a ``features`` column computed from ``value``, ``before``, ``after`` and ``path``."""
        value = text_or_empty("value")
        length = greatest(F.length("value"), lit(1))

        def match_rate(pattern: str) -> Column:
            return regexp_count(value, lit(pattern)) / length

        transition_rates = [
            match_rate(f"[{char_class}](?=[^{char_class}])")
            for char_class in CHARACTER_CLASSES
        ]
        class_ratios = [
            F.length(regexp_replace(value, f"[^{char_class}]+", "")) / length
            for char_class in CHARACTER_CLASSES
        ]
        value_features = array(
            length.cast("double"),
            *transition_rates,
            match_rate(r"(.)(?=\1)"),
            *class_ratios,
            self._covered(value) / length,
        )
        context_vocab = lit(list(self.cues)).cast("array<string>")
        # Bind the context tokens to a lambda variable so they are extracted once rather than once per feature.
        context_features = transform(
            array(_extract_context_tokens()),
            lambda tokens: transform(
                context_vocab, lambda token: array_contains(tokens, token)
            ),
        )
        return candidates.withColumn(
            "features",
            concat(value_features, context_features[0].cast("array<double>")),
        )

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of trees that classify the candidate as a secret."""
        votes_sql = (
            f"transform(array(features), features -> {' + '.join(self.trees)})[0]"
        )
        return (
            self.features(candidates)
            .withColumn("score", expr(votes_sql) / len(self.trees))
            .drop("features")
        )

    def _covered(self, value: Column) -> Column:
        """Count the characters in the ``value`` column that are covered by dictionary words."""
        dictionary_sql = ", ".join(f"'{word}'" for word in self.dictionary) or "''"
        # Extract all suffixes in one pass, since each substring() call would rescan a long value from the start.
        suffixes = rf"regexp_extract_all(lower(coalesce(value, '')), '(?=(.{{1,{LONGEST_WORD}}}))', 1)"
        is_word = f"size <= length(rest) AND left(rest, size) IN ({dictionary_sql})"
        longest_match = f"array_max(filter(sequence({SHORTEST_WORD}, {LONGEST_WORD}), size -> {is_word}))"
        return expr(f"""aggregate(
                transform({suffixes}, rest -> coalesce({longest_match}, 0)),
                named_struct('covered', 0, 'ahead', 0),
                (so_far, word) -> named_struct(
                    'covered', so_far.covered + int(greatest(word, so_far.ahead) > 0),
                    'ahead', greatest(word, so_far.ahead) - 1),
                so_far -> so_far.covered)""")


def find_common_words(docs: DataFrame, max_words: int = 2000) -> list[str]:
    """Return the ``max_words`` most frequent short words (a-z only), for use when no dictionary is available."""
    words = docs.select(explode(split(text_or_empty(), " ")).alias("word"))
    counts = (
        words.filter(octet_length("word").between(SHORTEST_WORD, LONGEST_WORD))
        .groupBy("word")
        .count()
    )
    # Referencing the count prevents predicate pushdown below the aggregation, so the regex runs once per distinct word.
    lowercase_words = counts.filter(
        when(col("count") > 0, col("word").rlike(r"\A[a-z]+\z"))
    )
    return [
        row.word
        for row in lowercase_words.orderBy(desc("count"), "word")
        .limit(max_words)
        .collect()
    ]


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return each candidate's ``doc_id``, ``path``, ``start``, ``end``, ``value`` and context (``before``, ``after``).

    Offsets are zero-based character positions with an exclusive end. Texts are never truncated.
    Null and empty texts have no candidates, null ids and paths are preserved, and duplicate rows are reported once.
    """
    texts = docs.select(
        "doc_id",
        col(path_col).cast("string").alias("path"),
        text_or_empty().alias("text"),
    )
    # Bind both arrays to lambda variables so each is computed once. gaps[i] is the text before match i.
    matches = expr(
        f"""transform(array(regexp_extract_all(text, pattern, 0)), found -> IF(size(found) = 0, NULL,
            transform(array(split(text, pattern)), gaps -> transform(found, (value, number) -> named_struct(
                'number', number,
                'value', value,
                'advance', length(gaps[number]) + length(value),
                'before', right(gaps[number], {CONTEXT_CHARS}),
                'after', left(gaps[number + 1], {CONTEXT_CHARS}))))[0]))[0]"""
    )
    keyed = texts.withColumns(
        {"pattern": lit(CANDIDATE_PATTERN), "text_key": xxhash64("text")}
    )
    key_cols = ["doc_id", "path", "text_key"]
    candidates = (
        keyed.select(*key_cols, inline(matches)).repartition(*key_cols).distinct()
    )
    end_offset = F.sum("advance").over(
        Window.partitionBy(*key_cols)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return candidates.withColumn("end", end_offset).selectExpr(
        "doc_id",
        "path",
        "end - length(value) AS start",
        "end",
        "value",
        "before",
        "after",
    )


def train_secret_model(
    candidates: DataFrame,
    dictionary: Sequence[str],
    max_examples: int = 20_000,
    max_context_tokens: int = 64,
    num_trees: int = 25,
    max_depth: int = 10,
) -> SecretModel:
    """Train a classifier on rows of ``value``, ``before``, ``after``, ``path`` and the label ``is_secret``.

    The forest is fitted to a random sample of at most ``max_examples`` distinct rows. Its context features are
    the ``max_context_tokens`` neighbouring words and path tokens whose counts differ most between the classes.
    Only ``dictionary`` words of 3 to 8 ASCII letters are used.

    Rows with a null label are excluded, and other nulls are treated as empty strings. With no negative
    examples, the model classifies every candidate as a secret.
    """
    words = sorted(
        {
            word
            for word in map(str.lower, dictionary)
            if re.fullmatch(f"[a-z]{{{SHORTEST_WORD},{LONGEST_WORD}}}", word)
        }
    )
    input_cols = ["value", "before", "after", "path"]
    labelled = candidates.selectExpr(
        *input_cols, "int(boolean(is_secret)) AS label"
    ).dropna(subset="label")
    with releasing_pins():
        sample = pin(
            labelled.distinct()
            .orderBy(xxhash64(*input_cols, "label"))
            .limit(max_examples)
        )
        positive_rate = sample.agg(avg("label")).first()[0]
        if positive_rate in (None, 0, 1):
            return SecretModel((), (), ("0D" if positive_rate == 0 else "1D",))
        token_scores = (
            sample.select("label", explode(_extract_context_tokens()).alias("cue"))
            .groupBy("cue")
            .agg(
                (
                    F.abs(F.sum("label") - positive_rate * count("*"))
                    / sqrt(count("*"))
                ).alias("evidence")
            )
        )
        top_tokens = (
            token_scores.orderBy(desc("evidence"), "cue")
            .limit(max_context_tokens)
            .collect()
        )
        model = SecretModel(tuple(words), tuple(row.cue for row in top_tokens))
        examples = pin(model.features(sample).select("label", "features"))
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            minInstancesPerNode=2,
            seed=0,
        )
        forest = classifier.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
    return replace(
        model, trees=tuple(tree_to_sql(tree.toDebugString) for tree in forest.trees)
    )


def tree_to_sql(debug_string: str) -> str:
    """Convert the ``toDebugString`` of a decision tree over continuous features to a SQL prediction expression."""
    lines = iter(debug_string.splitlines()[1:])

    def parse_subtree() -> str:
        line = next(lines).strip()
        if line.startswith("Predict"):
            return f"{line.split()[-1]}D"
        feature, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left = parse_subtree()
        _ = next(lines)
        right = parse_subtree()
        return f"IF(features[{feature}] <= {threshold}D, {left}, {right})"

    return parse_subtree()


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each candidate from :func:`find_candidates`, redacting its value in the output.

    Returns ``doc_id``, ``path``, ``start``, ``end``, ``preview`` (the first four characters),
    ``value_sha256``, ``score`` and ``is_secret`` (true if ``score >= threshold``).
    """
    return model.score(find_candidates(docs, path_col)).selectExpr(
        "doc_id",
        "path",
        "start",
        "end",
        "left(value, 4) AS preview",
        "sha2(value, 256) AS value_sha256",
        "score",
        f"score >= {threshold}D AS is_secret",
    )


def _extract_context_tokens() -> Column:
    """Return a candidate's neighbouring words, punctuation and path tokens, each prefixed with its source column."""

    def tokenize_with_prefix(column: str, pattern: str) -> Column:
        tokens = regexp_extract_all(lower(text_or_empty(column)), lit(pattern), 0)
        return transform(tokens, lambda token: concat(lit(f"{column} "), token))

    before = F.slice(
        reverse(tokenize_with_prefix("before", _CONTEXT_TOKEN_PATTERN)), 1, WORDS_BEFORE
    )
    after = F.slice(
        tokenize_with_prefix("after", _CONTEXT_TOKEN_PATTERN), 1, WORDS_AFTER
    )
    return array_distinct(
        concat(before, after, tokenize_with_prefix("path", r"\p{L}+"))
    )
