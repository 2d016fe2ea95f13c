"""Remove boilerplate lines, including those with variable fields, using log template mining.

Each line is routed through a fixed-depth parse tree: first by token count, then by each leading token,
with tokens that contain a digit masked as ``<*>`` (He et al., "Drain", 2017). Within a leaf, tokens that
are much rarer at their position than most of their line's tokens are also treated as variable, so that::

    Posted by ann in the travel forum on 3 May
    Posted by bo in the cooking forum on 19 May

both become ``Posted by <*> in the <*> forum on <*> May``. Templates that recur in many documents are removed.

Token frequencies per position come from aggregation rather than sequential line comparison, so the result
is independent of row order and leaves can be any size. Lines are shuffled once, by leaf, and an unskewed
leaf is counted within a single task. Only skewed leaves are aggregated across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    md5,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    trim,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import (
    broadcast_if_small,
    alias_passthrough_columns,
    eager_shuffle_cleanup,
    restore_passthrough_columns,
    select_texts,
)
from tillhouse.session import get_shuffle_partitions
from tillhouse.workspace import pin, checkpoint_result

WILDCARD = "<*>"

# A token is variable if it is at least this many times rarer than most tokens in its line.
RARITY_FACTOR = 2

# A leaf above either threshold is skewed and is counted in shards of this size. This does not affect the result.
SKEW_LINE_THRESHOLD = 1000
SKEW_TOKEN_THRESHOLD = 1_000_000


@dataclass(frozen=True)
class TemplateTree:
    """Parse tree settings and thresholds for recurring templates.

    ``leading_tokens`` is the tree depth below the token count level. ``similarity`` is the minimum fraction
    of a line's tokens that stay fixed, apart from digit masking. A template is recurring if it appears in at least
    ``min_documents`` distinct texts; exact duplicates count once, since they are no evidence of boilerplate.
    A template with at least ``long_tokens`` fixed tokens is unlikely to repeat by chance, so two texts are enough.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 10
    long_tokens: int = 10


def find_boilerplate(docs: DataFrame, tree: TemplateTree = TemplateTree()) -> DataFrame:
    """Return lines with a recurring template: ``text_key`` (the text's MD5), zero-based ``line_no``, ``template``,
    ``n_documents`` and ``is_first``, which flags lines from the smallest ``doc_id`` containing the template.

    Lines are split on line feeds and tokens on whitespace. Lines with no fixed token, such as blank
    lines and rows of numbers, have no template and are never boilerplate.
    """

    def find_recurring_lines() -> DataFrame:
        texts = select_texts(docs).withColumn("text_key", _text_key())
        num_shards = expr(
            f"ceil(greatest(count(*) / {SKEW_LINE_THRESHOLD}, sum(n_tokens) / {SKEW_TOKEN_THRESHOLD})) AS n_shards"
        )
        skewed_leaves = pin(
            _parse_lines(texts, tree)
            .groupBy("leaf")
            .agg(num_shards)
            .filter("n_shards > 1")
        )
        lines = _parse_lines(_deduplicate_hot_texts(texts), tree)
        local_counts = pin(
            _count_tokens_locally(
                _partition_candidate_lines(lines, skewed_leaves, tree), tree
            )
        )
        templates = local_counts.select("occurrences", "template")
        if not skewed_leaves.isEmpty():
            templates = templates.unionByName(
                checkpoint_result(
                    lambda: _build_skewed_leaf_templates(local_counts, tree)
                )
            )
        templated_lines = templates.filter("template IS NOT NULL").selectExpr(
            "inline(occurrences)", "template"
        )
        is_long = (
            size(array_remove(split("template", " "), WILDCARD)) >= tree.long_tokens
        )
        recurring_templates = pin(
            templated_lines.groupBy("template", "text_key")
            .agg(F.min("doc_id").alias("doc_id"))
            .groupBy("template")
            .agg(
                count("*").alias("n_documents"),
                expr("min(struct(doc_id IS NULL, doc_id, text_key)).text_key AS first"),
            )
            .filter(
                (col("n_documents") >= tree.min_documents)
                | (col("n_documents") > 1) & is_long
            )
        )
        return templated_lines.join(recurring_templates, "template").selectExpr(
            "text_key",
            "line_no",
            "template",
            "n_documents",
            "text_key = first AS is_first",
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        return checkpoint_result(find_recurring_lines)


def drop_boilerplate(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the lines found by :func:`find_boilerplate` from ``text``, preserving all rows and columns.

    With ``keep_first``, each template is kept in the smallest ``doc_id`` containing it and in exact duplicates of
    that text, so nothing is removed from the corpus entirely. A long template found in fewer than
    ``min_documents`` texts is always kept there. ``count_as`` names a column to add or replace with the
    number of lines dropped.

    Null and empty texts are unchanged, and a text may become empty. Texts of any length are parsed in full.
    Identical texts always produce identical results, so duplicate rows are preserved and ids may be null or non-unique.
    """
    boilerplate = find_boilerplate(docs, tree)
    lines_to_drop = boilerplate.filter(
        "NOT is_first"
        if keep_first
        else f"NOT is_first OR n_documents >= {tree.min_documents}"
    )
    drops_by_text = pin(
        lines_to_drop.groupBy("text_key").agg(collect_list("line_no").alias("doomed"))
    )
    joined_docs = docs.select(
        *alias_passthrough_columns(docs), "text", _text_key().alias("text_key")
    ).join(drops_by_text, "text_key", "left")
    # Bind the lines to a lambda variable so the text is split once rather than once per line.
    cleaned_text = expr(
        r"""IF(doomed IS NULL, text, transform(array(split(text, '\n')), lines -> array_join(
            transform(array_except(sequence(0, size(lines) - 1), doomed), line_no -> lines[line_no]), '\n'))[0])"""
    )
    count_cols = (
        {count_as: expr("bigint(coalesce(array_size(doomed), 0))")} if count_as else {}
    )
    return joined_docs.select(
        restore_passthrough_columns(docs, {"text": cleaned_text, **count_cols})
    )


def _text_key() -> Column:
    return unhex(md5(col("text").cast("string")))


def _deduplicate_hot_texts(texts: DataFrame) -> DataFrame:
    """Keep only the smallest id of each heavily duplicated text.

    Duplicates hash to the same shard so that they count once, which would let a hot text skew that shard.
    """
    text_counts = texts.groupBy("text_key").agg(
        count("*").alias("n_copies"), F.min("doc_id").alias("first_id")
    )
    flagged = texts.join(
        broadcast_if_small(
            pin(text_counts.filter(f"n_copies > {SKEW_LINE_THRESHOLD}"))
        ),
        "text_key",
        "left",
    )
    return flagged.filter("n_copies IS NULL OR doc_id <=> first_id").select(
        texts.columns
    )


def _contains_any(line: Column, substrings: Iterable[str]) -> Column:
    """Check for any of ``substrings``. This is several times faster than the regex it lets most lines skip."""
    return reduce(or_, map(line.contains, substrings))


def _normalize_whitespace(line: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim the line."""
    return trim(
        when(
            _contains_any(line, ["  ", *"\t\v\f\r"]), regexp_replace(line, r"\s+", " ")
        ).otherwise(line)
    )


def _mask_digit_tokens(line: Column) -> Column:
    """Replace each token containing a digit with ``<*>``. Expects the output of :func:`_normalize_whitespace`."""
    masked = regexp_replace(line, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD)
    return when(_contains_any(line, digits), masked).otherwise(line)


def _parse_lines(texts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Explode texts into whitespace-normalized lines with ``n_tokens`` and ``leaf``, a hash of the parse tree path."""
    lines = texts.select(
        "doc_id", "text_key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    n_tokens = expr(
        "IF(line = '', 0, octet_length(line) - octet_length(replace(line, ' ', '')) + 1)"
    )
    normalized = lines.withColumn(
        "line", _normalize_whitespace(col("line"))
    ).withColumn("n_tokens", n_tokens)
    prefix = _mask_digit_tokens(substring_index("line", " ", tree.leading_tokens))
    return normalized.withColumn("leaf", xxhash64("n_tokens", prefix))


def _partition_candidate_lines(
    lines: DataFrame, skewed_leaves: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return the masked lines that could recur, partitioned by ``leaf`` and ``shard``. Only skewed leaves are sharded.

    Identical lines within a leaf or shard are grouped into one row with a ``line_id`` and a list of ``occurrences``.
    """
    shard = pmod(F.hash("text_key", "line_no"), col("n_shards"))
    sharded = lines.join(broadcast_if_small(skewed_leaves), "leaf", "left").select(
        *lines.columns, shard.alias("shard")
    )
    # Lines are much larger once tokenized, so AQE must not coalesce these partitions based on shuffle size.
    partitioned = sharded.repartition(
        get_shuffle_partitions(lines.sparkSession), "leaf", "shard"
    )
    # A template cannot be more frequent than its leaf, so most prose can be filtered out early.
    leaf_window = Window.partitionBy("leaf", "shard")
    text_hash = when(col("n_tokens") >= tree.long_tokens, xxhash64("text_key"))
    is_candidate = (count("*").over(leaf_window) >= tree.min_documents) | (
        F.min(text_hash).over(leaf_window) < F.max(text_hash).over(leaf_window)
    )
    return (
        partitioned.withColumn("is_busy", is_candidate)
        .filter("is_busy OR shard IS NOT NULL")
        .groupBy("leaf", "shard", "text_key", "line_no", "n_tokens", "line")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("leaf", "shard", "n_tokens", "line")
        .agg(collect_list(struct("text_key", "line_no", "doc_id")).alias("occurrences"))
        .withColumns(
            {
                "line": _mask_digit_tokens(col("line")),
                "line_id": monotonically_increasing_id(),
            }
        )
    )


def _has_min_support(tree: TemplateTree) -> Column:
    """Check whether a token has enough ``support`` to be a fixed part of a recurring template."""
    return expr(
        f"support >= {tree.min_documents} OR n_tokens >= {tree.long_tokens} AND support > 1"
    )


def _count_tokens_locally(candidate_lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Count tokens from :func:`_partition_candidate_lines` without a shuffle, adding ``template`` for unskewed leaves.

    Rows in skewed leaves keep ``line`` instead. Their ``counts`` list each token once per shard, with its support.
    """
    key_cols = ["line_id", "leaf", "shard", "n_tokens"]
    # Attach the full line to its first token only, to avoid copying it for every token.
    exploded = candidate_lines.selectExpr(
        *key_cols,
        "size(occurrences) AS weight",
        "split(line, ' ') AS token",
        "array(struct(line, occurrences)) AS whole",
    ).select(
        *key_cols,
        "weight",
        posexplode(arrays_zip("token", "whole")).alias("place", "piece"),
    )
    tokens = exploded.selectExpr(
        *key_cols,
        "weight",
        "place",
        "piece.whole",
        "xxhash64(leaf, place, piece.token) AS slot",
    )
    slot_window = Window.partitionBy("slot", "leaf", "shard")
    is_unsharded = col("shard").isNull()
    should_collect = when(is_unsharded, _has_min_support(tree)).otherwise(
        col("line_id") == col("first_id")
    )
    line_supports = (
        tokens.withColumns(
            {
                "support": F.sum("weight").over(slot_window),
                "first_id": F.min("line_id").over(slot_window),
            }
        )
        .filter(should_collect | (col("place") == 0))
        .groupBy(*key_cols)
        .agg(
            first("whole", ignorenulls=True).alias("whole"),
            collect_list(
                when(should_collect, struct("support", "place", "slot"))
            ).alias("supports"),
        )
        .filter(f"shard IS NOT NULL OR size(supports) >= {tree.similarity} * n_tokens")
        .select(
            *key_cols,
            "whole.*",
            "supports",
            when(~is_unsharded, col("supports")).alias("counts"),
        )
        .withColumn("supports", when(is_unsharded, col("supports")))
    )
    return _with_template(line_supports, tree).withColumn(
        "line", when(~is_unsharded, col("line"))
    )


def _build_skewed_leaf_templates(
    local_counts: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Sum token counts across shards and return the ``occurrences`` and ``template`` of each line in a skewed leaf.

    Most tokens are the most frequent at their position. Those are joined per leaf; only the rest need a per-token join.
    """
    lines = local_counts.filter("shard IS NOT NULL")
    frequent_tokens = pin(
        lines.selectExpr("leaf", "n_tokens", "inline(counts)")
        .groupBy("leaf", "n_tokens", "place", "slot")
        .agg(F.sum("support").alias("support"))
        .filter(_has_min_support(tree))
    )
    top_per_position = frequent_tokens.groupBy("leaf", "place").agg(
        expr("max(struct(support, place, slot)) AS top")
    )
    top_tokens = pin(
        top_per_position.groupBy("leaf").agg(collect_list("top").alias("commonest"))
    )
    matched_lines = pin(
        lines.join(top_tokens, "leaf")
        .withColumn(
            "slots",
            expr(
                "transform(split(line, ' '), (token, place) -> xxhash64(leaf, place, token))"
            ),
        )
        .withColumn(
            "usual", expr("filter(commonest, top -> get(slots, top.place) = top.slot)")
        )
        .selectExpr(
            "line_id",
            "line",
            "occurrences",
            "usual",
            "array_except(slots, usual.slot) AS others",
        )
    )
    remaining_supports = (
        matched_lines.select("line_id", explode("others").alias("slot"))
        .join(frequent_tokens, "slot")
        .groupBy("line_id")
        .agg(expr("collect_list(struct(support, place, slot)) AS unusual"))
    )
    line_supports = matched_lines.join(
        remaining_supports, "line_id", "left"
    ).selectExpr(
        "occurrences", "line", "concat(usual, coalesce(unusual, array())) AS supports"
    )
    return _with_template(line_supports, tree).drop("line")


def _with_template(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Derive each line's ``template`` from the ``supports`` of its frequent tokens; null if it has no fixed token."""
    passthrough_cols = lines.drop("supports").columns
    tokenized = lines.withColumns(
        {"tokens": split("line", " "), "supports": sort_array("supports", asc=False)}
    )
    baseline_support = (
        f"get(supports, int(ceil({tree.similarity} * size(tokens))) - 1).support"
    )
    min_support = tree.min_documents
    # In a frequent line only frequent tokens are fixed, so a field's most common value does not split the template.
    is_fixed = f"{RARITY_FACTOR} * token.support > {baseline_support} AND token.support >= IF({baseline_support} < {min_support}, 0, {min_support})"
    with_fixed_positions = tokenized.selectExpr(
        *passthrough_cols,
        "tokens",
        f"filter(supports, token -> {is_fixed}).place AS fixed",
    )
    template = expr(f"""array_join(sort_array(concat(
            transform(fixed, place -> struct(place AS place, tokens[place] AS token)),
            transform(array_except(sequence(0, size(tokens) - 1), fixed),
                place -> struct(place AS place, '{WILDCARD}' AS token))
        )).token, ' ')""")
    has_literal_token = (
        f"exists(fixed, place -> tokens[place] NOT IN ('', '{WILDCARD}'))"
    )
    # Avoid a filter here: predicate pushdown would re-split the line for each of its tokens.
    return with_fixed_positions.select(
        *passthrough_cols, when(expr(has_literal_token), template).alias("template")
    )
