"""Near-duplicate removal with a MinHash LSH forest.

1. Compute MinHash signatures in a single pass and deduplicate texts with identical shingle sets.
2. Generate candidate pairs with the forest, verify them on the full shingle sets and compute connected components.
3. In dense regions, verify only the nearest neighbours. If such a region still spans several
   components, exact prefix filtering finds the remaining edges, so the limit does not reduce recall.

Pairs that are already connected are never enumerated, so a cluster of a million near duplicates costs a few
comparisons per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    expr,
    greatest,
    least,
    md5,
    row_number,
    struct,
    to_json,
)

from tillhouse.llm.arrays import (
    make_binary_column,
    iter_chunks,
    make_list_column,
    to_utf8_bytes,
)
from tillhouse.llm.corpus import (
    broadcast_if_small,
    alias_passthrough_columns,
    eager_shuffle_cleanup,
    restore_passthrough_columns,
    text_or_empty,
    select_texts,
)
from tillhouse.llm.lsh_forest import LSHForest
from tillhouse.llm.shingles import (
    minhash_labels,
    set_digests,
    shingle_hashes,
    shingle_set,
)
from tillhouse.operators.graph import connected_components
from tillhouse.operators.keys import first_per_key, top_n_per_key
from tillhouse.workspace import pin, checkpoint_result

# Number of nearest neighbours to verify per document in dense regions before falling back to exact search.
CLOSEST_NEIGHBOURS = 2
EDGES_PER_TASK = 2_000_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Two documents match if the Jaccard similarity of their shingle sets (see :mod:`tillhouse.llm.shingles`)
    is at least ``threshold_pct`` percent. ``component_id`` is the smallest id in the connected component,
    and that document is marked ``kept``. Texts are never truncated.

    Null, empty and blank texts have no shingles and never match. Rows with a null id never match either;
    they are kept with a null component. Duplicate rows produce one output row. Different texts that share
    an id are treated as one document with the union of their matches.
    """

    def assign_components() -> DataFrame:
        signatures = pin(
            _compute_signatures(
                select_texts(docs), shingle_words, forest.signature_length
            )
        )
        is_eligible = expr("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_sets = pin(
            first_per_key(signatures.filter(is_eligible), ["set_digest"], ["doc_id"])
        )
        components = _find_duplicate_components(
            distinct_sets, select_texts(docs), shingle_words, threshold_pct, forest
        )
        set_components = _with_component(distinct_sets, components).select(
            "set_digest", "component"
        )
        eligible = (
            signatures.filter(is_eligible)
            .select("doc_id", "n_shingles", "set_digest")
            .join(set_components, "set_digest")
        )
        ineligible = signatures.filter(~is_eligible).selectExpr(
            "doc_id", "n_shingles", "doc_id AS component"
        )
        merged = _merge_by_doc_id(
            ineligible.filter("doc_id IS NOT NULL").unionByName(
                eligible.drop("set_digest")
            )
        )
        return (
            ineligible.filter("doc_id IS NULL")
            .unionByName(merged)
            .selectExpr(
                "doc_id",
                "n_shingles",
                "component AS component_id",
                "doc_id <=> component AS kept",
            )
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        return checkpoint_result(assign_components)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold_pct: int = 80,
    forest: LSHForest = LSHForest(),
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with all columns. Duplicate rows are returned once."""
    duplicate_ids = (
        find_near_duplicates(docs, shingle_words, threshold_pct, forest)
        .filter("NOT kept")
        .select("doc_id")
    )
    keyed = docs.select(
        *alias_passthrough_columns(docs),
        "doc_id",
        md5(text_or_empty()).alias("text_key"),
    )
    deduplicated = keyed.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    if not docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        deduplicated = first_per_key(
            deduplicated, ["doc_id", "text_key"], [md5(to_json(struct("*")))]
        )
    return deduplicated.select(restore_passthrough_columns(docs))


def _compute_signatures(
    texts: DataFrame, shingle_words: int, signature_length: int
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            hashes, counts = shingle_hashes(to_utf8_bytes(chunk["text"]), shingle_words)
            arrays = {
                "set_digest": set_digests(hashes, counts),
                "signature": minhash_labels(hashes, counts, signature_length),
            }
            columns = {
                name: make_binary_column(rows, np.full(len(rows), rows[0].nbytes))
                for name, rows in arrays.items()
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_shingles": counts, **columns}
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id long, n_shingles long, set_digest binary, signature binary",
    )


def _find_duplicate_components(
    distinct_sets: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold_pct: int,
    forest: LSHForest,
) -> DataFrame:
    """Return ``node`` and ``component`` for each distinct shingle set connected to one with a smaller id."""
    neighbours = pin(forest.neighbours(distinct_sets, threshold_pct))
    candidate_ids = broadcast_if_small(
        pin(neighbours.selectExpr("explode(array(doc_id, other)) AS doc_id").distinct())
    )
    verifier = _PairVerifier(
        pin(texts.join(candidate_ids, "doc_id", "left_semi").distinct()),
        shingle_words,
        threshold_pct,
    )

    pairs = pin(
        neighbours.filter("other IS NOT NULL")
        .groupBy(
            least("doc_id", "other").alias("one"),
            greatest("doc_id", "other").alias("other"),
        )
        .agg(F.sum("depth").alias("closeness"), F.min("crowded").alias("crowded"))
    )
    symmetric_pairs = pairs.filter("crowded").selectExpr(
        "stack(2, one, other, other, one) AS (one, other)", "closeness"
    )
    nearest = top_n_per_key(
        symmetric_pairs, ["one"], [desc("closeness"), "other"], CLOSEST_NEIGHBOURS
    )
    candidates = (
        pairs.filter("NOT crowded")
        .select("one", "other")
        .union(nearest.select("one", "other"))
    )
    components = verifier.extend(None, candidates)

    region_docs = pin(
        _with_component(
            neighbours.filter("region IS NOT NULL").select("doc_id", "region"),
            components,
        )
    )
    split_regions = pin(
        region_docs.groupBy("region")
        .agg(expr("min(component) < max(component) AS split"))
        .filter("split")
    )
    unresolved_ids = (
        region_docs.join(split_regions, "region", "left_semi")
        .select("doc_id")
        .distinct()
    )
    return verifier.complete(components, unresolved_ids)


def _merge_by_doc_id(df: DataFrame) -> DataFrame:
    """Aggregate to one row per ``doc_id``, merging any components that share an id."""
    aggregated = pin(
        df.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min("component").alias("component"),
            expr("min(component) < max(component) AS split"),
        )
    )
    multi_component_docs = aggregated.filter("split")
    if multi_component_docs.isEmpty():
        return aggregated.drop("split")
    merged_components = connected_components(
        df.join(multi_component_docs, "doc_id", "left_semi").select(
            "doc_id", "component"
        )
    )
    relabelled = aggregated.join(
        merged_components.toDF("component", "lowest"), "component", "left"
    )
    return relabelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(lowest, component) AS component"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the current ``component`` of each ``doc_id``, defaulting to the id itself."""
    joined = df.drop("component").join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    return joined.withColumn("component", coalesce("component", "doc_id"))


@dataclass(frozen=True)
class _PairVerifier:
    """Verifies candidate pairs by exact Jaccard similarity. ``texts`` must cover every candidate document."""

    texts: DataFrame
    shingle_words: int
    percent: int

    def extend(self, components: DataFrame | None, candidates: DataFrame) -> DataFrame:
        """Return the components after adding the (``one``, ``other``) pairs that meet the similarity threshold."""
        pairs = candidates.selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        ).distinct()
        if components is not None and (pairs := pin(pairs)).isEmpty():
            return components
        with_left_text = pairs.join(self.texts.toDF("one", "text"), "one")
        with_both_texts = with_left_text.join(
            self.texts.toDF("other", "other_text"), "other"
        )
        shingle_words = self.shingle_words
        threshold_pct = self.percent

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                text_pairs = zip(
                    to_utf8_bytes(chunk["text"]), to_utf8_bytes(chunk["other_text"])
                )
                is_match = [
                    _meets_jaccard_threshold(
                        shingle_set(one, shingle_words),
                        shingle_set(other, shingle_words),
                        threshold_pct,
                    )
                    for one, other in text_pairs
                ]
                yield chunk.select(["one", "other"]).filter(is_match)

        edges = pin(with_both_texts.mapInArrow(verify_pairs, "one long, other long"))
        if components is not None:
            edges = edges.union(components)
        # Contract each partition's edges into star graphs first, so the distributed algorithm needs fewer iterations.
        return connected_components(
            edges.mapInArrow(_contract_edges, "one long, other long")
        )

    def complete(self, components: DataFrame, doc_ids: DataFrame) -> DataFrame:
        """Return the components after adding all cross-component edges among ``doc_ids``, using prefix filtering.

        Under a global shingle ordering, two similar sets share a shingle in their prefixes (Xiao et al., "Efficient
        Similarity Joins for Near Duplicate Detection", 2008). Rare shingles sort first, so documents that only
        share boilerplate are never paired. Documents sharing a shingle are first compared with its leader, the most
        representative one. This usually merges them; only those outside its component are then compared with the rest.
        """
        postings = checkpoint_result(
            lambda: self._early_shingles(
                self.texts.join(doc_ids, "doc_id", "left_semi")
            )
        )
        for compare_all in (False, True):
            if postings.isEmpty():
                break
            postings = pin(self._contested(pin(_with_component(postings, components))))
            unmerged = postings.filter("component != leader.component")
            targets = (
                postings if compare_all else postings.filter("doc_id = leader.doc_id")
            )
            join_condition = f"""one.shingle = other.shingle AND one.component != other.component AND
                {100 + self.percent} * least(one.rest, other.rest) >= {self.percent} * (one.size + other.size)"""
            candidates = unmerged.alias("one").join(
                targets.alias("other"), expr(join_condition)
            )
            components = self.extend(
                components,
                candidates.selectExpr("one.doc_id AS one", "other.doc_id AS other"),
            )
            postings = postings.drop("leader")
        return components

    def _early_shingles(self, texts: DataFrame) -> DataFrame:
        """Return each set's shared prefix shingles: those with enough remaining (``rest``) to meet the threshold."""
        shingle_words = self.shingle_words

        def hash_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                hashes, counts = shingle_hashes(
                    to_utf8_bytes(chunk["text"]), shingle_words
                )
                shingles = make_list_column(hashes.view(np.int64), counts)
                yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingles})

        shingle_sets = pin(
            texts.mapInArrow(hash_shingles, "doc_id long, shingles array<long>")
        )
        postings = shingle_sets.selectExpr(
            "doc_id", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
        )
        shared_shingles = pin(postings.groupBy("shingle").count().filter("count > 1"))
        frequency_window = Window.partitionBy("doc_id", "size").orderBy(
            desc("count"), "shingle"
        )
        ranked = postings.join(shared_shingles, "shingle").withColumn(
            "rest", row_number().over(frequency_window).cast("long")
        )
        return ranked.filter(f"100 * rest >= {self.percent} * size").drop("count")

    def _contested(self, postings: DataFrame) -> DataFrame:
        """Return the postings that could still connect two components, each with its shingle's ``leader``."""
        shingle_stats = postings.groupBy("shingle").agg(
            expr("max(struct(rest / size AS typical, doc_id, component)) AS leader"),
            expr("min(component) < max(component) AS split"),
            F.min("size").alias("least_size"),
        )
        cross_component = postings.join(
            pin(shingle_stats.filter("split").drop("split")), "shingle"
        )
        positional_filter = (
            f"{100 + self.percent} * rest >= {self.percent} * (size + least_size)"
        )
        return cross_component.filter(positional_filter).drop("least_size")


def _meets_jaccard_threshold(one: set, other: set, threshold_pct: int) -> bool:
    overlap = len(one & other)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(one) + len(other) - overlap
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges in bounded chunks, mapping each node to the smallest node reachable in its chunk."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_TASK:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [edges["one"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.record_batch({"one": nodes, "other": nodes[roots]})
