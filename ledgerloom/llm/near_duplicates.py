"""Near-duplicate document clustering with ProbMinHash, LSH banding, exact verification and connected components.

Exact duplicates are collapsed into one node up front. A single LSH bucket may hold a third of the corpus, so
candidate pairs are generated in stages instead of by all-pairs comparison:

1. Verify each text against its bucket's pivot, the text with the lowest total weight. This resolves buckets of size
   two and buckets in which every text matches the pivot.
2. Apply a prefix filter to the texts in unresolved buckets. Two texts can overlap only in their suffixes (the ``tail``
   column), the shingles from their rarest shared one onwards, which gives an upper bound on their similarity. This
   prunes texts that only share a passage or are heavily edited. Verify the rest against the text whose suffix holds
   the largest fraction of its weight.
3. Compare texts that pass the bound but are still in different clusters using a 1,024-bit sketch of a longer
   signature, and verify them only if the sketches are close. When few clusters share a shingle, compare all of them.
4. When many clusters share a shingle, as with templated texts, the prefix filter is not selective. Compare those texts
   only within their LSH buckets, repeatedly splitting oversized buckets on additional signature bits.

Every edge is verified on the full texts, and bucket sizes are not capped. Skewed joins on hot buckets and shingles
have a materialised table on the other side, which lets adaptive query execution split the skewed partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    md5,
    min_by,
    row_number,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from ledgerloom.llm.batches import chunks, to_list_array, per_text, to_struct_array
from ledgerloom.llm.bucket_pairs import (
    SKETCH_BITS,
    find_multi_component_buckets,
    find_cross_component_pairs,
    passes_sketch_filter,
    split_oversized_buckets,
)
from ledgerloom.llm.columns import document_key, sanitize_text
from ledgerloom.llm.corpus import drop_documents, keep_documents
from ledgerloom.llm.probminhash import (
    WeightedShingles,
    band_hashes,
    bit_sketches,
    probability_jaccard,
    signatures,
)
from ledgerloom.operators.components import with_component
from ledgerloom.sources.scratch import materialise

# Tolerance for floating-point summation error when a similarity is exactly at the threshold.
_EPSILON = 1e-9
# Suffix statistics: shingle count and fraction of the text's weight, where share = shingles * unit + repeats.
_TAIL_FIELDS = ("shingles", "share", "unit", "repeats")
# Long signatures use a lot of memory per text, so they are computed in small chunks.
_SKETCH_CHUNK_BYTES = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** rows) ** bands. With the defaults, that is 5 in
    100,000 at the threshold and 2 in 10 billion at 0.9. A bucket is oversized if more than ``max_outsiders`` of its
    texts are outside its largest cluster. Regardless of how often such buckets are split, the false negative rate at
    the threshold is about 1 in 10,000 pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows: int = 5
    max_outsiders: int = 64

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows, self.max_outsiders) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes positive."
            )

    def allows(self, left_suffix_col: str, right_suffix_col: str) -> Column:
        """Return a predicate for whether two texts with these suffixes can reach the similarity threshold.

        If the shared shingles make up fractions a and b of the texts' weights, their similarity is at most
        1 / (1 / a + 1 / b - 1).
        """

        def max_overlap(suffix: str, other_suffix: str) -> Column:
            return expr(
                f"least({suffix}.share, {suffix}.repeats + {suffix}.unit * {other_suffix}.shingles)"
            )

        reciprocal_sum = 1 / max_overlap(
            left_suffix_col, right_suffix_col
        ) + 1 / max_overlap(right_suffix_col, left_suffix_col)
        return reciprocal_sum - 1 <= 1 / self.threshold + _EPSILON


def _node_id() -> Column:
    return unhex(md5(coalesce("text", lit("")))).alias("node")


def _compute_signatures(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialise each document's key (``doc``), text hash (``node``), total ``weight`` and LSH ``buckets``."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        shingles = WeightedShingles.of(texts, config.shingle_words)
        weights = shingles.totals()
        nonempty_rows = np.flatnonzero(weights)
        buckets = band_hashes(
            signatures(shingles, config.bands * config.rows)[nonempty_rows],
            config.bands,
        )
        return to_struct_array(
            weight=weights,
            buckets=to_list_array(
                buckets.ravel(), nonempty_rows.repeat(config.bands), len(texts)
            ),
        )

    signature = per_text(hash_batch, "weight double, buckets array<long>").alias(
        "signature"
    )
    signatures_df = docs_df.select(document_key().alias("doc"), _node_id(), signature)
    return materialise(signatures_df.select("doc", "node", "signature.*"))


def _with_pivots(
    members_df: DataFrame, group_col: str, order_by: Column, *extra_aggs: Column
) -> DataFrame:
    """Add each group's ``size``, ``pivot`` (first node by ``order_by``) and ``extra_aggs``, dropping singletons."""
    pivot = F.min(struct(order_by, "node"))["node"].alias("pivot")
    groups_df = members_df.groupBy(group_col).agg(
        F.count("*").alias("size"), pivot, *extra_aggs
    )
    return members_df.join(materialise(groups_df.filter("size > 1")), group_col)


def _tail_upper_bound() -> Column:
    """Aggregate suffixes by field-wise maximum. The bound is monotonic in each field, so it covers the whole group."""
    return struct(
        *(F.max(f"tail.{field}").alias(field) for field in _TAIL_FIELDS)
    ).alias("best")


def _verify(
    pairs_df: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Materialise the distinct (``node``, ``pivot``) pairs, excluding self-pairs, with an ``alike`` match flag."""

    def compute_similarities(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        shingles = WeightedShingles.of(encoded.dictionary, config.shingle_words)
        index_pairs = encoded.indices.to_numpy().reshape(2, -1).T.tolist()
        return pa.array(
            [
                probability_jaccard(shingles.of_text(i), shingles.of_text(j))
                for i, j in index_pairs
            ]
        )

    @arrow_udf("double")
    def exact_similarity_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for left_texts, right_texts in batches:
            for rows in chunks(left_texts, right_texts):
                yield compute_similarities(left_texts[rows], right_texts[rows])

    distinct_pairs_df = (
        pairs_df.filter("node != pivot").select("node", "pivot").distinct()
    )
    # The pivot key is skewed, so join on it first. The join on node then distributes the comparisons evenly.
    text_pairs_df = distinct_pairs_df.join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    ).join(texts, "node")
    is_match = exact_similarity_udf("text", "pivot_text") >= config.threshold - _EPSILON
    return materialise(text_pairs_df.select("node", "pivot", is_match.alias("alike")))


def _find_unresolved_nodes(buckets: DataFrame, verified_df: DataFrame) -> DataFrame:
    """Return the nodes in buckets of three or more where at least one text does not match the pivot."""
    unmatched_df = buckets.filter("size > 2").join(
        verified_df.filter("NOT alike"), ["node", "pivot"], "left_semi"
    )
    unresolved_buckets_df = materialise(unmatched_df.select("bucket").distinct())
    return (
        buckets.join(unresolved_buckets_df, "bucket", "left_semi")
        .select("node")
        .distinct()
    )


def _select_prefix_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``node``, ``shingle`` and ``tail`` for shingles that could be the rarest shared with a near duplicate."""

    def extract_shingles(chunk: pa.Array) -> pa.Array:
        shingles = WeightedShingles.of(chunk, config.shingle_words)
        entries = to_struct_array(
            shingle=shingles.hashes.view(np.int64), weight=shingles.weights
        )
        return to_struct_array(
            total=shingles.totals(),
            entries=to_list_array(entries, shingles.text, len(chunk)),
        )

    weighted_shingles = per_text(
        extract_shingles,
        "total double, entries array<struct<shingle long, weight double>>",
    ).alias("weighed")
    shingles_df = materialise(texts.select("node", weighted_shingles)).select(
        "node", "weighed.total", inline("weighed.entries")
    )
    # Shingles with a document frequency of 1 are rarer than any shared shingle, so they are never part of a suffix.
    doc_freq_df = materialise(
        shingles_df.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    freq_desc_window = Window.partitionBy("node").orderBy(desc("holders"), "shingle")
    count = row_number().over(freq_desc_window)
    weight = F.sum("weight").over(freq_desc_window)
    total = col("total")
    fields = zip(
        _TAIL_FIELDS,
        (count, weight / total, 1 / total, (weight - count) / total),
        strict=True,
    )
    suffix = struct(*(value.alias(name) for name, value in fields)).alias("tail")
    suffixes_df = shingles_df.join(doc_freq_df, "shingle").select(
        "node", "shingle", suffix
    )
    return materialise(
        suffixes_df.filter(col("tail.share") >= config.threshold - _EPSILON)
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute and materialise the bit ``sketch`` of each ``node``."""

    def sketch_batch(chunk: pa.Array) -> pa.Array:
        packed_bits = bit_sketches(
            signatures(WeightedShingles.of(chunk, config.shingle_words), SKETCH_BITS)
        )
        return to_list_array(
            packed_bits.ravel(),
            np.arange(len(chunk)).repeat(packed_bits.shape[1]),
            len(chunk),
        )

    return materialise(
        texts.select(
            "node",
            per_text(sketch_batch, "array<long>", size=_SKETCH_CHUNK_BYTES).alias(
                "sketch"
            ),
        )
    )


def _select_matching_edges(verified_df: DataFrame) -> DataFrame:
    return verified_df.filter("alike").select("node", "pivot")


def _merge_components(components_df: DataFrame, verified_df: DataFrame) -> DataFrame:
    """Merge components connected by newly verified edges and return the materialised ``node`` and ``component``."""
    edges_df = _select_matching_edges(verified_df)
    if edges_df.isEmpty():
        return components_df
    return materialise(
        with_component(
            components_df.select("node"), "node", components_df.union(edges_df)
        )
    )


def _link_remaining_components(
    prefixes_df: DataFrame,
    buckets: DataFrame,
    components_df: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Update ``components_df`` with the edges that the pivot comparisons missed (steps 3 and 4)."""
    members_df = materialise(
        prefixes_df.selectExpr("shingle AS bucket", "node", "tail").join(
            components_df, "node"
        )
    )
    multi_component_df = find_multi_component_buckets(members_df)
    if multi_component_df.isEmpty():
        return components_df
    members_df = members_df.join(multi_component_df, "bucket")
    sketches_df = _compute_sketches(
        texts.join(members_df.select("node").distinct(), "node", "left_semi"), config
    )
    sketch_filter = passes_sketch_filter(config.threshold)
    candidate_filter = config.allows("tail", "pivot_tail") & sketch_filter
    is_oversized = col("outsiders") > config.max_outsiders
    group_dfs = [members_df.filter(~is_oversized).join(sketches_df, "node")]

    if not multi_component_df.filter(is_oversized).isEmpty():
        oversized_df = (
            members_df.filter(is_oversized)
            .groupBy("node")
            .agg(_tail_upper_bound())
            .toDF("node", "tail")
        )
        oversized_df = materialise(
            oversized_df.join(sketches_df, "node").join(
                buckets.select("bucket", "node"), "node"
            )
        )
        # Choose pivots by hash to connect large near-duplicate groups that don't match the lowest-weight pivot.
        pivot_pairs_df = _with_pivots(
            oversized_df, "bucket", xxhash64("bucket", "node")
        )
        pivot_pairs_df = pivot_pairs_df.join(
            sketches_df.toDF("pivot", "pivot_sketch"), "pivot"
        ).filter(sketch_filter)
        components_df = _merge_components(
            components_df, _verify(pivot_pairs_df, texts, config)
        )
        group_dfs += split_oversized_buckets(
            oversized_df.join(components_df, "node"),
            config.threshold,
            config.max_outsiders,
        )

    pairs_df = reduce(
        DataFrame.union,
        (
            find_cross_component_pairs(materialise(df), candidate_filter)
            for df in group_dfs
        ),
    )
    return _merge_components(components_df, _verify(pairs_df, texts, config))


def _find_components(
    buckets: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for each text that shares a bucket. See the module docstring for the steps."""
    nodes_df = texts.select("node")
    bucket_pairs_df = _verify(buckets, texts, config)
    unresolved_df = materialise(_find_unresolved_nodes(buckets, bucket_pairs_df))
    if unresolved_df.isEmpty():
        return with_component(nodes_df, "node", _select_matching_edges(bucket_pairs_df))

    prefixes_df = _select_prefix_shingles(
        texts.join(unresolved_df, "node", "left_semi"), config
    )
    prefixes_df = _with_pivots(
        prefixes_df, "shingle", -col("tail.share"), _tail_upper_bound()
    )
    prefixes_df = materialise(
        prefixes_df.filter(config.allows("tail", "best")).drop("size", "best")
    )
    shingle_pairs_df = _verify(prefixes_df, texts, config)
    components_df = materialise(
        with_component(
            nodes_df,
            "node",
            _select_matching_edges(bucket_pairs_df.union(shingle_pairs_df)),
        )
    )

    # Exclude the pivots, which have already been compared with every candidate for their shingle.
    return _link_remaining_components(
        prefixes_df.filter("node != pivot"), buckets, components_df, texts, config
    )


def _assign_clusters(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc`` key with its cluster's smallest key (``first``) and row count (``class_size``)."""
    signatures_df = _compute_signatures(docs_df, config)
    agg_exprs = (
        "min(doc) AS doc",
        "count(*) AS copies",
        "first(weight) AS weight",
        "first(buckets) AS buckets",
    )
    nodes_df = materialise(signatures_df.groupBy("node").agg(*map(expr, agg_exprs)))
    members_df = nodes_df.select("node", "weight", explode("buckets").alias("bucket"))
    buckets = materialise(
        _with_pivots(members_df, "bucket", col("weight")).select(
            "bucket", "size", "node", "pivot"
        )
    )

    candidate_keys_df = materialise(
        nodes_df.join(buckets.select("node").distinct(), "node", "left_semi").select(
            "doc"
        )
    )
    texts = keep_documents(docs_df.select("doc_id", "text"), candidate_keys_df).select(
        _node_id(), sanitize_text().alias("text")
    )
    components_df = _find_components(
        buckets, materialise(texts.dropDuplicates(["node"])), config
    )

    assigned_df = nodes_df.join(components_df, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    assigned_df = materialise(assigned_df.select("node", "doc", "copies", "component"))
    clusters_df = materialise(
        assigned_df.groupBy("component").agg(
            expr("min(doc) first"), expr("sum(copies) class_size")
        )
    )
    node_clusters_df = assigned_df.drop("doc").join(clusters_df, "component")
    return signatures_df.join(node_clusters_df, "node").select(
        "doc", "first", "class_size"
    )


def find_near_duplicate_clusters(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` with its cluster's smallest ``doc_id`` (``class_id``) and size (``class_size``).

    Two texts match if they are identical or if the probability Jaccard similarity of their weighted word shingles
    reaches the threshold. Clusters are the connected components of the match graph. A text shorter than a shingle
    counts as one shingle. A text without words matches only identical texts, with null treated as empty.

    Cluster size is a row count that includes duplicate rows. Null IDs sort first, so a cluster containing one has a
    null ``class_id``. Other columns are ignored.
    """
    return _assign_clusters(docs_df, config).selectExpr(
        "doc.doc_id", "first.doc_id AS class_id", "class_size"
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster from ``find_near_duplicate_clusters``.

    All columns are preserved. Ties on ID are broken by text hash, then by the sort order of the row's JSON
    representation, so the result is deterministic across retries.
    """
    doc_counts_df = (
        _assign_clusters(docs_df, config)
        .filter("class_size > 1")
        .groupBy("doc", expr("doc = first AS stays"))
        .count()
    )
    duplicate_keys_df = materialise(doc_counts_df.filter("NOT stays OR count > 1"))
    tied_rows_df = (
        keep_documents(docs_df, duplicate_keys_df.filter("stays"))
        .select(document_key(), struct("*"))
        .toDF("doc", "row")
    )
    deduplicated_df = (
        tied_rows_df.groupBy("doc")
        .agg(min_by("row", to_json("row")).alias("row"))
        .select("row.*")
    )
    return drop_documents(docs_df, duplicate_keys_df).union(deduplicated_df)
