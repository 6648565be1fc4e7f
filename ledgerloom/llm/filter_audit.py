"""Audit the overlap between document filters: what each removes, and at what cost, in every possible order.

The set of filters that a document fails determines its outcome in any order. The corpus is therefore scanned once and
aggregated to one count per set, and every permutation is evaluated from that small aggregate.
"""

import json
from collections.abc import Sequence
from hashlib import sha256
from itertools import pairwise, permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    struct,
    when,
)

from ledgerloom.llm.batches import to_utf8_buffer
from ledgerloom.llm.term_matrix import TermMatrix
from ledgerloom.sources.scratch import materialise

FILTERS = ("A", "B", "C", "D", "E")
# The audit emits one row per step of each permutation: 35,280 rows per part at this limit.
MAX_FILTERS = 7


def compute_filter_flags(
    docs: DataFrame,
    min_words: int = 50,
    min_distinct_percent: int = 65,
    max_capital_percent: int = 5,
    symbol_pattern: str = "[#$%&*|]",
) -> DataFrame:
    """Return ``doc_id``, ``part`` (the ``source``, with null as empty) and a failure flag for each of the ``FILTERS``.

    A: too few words. B: too low a share of distinct words. C: too high a share of A to Z. D: matches ``symbol_pattern``.
    E: exact duplicate of a text with a smaller id. Null ids sort first, and rows that share an id are not duplicates
    of each other. Null text is treated as empty, other columns are ignored, and empty input returns no rows.
    """

    def compute_text_stats(texts: pa.Array) -> dict[str, pa.Array]:
        data, offsets = to_utf8_buffer(texts)
        capital_positions = np.flatnonzero((data >= ord("A")) & (data <= ord("Z")))
        return {
            "digest": pa.array(
                [sha256(data[start:end]).digest() for start, end in pairwise(offsets)],
                pa.binary(),
            ),
            "n_capitals": pa.array(
                np.diff(np.searchsorted(capital_positions, offsets))
            ),
            "n_chars": pc.utf8_length(texts).cast(pa.int64()),
            "has_symbol": pc.match_substring_regex(texts, symbol_pattern),
        }

    part = coalesce(col("source").cast("string"), lit("")).alias("part")
    doc_stats = materialise(
        TermMatrix.of(
            docs.select("doc_id", part, "text"), compute_text_stats
        ).row_totals()
    )
    # Only the first occurrence of each text matches, so large duplicate groups do not skew the join key.
    join_key = struct("digest", "doc_id")
    first_occurrences = (
        doc_stats.groupBy("digest").agg(F.min(join_key).alias("first")).select("first")
    )
    failure_conditions = (
        col("n_words") < min_words,
        100 * col("n_distinct") < min_distinct_percent * col("n_words"),
        100 * col("n_capitals") > max_capital_percent * col("n_chars"),
        col("has_symbol"),
        col("first").isNull(),
    )
    flags = (
        flag.alias(name) for name, flag in zip(FILTERS, failure_conditions, strict=True)
    )
    return doc_stats.join(first_occurrences, join_key == col("first"), "left").select(
        "doc_id", "part", *flags
    )


def _count_by_failure_mask(
    flags: DataFrame, labels: DataFrame, filters: Sequence[str]
) -> DataFrame:
    """Count total, good and toxic documents per bitmask of failed filters, collected into ``cells`` for each part."""
    doc_labels = labels.groupBy("doc_id").agg(
        expr("any(quality = 1) AS good"), expr("any(toxic = 1) AS toxic")
    )
    mask = sum(when(col(name), 1 << i).otherwise(0) for i, name in enumerate(filters))
    labelled = flags.select("doc_id", "part", mask.alias("mask")).join(
        doc_labels, "doc_id", "left"
    )
    counts = labelled.groupBy("part", "mask").agg(
        count("*").alias("docs"),
        count_if("good").alias("good"),
        count_if("toxic").alias("toxic"),
    )
    return counts.groupBy("part").agg(
        collect_list(struct("mask", "docs", "good", "toxic")).alias("cells")
    )


def _permutation_steps(filters: Sequence[str]) -> Column:
    """Return every step of every permutation, with its filter's ``bit`` and the bitmask of ``earlier`` filters."""
    steps = []
    for order in permutations(range(len(filters))):
        name, bits = "".join(filters[i] for i in order), [1 << i for i in order]
        steps += [
            {
                "filter_order": name,
                "step": step,
                "bit": bit,
                "earlier": sum(bits[: step - 1]),
            }
            for step, bit in enumerate(bits, start=1)
        ]
    return from_json(
        lit(json.dumps(steps)),
        "array<struct<filter_order string, step int, bit int, earlier int>>",
    )


def audit_filter_orders(
    flags: DataFrame, labels: DataFrame, filters: Sequence[str] = FILTERS
) -> DataFrame:
    """Return metrics per ``part``, ``filter_order`` and ``step``, given one boolean column per filter in ``flags``.

    Counts the documents ``kept`` after the step and ``removed`` by it; those that fail its filter but were already
    removed (``redundant``) or fail no other filter (``unique_fails``); and removed documents with a ``quality`` or
    ``toxic`` of 1 in ``labels`` (``good_lost``, ``toxic_lost``). ``shapley`` sums the filter's removals over all
    permutations; divide it by the number of permutations to get the filter's Shapley value for the part.

    Null flags pass, and duplicate rows each count. A label is positive if any of its rows is 1. Null ids have no labels.
    """
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters.")

    def sum_if(condition: str, value: str = "cell.docs") -> Column:
        return expr(
            f"aggregate(cells, 0L, (sum, cell) -> sum + if({condition}, {value}, 0))"
        )

    fails_filter = "(cell.mask & bit) != 0"
    reaches_step = "(cell.mask & earlier) = 0"
    metrics = {
        "kept": sum_if(f"{reaches_step} AND NOT {fails_filter}"),
        "removed": sum_if(f"{reaches_step} AND {fails_filter}"),
        "redundant": sum_if(f"NOT {reaches_step} AND {fails_filter}"),
        "unique_fails": sum_if("cell.mask = bit"),
        "good_lost": sum_if(f"{reaches_step} AND {fails_filter}", "cell.good"),
        "toxic_lost": sum_if(f"{reaches_step} AND {fails_filter}", "cell.toxic"),
        # Among the filters that a document fails, each runs first in the same number of permutations.
        "shapley": sum_if(
            fails_filter,
            f"cell.docs * ({factorial(len(filters))} div bit_count(cell.mask))",
        ),
    }
    steps = _count_by_failure_mask(flags, labels, filters).select(
        "*", inline(_permutation_steps(filters))
    )
    return steps.withColumns(metrics).select("part", "filter_order", "step", *metrics)
