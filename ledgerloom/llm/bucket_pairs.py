"""Generate candidate pairs from buckets of any size, filtering on compact bit sketches to avoid fetching text.

A *member* is a row of ``bucket``, ``node``, ``component``, ``tail`` and ``sketch``. Members of the same component need
no comparison, so a bucket's cost is its size times ``outsiders``, the number of members outside its largest component.
Oversized buckets are split in ``NUM_BRANCHES`` independent ways, each using additional sketch bits. A pair at the
similarity threshold collides in two or three branches, so it survives repeated splits while dissimilar texts separate.
"""

from collections.abc import Iterator
from itertools import accumulate
from math import comb, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ledgerloom.sources.scratch import materialise

SKETCH_BITS = 1024
NUM_BRANCHES = 8
MEMBER_COLUMNS = ("node", "component", "tail", "sketch")

# For a pair at the threshold: the probability of colliding in one branch, and of being rejected by the sketch filter.
_BRANCH_COLLISION_PROBABILITY = 0.3
_SKETCH_FALSE_NEGATIVE_RATE = 1e-7
_MEMBERS_PER_SALT = 2048


def _bit_mismatch_probability(threshold: float) -> float:
    return (1 - threshold) / 2


def max_hamming_distance(threshold: float) -> int:
    """Return the sketch Hamming distance that a pair at the threshold exceeds with probability below 1e-7."""
    p = _bit_mismatch_probability(threshold)
    pmf = (
        comb(SKETCH_BITS, bits) * p**bits * (1 - p) ** (SKETCH_BITS - bits)
        for bits in range(SKETCH_BITS + 1)
    )
    return next(
        bits
        for bits, cdf in enumerate(accumulate(pmf))
        if cdf > 1 - _SKETCH_FALSE_NEGATIVE_RATE
    )


def passes_sketch_filter(threshold: float) -> Column:
    """Check whether ``sketch`` and ``pivot_sketch`` are close enough to justify comparing their texts."""
    distance = " + ".join(
        f"bit_count(sketch[{word}] ^ pivot_sketch[{word}])"
        for word in range(SKETCH_BITS // 64)
    )
    return expr(distance) <= max_hamming_distance(threshold)


def find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Materialise multi-component buckets with their ``size``, ``largest`` component and ``outsiders`` count."""
    components = members.groupBy("bucket", "component").count()
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    outsider_count = (F.sum("count") - F.max("count")).alias("outsiders")
    buckets = components.groupBy("bucket").agg(
        F.sum("count").alias("size"), largest, outsider_count
    )
    return materialise(buckets.filter("outsiders > 0"))


def find_cross_component_pairs(members: DataFrame, condition: Column) -> DataFrame:
    """Return ``node`` and ``pivot`` for the cross-component pairs that satisfy ``condition``.

    ``members`` must already be joined to the output of ``find_multi_component_buckets``. The condition is evaluated
    in the join, so rejected pairs are never emitted. Large buckets are salted to limit skew.
    """
    num_salts = ceil(col("size") / _MEMBERS_PER_SALT)
    salted = members.withColumn("lane", pmod(xxhash64("node"), num_salts))
    pivots = members.filter("component != largest").select(
        "bucket",
        explode(sequence(lit(0), num_salts - 1)).alias("lane"),
        *(col(name).alias(f"pivot_{name}") for name in MEMBER_COLUMNS),
    )
    is_canonical = expr("component = largest OR component < pivot_component")
    return (
        salted.join(pivots, ["bucket", "lane"])
        .filter(is_canonical & condition)
        .selectExpr("node", "pivot_node AS pivot")
    )


def _assign_sub_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each member to one sub-bucket per branch, sampling sketch bits with its ``parent`` bucket as the seed."""
    num_bits = max(
        int(
            log(_BRANCH_COLLISION_PROBABILITY)
            / log(1 - _bit_mismatch_probability(min(threshold, 0.95)))
        ),
        1,
    )
    positions = (
        f"int(pmod(xxhash64(parent, branch, {bit}), {SKETCH_BITS}))"
        for bit in range(num_bits)
    )
    sampled_bits = (
        expr(f"bit_get(sketch[shiftright({pos}, 6)], {pos} % 64)") for pos in positions
    )
    branched = members.selectExpr(
        "bucket AS parent",
        f"explode(sequence(1, {NUM_BRANCHES})) AS branch",
        *MEMBER_COLUMNS,
    )
    return branched.select(
        "parent",
        xxhash64("parent", "branch", *sampled_bits).alias("bucket"),
        *MEMBER_COLUMNS,
    )


def split_oversized_buckets(
    members: DataFrame, threshold: float, max_outsiders: int
) -> Iterator[DataFrame]:
    """Recursively split oversized buckets, yielding members joined to their bucket statistics one level at a time.

    A split must at least halve a bucket's comparison count, so the depth is logarithmic in that count. A bucket whose
    texts are too similar for that is returned unsplit; no member is ever dropped.
    """
    cost = (col("size").cast("double") * col("outsiders")).alias("cost")
    buckets = find_multi_component_buckets(members)
    while not (oversized := buckets.filter(col("outsiders") > max_outsiders)).isEmpty():
        children = materialise(
            _assign_sub_buckets(
                members.join(oversized, "bucket", "left_semi"), threshold
            )
        )
        sub_buckets = materialise(
            find_multi_component_buckets(children).join(
                children.select("bucket", "parent").distinct(), "bucket"
            )
        )
        split_costs = (
            sub_buckets.select("parent", cost)
            .groupBy("parent")
            .sum("cost")
            .toDF("bucket", "after")
        )
        to_split = (
            oversized.select("bucket", cost)
            .join(split_costs, "bucket", "left")
            .filter("nvl(after, 0) * 2 <= cost")
        )
        to_split = materialise(to_split.select("bucket"))
        yield members.join(buckets.join(to_split, "bucket", "left_anti"), "bucket")
        members = children.join(to_split.toDF("parent"), "parent", "left_semi").drop(
            "parent"
        )
        buckets = sub_buckets.join(to_split.toDF("parent"), "parent", "left_semi").drop(
            "parent"
        )
    yield members.join(buckets, "bucket")
