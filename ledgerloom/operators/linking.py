"""Group overlapping statements and misspelt merchant names using connected components.

Both jobs avoid pairwise comparison by linking records that share a key to one representative, which yields the same groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, coalesce, collect_set, explode, expr, lit

from ledgerloom.operators.components import with_component
from ledgerloom.operators.marts import DEDUP_KEY, as_activity, dim_merchant
from ledgerloom.operators.pinning import materialise_column
from ledgerloom.operators.skew import hash_salt, with_group_totals
from ledgerloom.sources.scratch import checkpoint

# Shorter names, and names containing digits, produce too many false positives at edit distance 1.
MIN_VARIANT_LENGTH = 8


def overlapping_statement_groups(raw: DataFrame) -> DataFrame:
    """Group statements that share transactions, directly or transitively."""
    # Salt the key to avoid skew when many statements contain the same transaction.
    salted = raw.groupBy(*DEDUP_KEY, hash_salt("statement_id")).agg(
        collect_set("statement_id").alias("holders")
    )
    min_statement_id = F.min(array_min("holders")).over(Window.partitionBy(*DEDUP_KEY))
    edges = salted.withColumn("first_holder", min_statement_id).select(
        explode("holders").alias("holder"), "first_holder"
    )
    statements = with_component(
        raw.select("statement_id").distinct(), "statement_id", edges
    )
    with_sizes = with_group_totals(
        statements,
        ["component"],
        hash_salt("statement_id"),
        {"group_size": (F.sum, lit(1))},
    )
    return with_sizes.selectExpr("statement_id", "component AS group_id", "group_size")


def _single_edit_edges(merchants: DataFrame) -> DataFrame:
    """Build edges between merchant keys whose names differ by one insertion, deletion or substitution.

    Each name's blocking keys are the name itself (position 0) and all of its single-character deletions. A deletion
    that equals another name indicates an insertion; names with the same blocking key and position differ by a
    substitution. A block holds at most one name per position and alphabet character. Blocking keys are hashed with
    SHA-256 so that a long name is not shuffled once per character.
    """
    blocking_key = (
        "if(position = 0, merchant_name, overlay(merchant_name, '', position, 1))"
    )
    variants = merchants.selectExpr(
        "*", "explode(sequence(0, length(merchant_name))) AS position"
    ).selectExpr(
        "merchant_key", "position", f"unhex(sha2({blocking_key}, 256)) AS text"
    )
    full_name_key = expr("min(if(position = 0, merchant_key, NULL))").over(
        Window.partitionBy("text")
    )
    substitution_key = F.min("merchant_key").over(
        Window.partitionBy("text", "position")
    )
    linked = variants.withColumn("whole_name", full_name_key)
    return linked.select(
        "merchant_key", coalesce("whole_name", substitution_key).alias("linked_key")
    )


def merchant_variant_groups(staged: DataFrame) -> DataFrame:
    """Group merchant names transitively at edit distance 1, proposing each group's most frequent name as canonical."""
    eligible = (
        f"length(merchant) >= {MIN_VARIANT_LENGTH} AND merchant NOT RLIKE '[0-9]'"
    )
    merchants = checkpoint(
        dim_merchant(
            as_activity(materialise_column(staged, "merchant").filter(eligible))
        )
    )
    grouped = with_component(merchants, "merchant_key", _single_edit_edges(merchants))
    group_aggs = {
        "most_used": (F.min, expr("struct(-txn_count, merchant_name)")),
        "group_size": (F.sum, lit(1)),
        "group_txn_count": (F.sum, "txn_count"),
    }
    return with_group_totals(
        grouped, ["component"], hash_salt("merchant_key"), group_aggs
    ).selectExpr(
        "merchant_name",
        "most_used.merchant_name AS canonical_name",
        "group_size",
        "group_txn_count",
    )
