import pytest

from ledgerloom.operators.bloom import NUM_BLOCKS, bloom_semi_join


@pytest.mark.parametrize(
    "n_wanted, blocks, most_others",
    [(0, NUM_BLOCKS, 0), (600_000, NUM_BLOCKS, 600), (5_000, 1, 600_000)],
)
def test_no_false_negatives_and_bounded_false_positives(
    spark, n_wanted, blocks, most_others
):
    keys_df = spark.range(0, 2 * n_wanted, 2)
    filtered_df = bloom_semi_join(
        keys_df.union(spark.range(1, 1_200_000, 2)), keys_df, "id", blocks
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert true_positives == n_wanted and false_positives <= most_others
