"""Tests for the upsert table that persists streaming aggregation results."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.streaming.batches import read_table_stream
from ledgerloom.streaming.upserts import UpsertTable
from tests.builders import table
from tests.stopping import damage, fail_before_write


def test_reads_match_reference_dict_and_skip_compacted_batches(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), ["name", "part"], batches_per_base=3
    )
    expected = {}
    rng = random.Random(1)
    keys = [(name, part) for name in (None, "", "a") for part in (None, 1, 2)]
    for batch_id, batch_size in enumerate((4, 3, 2, 4, 0, 3, 5, 3)):
        updates = {
            key: rng.choice([None, batch_id]) for key in rng.sample(keys, batch_size)
        }
        expected |= updates
        rows = [(*key, value) for key, value in updates.items()]
        upsert_table.upsert(
            table(spark, "name string, part int, value int", rows), batch_id
        )
        if batch_id in (2, 5):
            for compacted_batch_id in range(batch_id + 1):
                damage(tmp_path / f"batch={compacted_batch_id:08d}")
        actual_rows = upsert_table.read().collect()
        assert (
            len(actual_rows),
            {(row.name, row.part): row.value for row in actual_rows},
        ) == (len(expected), expected)
    assert upsert_table.bases.last_number() == 5


def test_interrupted_compaction_completes_after_stream_restart(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path / "counts"), ["id"], batches_per_base=2
    )
    source_path = str(tmp_path / "inbox")

    def process_available() -> None:
        upsert_table.follow(
            read_table_stream(spark, source_path, spark.range(0).schema)
            .groupBy("id")
            .count(),
            None,
        ).awaitTermination()

    spark.range(2).write.parquet(source_path)
    process_available()
    spark.range(1, 3).write.parquet(source_path, mode="append")
    with fail_before_write("_bases"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        process_available()
    assert not upsert_table.bases.exists()
    process_available()
    spark.range(2, 4).write.parquet(source_path, mode="append")
    process_available()
    assert (upsert_table.bases.last_number(), dict(upsert_table.read().collect())) == (
        1,
        {0: 1, 1: 2, 2: 2, 3: 1},
    )
