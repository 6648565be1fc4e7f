import threading

import pytest

from ledgerloom.session import RUNTIME_DEFAULTS, apply_defaults, run_concurrently

CASE_MAPPINGS_KEY = "spark.sql.icu.caseMappings.enabled"


def test_defaults_apply_only_to_unset_config_keys(spark):
    session = spark.newSession()
    session.conf.set(CASE_MAPPINGS_KEY, "true")
    settings = {key: apply_defaults(session).conf.get(key) for key in RUNTIME_DEFAULTS}
    assert settings == {**RUNTIME_DEFAULTS, CASE_MAPPINGS_KEY: "true"}


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def count_rows(num_rows: int) -> int:
        barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(1)) == [
        3,
        1,
    ]


def test_exception_is_raised_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(5).count())
        )
    assert completed == [5]
