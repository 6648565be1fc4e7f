import os
from pathlib import Path

import pytest

from ledgerloom.operators.categories import RuleSet
from ledgerloom.schemas import CATEGORY_RULES
from ledgerloom.session import build_session
from tests.builders import table

pytest.register_assert_rewrite("tests.comparison")

RULES = [
    (1, "Salary / Income", "salary", True),
    *(
        (2, "Food & Dining", keyword, False)
        for keyword in ("eat", "mcdonalds", "swiggy", "zomato")
    ),
    (3, "Transport", "uber", False),
    (4, "Shopping", "ajio", False),
    (5, "Bills & Utilities", "jio", False),
    (6, "Health", "apollo", False),
    *((7, "Entertainment", keyword, False) for keyword in ("netflix", "pvr")),
    (8, "Finance & EMI", "neft", False),
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rules(spark):
    return table(spark, CATEGORY_RULES, RULES)


@pytest.fixture(scope="session")
def rulebook(rules) -> RuleSet:
    return RuleSet(rules)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config for one test; restore the original values on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
