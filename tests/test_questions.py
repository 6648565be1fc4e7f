import json

import pytest

from ledgerloom.plans import questions
from ledgerloom.plans.loading import land
from ledgerloom.plans.warehouse import Warehouse, build_warehouse
from ledgerloom.queries.insights import COMMON_QUESTIONS
from tests.builders import at, make_debits, make_landed_df, values


@pytest.fixture(scope="module")
def warehouse(spark, rules, tmp_path_factory):
    seeded_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    seeded_warehouse.rules.replace(rules)
    land(
        seeded_warehouse.landing,
        make_landed_df(spark, make_debits(*range(1, 151), 9000)),
    )
    build_warehouse(seeded_warehouse, at(1))
    return seeded_warehouse


@pytest.fixture(scope="module")
def stored(warehouse):
    return questions.create_query_session(warehouse)


def test_blocked_keywords_are_allowed_in_string_literals(stored):
    literals = ("Reflect Salon", '.ScriptTransformation","num-children"')
    assert values(
        questions.run_read_only(stored, "SELECT '{}', '{}'".format(*literals))
    ) == [literals]


def test_result_preserves_order_and_is_limited_to_100_rows(stored):
    sql = "WITH paid AS (SELECT * FROM fct_transactions) SELECT debit_amount, '{delete}' FROM paid ORDER BY 1 DESC;"
    assert [row[0] for row in questions.run_read_only(stored, sql).collect()] == [
        9000,
        *range(150, 51, -1),
    ]


@pytest.mark.parametrize(
    "sql",
    [
        "DROP TABLE fct_transactions",
        "SELECT 1; DROP TABLE fct_transactions",
        "WITH rows AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}' USING parquet SELECT * FROM rows",
        "SET spark.sql.ansi.enabled = false",
        "SELECT * FROM parquet.`{folder}`",
        "SELECT * FROM dim_date WHERE year IN (SELECT id FROM parquet.`{folder}`)",
        "SELECT (SELECT max(id) FROM other_view)",
        "WITH other_view AS (SELECT * FROM other_view) SELECT * FROM other_view",
        "SELECT identifier('ref' || 'lect')('java.lang.System', 'gc')",
        "SELECT java_method('java.lang.System', 'gc')",
        "SELECT TRANSFORM(merchant) USING 'cat' FROM fct_transactions",
        "WITH piped AS (SELECT TRANSFORM(merchant) USING 'cat' FROM fct_transactions) SELECT * FROM piped",
        "SELECT (SELECT max(key) FROM (SELECT TRANSFORM(merchant) USING 'cat' FROM fct_transactions))",
        "SELECT no_such_column FROM dim_date",
    ],
)
def test_rejects_sql_other_than_valid_read_only_mart_queries(
    spark, stored, tmp_path, sql
):
    spark.range(1).write.parquet(str(tmp_path / "other"))
    spark.range(1).createOrReplaceTempView("other_view")
    with pytest.raises(questions.RejectedQueryError):
        questions.run_read_only(stored, sql.format(folder=tmp_path / "other"))


def test_natural_language_question_uses_supplied_sql_generator(stored):
    def generate_sql(question: str, table_schemas: str) -> str:
        assert (
            question == "How many merchants?"
            and "dim_merchant(merchant_key string" in table_schemas
        )
        return "SELECT count(*) FROM dim_merchant"

    assert values(questions.ask(stored, "How many merchants?", generate_sql)) == [
        (151,)
    ]


def test_common_questions_are_answered_in_one_table(warehouse):
    answers = questions.answer_all(warehouse, COMMON_QUESTIONS).collect()
    assert [
        sum(row.question == question for row in answers)
        for question in COMMON_QUESTIONS
    ] == [1, 1, 100, 1, 1]
    first_rows = {
        row.question: json.loads(row.answer) for row in answers if row.row_no == 1
    }
    assert first_rows["On which day of the week is most spent?"] == {
        "day_name": "Wednesday",
        "spend": 20_325,
    }
