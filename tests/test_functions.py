import hashlib
import random
import time
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import array, col, length, regexp_extract

from ledgerloom.functions.dates import parse_date, to_utc_date, utc_midnight
from ledgerloom.functions.merchants import (
    REPORT_PATTERNS,
    extract_report_merchant,
    extract_warehouse_merchant,
)
from ledgerloom.functions.money import (
    divide_half_even,
    parse_amount,
    format_whole_rupees,
    strip_amount_suffix,
)
from ledgerloom.functions.text import (
    escape_markdown,
    sql_string_literal,
    strip,
    surrogate_key,
)
from tests.builders import at, evaluate_expression, table, values


def test_parse_date_handles_supported_formats(spark):
    expected = {
        "22/05/2026": date(2026, 5, 22),
        "21-03-26": date(2026, 3, 21),
        "27-May-2026": date(2026, 5, 27),
        "\t5  sEP\n25\xa0": date(2025, 9, 5),
        "7/3/68": date(2068, 3, 7),
        "7/3/69": date(1969, 3, 7),
        "29/02/00": date(2000, 2, 29),
    }
    assert evaluate_expression(spark, parse_date("text"), expected) == expected


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "hello",
        "31/02/2025",
        "29-Feb-23",
        "0/1/25",
        "1/13/25",
        "2025-03-09",
        "7 June 2024",
        "1/2-25",
    ]
    texts += [
        "1/Jan/25",
        "1 2 25",
        "1-Jan 25",
        "1/2/025",
        "1/2/0000",
        "1-Foo-25",
        "१/२/२५",
        "1/2/25 x",
        "(1/2/25)",
    ]
    assert set(evaluate_expression(spark, parse_date("text"), texts).values()) == {None}


def test_parse_date_round_trips_every_format(spark):
    formats = [
        f"%d{month_format}{year_format}"
        for month_format in ("/%m/", "-%m-", "-%b-", " %b ")
        for year_format in ("%Y", "%y")
    ]
    days = [date(1969, 1, 1) + timedelta(offset) for offset in range(0, 36_500, 173)]
    expected = {
        day.strftime(date_format): day for day in days for date_format in formats
    }
    assert evaluate_expression(spark, parse_date("text"), expected) == expected


def test_parse_amount_handles_formatted_and_invalid_input(spark):
    expected = {
        "₹10,96,031.57": "1096031.57",
        "-250.00": "250",
        "(75)": "75",
        "5.": "5",
        ".5": "0.5",
        "1.005": "1.01",
        "1.00499999999999999999999999999999999999999999": "1",
        "Rs. 700": "0.7",
        "9999999999999999.99": "9999999999999999.99",
        **dict.fromkeys(
            [
                None,
                "",
                "-",
                ".",
                "abc",
                "१२",
                "12.50 Dr.",
                "9999999999999999.995",
                "1" * 50,
            ],
            "0",
        ),
    }
    assert evaluate_expression(spark, parse_amount("text"), expected) == {
        text: Decimal(amount) for text, amount in expected.items()
    }


def test_balance_parses_after_stripping_suffix(spark):
    expected = {"1,200.50\nCr.": Decimal("1200.50"), "7 Dr.": 7, "7.5.,": 0, None: 0}
    assert (
        evaluate_expression(spark, parse_amount(strip_amount_suffix("text")), expected)
        == expected
    )


def test_division_rounds_half_to_even(spark):
    pairs = [
        ("5", 2),
        ("7", 2),
        ("0.5", 1),
        ("10", 3),
        ("25000000000000.01", 10**13),
        ("9999999999999999.99", 1),
    ]
    df = table(spark, "dividend decimal(28,2), divisor long", pairs)
    result_df = df.withColumn(
        "quotient", divide_half_even(col("dividend"), col("divisor"))
    )
    assert all(
        quotient == round(Fraction(dividend) / divisor)
        for dividend, divisor, quotient in result_df.collect()
    )


def test_format_whole_rupees(spark):
    expected = {
        "1234.50": "1,234",
        "1235.50": "1,236",
        "0.49": "0",
        "9007199254740993.00": "9,007,199,254,740,993",
    }
    assert (
        evaluate_expression(
            spark, format_whole_rupees(col("text").cast("decimal(18,2)")), expected
        )
        == expected
    )


def test_extract_report_merchant(spark):
    expected = {
        "UPI-FIRST LAST-FIRSTLAST1@OKBANK-BANK": "First Last",
        "\xa0upi-z&q o'drel 7medzo-1\n": "Z&Q O'Drel 7Medzo",
        "UPI-FOO": "Foo",
        "UPI-FOO-AB": "UPI-FOO-AB",
        "UPI- -1234": "",
        "UPI-" + "A" * 80: "A" + "a" * 39,
        "CARD\nPOS\xa0CORNER SHOP /77": "Corner Shop",
        "NEFT-N1-VEMBO MILLS": "Mills",
        "NEFT/1/EARLY, POS LATE": "Late",
        "🎂" * 39 + " cut here": "🎂" * 39 + " ",
        "x" * 5000 + " POS FAR AWAY": "Far Away",
        " \t": "",
    }
    assert (
        evaluate_expression(spark, extract_report_merchant("text"), expected)
        == expected
    )


def test_extract_warehouse_merchant(spark):
    expected = {
        "upi-z&q o'drel 7medzo-1": "Z&Q O'drel 7medzo",
        "UPI-FOO": "Upi-Foo",
        "UPI-FOO-AB": "Foo",
        " UPI-FOO-AB": " Upi-Foo-Ab",
        "POS\tCORNER SHOP /77": "Corner Shop ",
        "POS\xa0SHOP": "Pos\xa0Shop",
        "CARD POS SHOP": "Card Pos Shop",
        "NEFT-N1-VEMBO MILLS\nMORE": "Mills",
        "déjà straße İZMIR ⅷ": "Déjà Strasse İzmir Ⅷ",
        "A" * 3000: "A" + "a" * 2999,
        "": "",
        None: None,
    }
    assert (
        evaluate_expression(spark, extract_warehouse_merchant("text"), expected)
        == expected
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {
        "\N{IDEOGRAPHIC SPACE}\t a\xa0b \x85\n": "a\xa0b",
        "à…": "à…",
        "": "",
        None: None,
    }
    assert evaluate_expression(spark, strip("text"), expected) == expected


def test_markdown_characters_are_escaped(spark):
    special_chars = "_*[]()~`>#+-=|{}.!"
    expected = {
        "-12.50": r"\-12\.50",
        "A & B/C": "A & B/C",
        special_chars: "".join("\\" + char for char in special_chars),
    }
    assert (
        evaluate_expression(spark, escape_markdown(col("text")), expected) == expected
    )


def test_sql_string_literal_round_trips_special_characters(spark):
    text = 'it\'s \\ ${spark.app.name} "नाश्ता"\n--'
    assert spark.sql(f"SELECT {sql_string_literal(text)}").first()[0] == text


def test_surrogate_key_preserves_null_positions(spark):
    df = table(
        spark,
        "day date, text string, amount decimal(18,2)",
        [(date(2025, 1, 2), None, 0)],
    )
    assert (
        df.select(surrogate_key(*df.columns)).first()[0]
        == hashlib.md5(b"2025-01-02||0.00").hexdigest()
    )


def test_utc_dates_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    df = table(
        spark, "moment timestamp", [(at(2),), (at(2) - timedelta(microseconds=1),)]
    )
    dates_df = df.select(
        to_utc_date("moment"), utc_midnight(to_utc_date("moment")) == col("moment")
    )
    assert values(dates_df) == [(date(2025, 4, 1), False), (date(2025, 4, 2), True)]


def test_transfer_pattern_extracts_same_payee_as_reference_regex(spark):
    rng = random.Random(1)
    tokens = ["NEFT", "-", "-", "/", " ", " ", ":", "AB", "c", "7", "\t", "@"]
    texts = [
        "IMPS" + "".join(rng.choices(tokens, k=rng.randrange(12)))
        for _ in range(50_000)
    ]
    reference_pattern = r"(?:NEFT|IMPS|RTGS)[-/ :]+\S+[-/ :]+([A-Za-z][A-Za-z0-9 ]+)"
    expected = evaluate_expression(
        spark, regexp_extract("text", reference_pattern, 1), texts
    )
    assert (
        evaluate_expression(spark, regexp_extract("text", REPORT_PATTERNS[2], 1), texts)
        == expected
    )
    assert len(set(expected.values())) > 100


def test_repeated_dashes_do_not_cause_catastrophic_backtracking(spark):
    merchant_lengths = array(
        length(extract_report_merchant("text")),
        length(extract_warehouse_merchant("text")),
    )
    evaluate_expression(spark, merchant_lengths, ["warming up"])
    start_time = time.perf_counter()
    assert list(
        evaluate_expression(spark, merchant_lengths, ["NEFT" + "-" * 2000]).values()
    ) == [[40, 2004]]
    assert time.perf_counter() - start_time < 3
