import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from shopstrata.functions import dates, geo, money, parsing, sql, text
from tests.support import settings

INTEGER_CASES = {
    " 7 ": 7,
    "+7": 7,
    "007": 7,
    "3.7": 3,
    "-3.7": -3,
    "40.0": 40,
    "\t5\n": 5,
    "2147483647": 2**31 - 1,
    "": None,
    "abc": None,
    "1e2": None,
    "1_000": None,
    "2147483648": None,
    ".5": None,
    "٣": None,
}
DOUBLE_CASES = {
    "129.90": 129.9,
    " 7.5\t": 7.5,
    "-1": -1.0,
    "5.49e+01": 54.9,
    "5.": 5.0,
    "Infinity": float("inf"),
    "12,50": None,
    "$ 9.90": None,
    "n/d": None,
    "15d": None,
    "1f": None,
    "": None,
}
TIMESTAMP_CASES = {
    "2018-01-07 14:03:09": datetime(2018, 1, 7, 14, 3, 9),
    "2018-1-7 1:2:3": datetime(2018, 1, 7, 1, 2, 3),
    " 2018-01-07T14:03 ": datetime(2018, 1, 7, 14, 3),
    "2018-01-07 14:03:09.25-03:00": datetime(2018, 1, 7, 14, 3, 9, 250000),
    "2018-01-07 14:03+02:00": datetime(2018, 1, 7, 14, 3),
    "2018": datetime(2018, 1, 1),
    "2023-3-7 9:05-03:00": datetime(2023, 3, 7, 9, 5),
    "2023-03-07T14:03-03": datetime(2023, 3, 7, 14, 3),
    "2023-03-07T14+03:00": datetime(2023, 3, 7, 14),
    "2023-3-7 14:3:9 PST": None,
    "2023-03-07 14:03:09 PST": None,
    "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    "2018-02-30 00:00:00": None,
    "07/01/2018": None,
    "0000-01-01 00:00:00": None,
    "12345": None,
    "14:03:09": None,
    "2018-01-07 later": None,
    "now": None,
    "": None,
}
CITY_CASES = {
    " São Paulo ": "sao paulo",
    "GOIÂNIA": "goiania",
    "Birigüi": "birigüi",
    "À beira\t": "à beira\t",
    "Sa\u0303o": "sa\u0303o",
    "  ": "",
}


def evaluate(spark, build_expr, values, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.selectExpr("value", build_expr("value")).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "expression, cases",
    [
        (parsing.parse_int, INTEGER_CASES),
        (parsing.parse_double, DOUBLE_CASES),
        (parsing.parse_timestamp, TIMESTAMP_CASES),
        (text.normalize_text, CITY_CASES),
    ],
)
def test_parsing_is_lenient_regardless_of_ansi_mode(spark, expression, cases, ansi):
    cases = cases | {None: None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, expression, cases) == cases


def test_parse_timestamp_handles_format_variations(spark):
    rng, cases = random.Random(1), {}
    for _ in range(5000):
        timestamp = datetime(1990, 1, 1) + timedelta(seconds=rng.randrange(10**9))
        fields = timestamp.timetuple()[: rng.randint(1, 6)]
        separators = ["", "-", "-", rng.choice(" T"), ":", ":"]
        formatted = "".join(
            f"{sep}{field:0{rng.randint(1, 2)}}"
            for sep, field in zip(separators, fields)
        )
        offset = (
            rng.choice(["", "", "Z", "-03", "+0300", "+03:00", " -3:00"])
            if len(fields) > 3
            else ""
        )
        prefix, suffix = rng.choices(["", "", " ", "\t "], k=2)
        cases[prefix + formatted + offset + suffix] = datetime(
            *fields, *(1, 1, 1)[len(fields) :]
        )
    assert evaluate(spark, parsing.parse_timestamp, cases) == cases


def test_parse_rejects_unsupported_type():
    with pytest.raises(ValueError, match="decimal"):
        parsing.parse("value", "decimal")


def test_to_cents_rounds_decimal_representation_half_up(spark):
    cases = {1.005: "1.01", 2.675: "2.68", -0.005: "-0.01", 0.004: "0"}
    cases |= dict.fromkeys([1e16, float("inf"), None], "0")
    result = evaluate(spark, money.to_cents, cases, "double")
    assert result == {amount: Decimal(rounded) for amount, rounded in cases.items()}


def test_money_sum_is_exact(spark):
    amounts = spark.createDataFrame([(0.1,), (0.2,), (float("nan"),)], "amount double")
    assert amounts.selectExpr(money.sum_as_double("amount")).first()[0] == 0.3


def test_words_are_split_on_non_letters(spark):
    result = evaluate(
        spark, lambda column: text.words(column, 3), ["NÃO é bom2x_veio😀ótimo", ""]
    )
    assert list(result.values()) == [["nao", "bom", "veio", "otimo"], []]


def test_word_bigrams(spark):
    result = evaluate(
        spark, lambda column: text.word_bigrams(text.words(column)), ["a b c", "a", ""]
    )
    assert list(result.values()) == [["a b", "b c"], [], []]


def test_calendar_arithmetic_ignores_daylight_saving(spark):
    # In the test session's time zone, clocks skip from 02:00 to 03:00 on this Sunday.
    before_gap = "TIMESTAMP_NTZ '2023-03-12 01:00:00'"
    in_gap = "TIMESTAMP_NTZ '2023-03-12 02:30:00'"
    result = spark.range(1).selectExpr(
        dates.elapsed_hours(before_gap, in_gap),
        dates.elapsed_days(in_gap, before_gap),
        dates.hour_start(in_gap),
        dates.month_start(in_gap),
        dates.calendar_parts(in_gap)["weekday"],
    )
    assert tuple(result.first()) == (
        1.5,
        None,
        datetime(2023, 3, 12, 2),
        date(2023, 3, 1),
        1,
    )


def test_great_circle_distances(spark):
    endpoints = [
        ("-20.1D", "-45.3D") * 2,
        ("0", "179.5", "0", "(-179.5)"),
        ("0", "0", "NULL", "0"),
    ]
    result = (
        spark.range(1)
        .selectExpr(*(geo.great_circle_km(*coords) for coords in endpoints))
        .first()
    )
    assert tuple(result) == (0, pytest.approx(111.195, abs=1e-3), None)


def test_quoted_identifiers_and_literals_round_trip(spark):
    special_chars = 'it\'s `a`.\\n "b"'
    row = (
        spark.range(1)
        .selectExpr(f"{sql.literal(special_chars)} AS {sql.quoted(special_chars)}")
        .first()
    )
    assert row.asDict() == {special_chars: special_chars}
