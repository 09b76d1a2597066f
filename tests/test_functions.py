"""Edge-case tests for column expressions. The malformed values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from policymart.functions import bands, money, parsing, text
from policymart.functions.months import Period, add_months, checked_month
from policymart.plans.rfm.scoring import STANDARD_SCORECARD
from policymart.sources.tables import literal_table

CASES = {
    "zero_pad": (
        lambda value: text.zero_pad(value, 4),
        "string",
        {
            "7": "0007",
            " 12": "0012",
            "12345": "2345",
            "": "0000",
            "3 ": "003 ",
            None: None,
        },
    ),
    "restore_leading_zero": (
        lambda value: text.restore_leading_zero(value, 7),
        "string",
        {"101001": "0101001", "1": "01", "2501001": "2501001"},
    ),
    "first_char": (
        text.first_char,
        "string",
        {"PENSION": "P", " 1": " ", "": "", "€1": "€"},
    ),
    "is_blank": (
        text.is_blank,
        "string",
        {"": True, "  ": True, "\t": False, None: None},
    ),
    "is_valid_month": (
        parsing.is_valid_month,
        "string",
        {
            "201012": True,
            "201013": False,
            "201000": False,
            " 201011": False,
            "201011\x85": False,
        },
    ),
    "parse_amount": (
        parsing.parse_amount,
        "string",
        {
            " 41 ": Decimal(41),
            " ": Decimal(0),
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "0.00" + "4" + "9" * 44: Decimal(0),
            "999999999999.995": Decimal(10**12),
            **dict.fromkeys(["1,5", "5.", ".5", "1e3", "-", "1234567890123", None]),
        },
    ),
    "parse_age": (
        parsing.parse_age,
        "string",
        {
            " 41 ": 41,
            "": 0,
            "-3": -3,
            "+7": 7,
            **dict.fromkeys(["4.5", "1234567890", "\t7", None]),
        },
    ),
    "parse_date": (
        parsing.parse_date,
        "string",
        {
            **dict.fromkeys(
                ["5/3/2010", "05/03/2010", " 5/03/2010  "], date(2010, 3, 5)
            ),
            "29/2/2008": date(2008, 2, 29),
            **dict.fromkeys(
                ["", "29/02/2010", "0/1/2010", "1/13/2010", "1/1/10", "1/1/0000"]
            ),
            **dict.fromkeys(["2010-03-05", "5/3/2010 ver nota", "005/3/2010", None]),
        },
    ),
    "age_band_id": (
        bands.age_band_id,
        "int",
        {None: 1, -1: 1, 0: 1, 1: 2, 25: 2, 26: 3, 65: 10, 66: 11},
    ),
    "income_band_id": (
        bands.income_band_id,
        "double",
        {None: 1, 0.0: 1, -5.0: 2, 1000.0: 2, 1000.01: 3, 10000.0: 6, 10001.0: 7},
    ),
    "generation": (
        lambda age: text.first_char(bands.generation(age)),
        "int",
        {None: "0", 11: "0", 12: "6", 27: "6", 28: "5", 96: "2", 97: "1"},
    ),
    "segment": (
        STANDARD_SCORECARD.segment,
        "int",
        {19: "1. Bajo", 20: "2. Medio", 26: "2. Medio", 27: "3. Alto"},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression_handles_edge_cases(spark, case):
    expression, data_type, expected = CASES[case]
    df = literal_table(spark, zip(expected), f"value {data_type}")
    assert dict(df.select("value", expression(col("value"))).collect()) == expected


def test_cp1252_round_trip_preserves_all_characters(spark):
    characters = bytes(range(256)).decode("cp1252", errors="ignore")
    encoded = text.encode_cp1252(col("value"))
    df = literal_table(spark, [(characters,)], "value string")
    raw, decoded = df.select(encoded, text.decode_cp1252(encoded)).first()
    assert (bytes(raw), decoded) == (characters.encode("cp1252"), characters)


@pytest.mark.parametrize(
    "amount, count, expected",
    [
        ("2.01", 2, "1.01"),
        ("-2.01", 2, "-1.01"),
        ("4.9999", 1000, "0.00"),
        ("9999999999999999.99", 1, "9999999999999999.99"),
        ("1", 0, None),
    ],
)
def test_divide_to_cents_is_exact(spark, amount, count, expected):
    df = literal_table(
        spark, [(Decimal(amount), count)], "amount decimal(38,4), n bigint"
    )
    quotient = df.select(money.divide_to_cents(col("amount"), col("n"))).first()[0]
    assert quotient == (expected and Decimal(expected))


@pytest.mark.parametrize(
    "numbers, expected", [([1, 2], 1), ([-3, -4, None], -3), ([None], None)]
)
def test_truncated_mean_rounds_toward_zero(spark, numbers, expected):
    df = literal_table(spark, zip(numbers), "n int")
    assert df.agg(money.truncated_mean("n")).first()[0] == expected


def test_periods_cross_year_boundaries():
    assert Period("201011", "201102").months == ["201011", "201012", "201101", "201102"]
    assert Period("201001", "201012").following(2) == Period("201101", "201102")
    assert add_months("201001", -1) == "200912"


@pytest.mark.parametrize("month", ["", "2010", "201013", "2010-1", 201011, None])
def test_rejects_malformed_month(month):
    with pytest.raises(ValueError, match="yyyyMM"):
        checked_month(month)
