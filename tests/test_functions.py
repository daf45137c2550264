import json
from datetime import date, datetime, timedelta
from decimal import Decimal as D

from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tillwright.functions.dates import parse_us_date, time_or_default
from tillwright.functions.json_text import json_object, json_string
from tillwright.functions.money import parse_price
from tillwright.functions.text import csv_fields, parse_id, words
from tillwright.schemas import LINES, TEXT, TIME, declare_table
from tillwright.sources.tables import conform_to_schema, create_dataframe

TEXTS = declare_table("texts", [], text=TEXT)


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = create_dataframe(spark, TEXTS, [[text] for text in texts])
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_parse_price_rounds_to_cents_or_returns_null(spark):
    expected = {
        "$4.99": D("4.99"),
        " $$ 4 ": D("4.00"),
        "4.49$": D("4.49"),
        "-$0.005": D("-0.01"),
        "0.004" + "9" * 60: D("0.00"),
        "9" * 15 + ".995": D("1" + "0" * 15),
        **dict.fromkeys(
            ["9" * 16, "1.", ".5", "+1", "1e2", "€5", "1\n", "\t1", "١", "$", "", None]
        ),
    }
    assert apply_to_texts(spark, parse_price, expected) == expected


def test_parse_us_date_requires_valid_gregorian_month_day_year(spark):
    expected = {
        "4/5/1990": date(1990, 4, 5),
        "02/29/2000": date(2000, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date(1, 1, 1),
        **dict.fromkeys(
            [
                "2/29/1900",
                "02/30/1990",
                "0/1/1990",
                "1/1/0000",
                "7/4/88",
                "1971-06-15",
                " 1/1/1990",
                None,
            ]
        ),
    }
    assert apply_to_texts(spark, parse_us_date, expected) == expected


def test_parse_id_accepts_only_ascii_digits(spark):
    expected = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["0" * 19, "-1", "+1", " 1", "1\n", "1.0", "１", ""]
    )
    assert apply_to_texts(spark, parse_id, expected) == expected


def test_csv_fields_respects_quotes_only_when_enabled(spark):
    expected = {
        '1,"Flat 2, Elm St",': ["1", "Flat 2, Elm St", ""],
        '"a ""b""",""': ['a "b"', ""],
        '5" disk,"': ['5" disk', '"'],
    }
    assert (
        apply_to_texts(spark, lambda line: csv_fields(line, quoted=True), expected)
        == expected
    )
    assert apply_to_texts(spark, csv_fields, expected) == {
        line: line.split(",") for line in expected
    }


def test_words_returns_lowercase_alphanumeric_tokens(spark):
    expected = {
        "O'Neil-Ray": ["o", "neil", "ray"],
        "ØRV_2 𠮷": ["ørv_2", "𠮷"],
        "e\N{COMBINING ACUTE ACCENT}l": ["e", "l"],
        "ΟΔΟΣ": ["οδος"],
        " ": [],
    }
    assert apply_to_texts(spark, words, expected) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(strategies.lists(strategies.none() | strategies.text(), min_size=20))
def test_json_round_trips_and_stays_on_one_line(spark, texts):
    for text, serialized in apply_to_texts(
        spark, lambda c: json_object({'a "key"': json_string(c)}), texts
    ).items():
        assert json.loads(serialized) == {'a "key"': text}
        assert "\n" not in serialized and "\r" not in serialized


def test_json_string_escapes_only_required_characters(spark):
    expected = {
        "[]": '"[]"',
        '"\\': r'"\"\\"',
        "\b\t\x1f": r'"\b\t\u001F"',
        "/é😀\x7f\u2028": '"/é😀\x7f\u2028"',
    }
    assert apply_to_texts(spark, json_string, expected) == expected


def test_null_timestamp_falls_back_to_default_or_current_time(spark):
    null_time = F.lit(None).cast(TIME)
    default_time = datetime(2025, 2, 1)
    with_default, without_default, now = (
        spark.range(1)
        .select(
            time_or_default(null_time, default_time),
            time_or_default(null_time),
            F.localtimestamp(),
        )
        .first()
    )
    assert with_default == default_time
    assert abs(without_default - now) < timedelta(seconds=1)


def test_conform_to_schema_reorders_casts_adds_and_drops_columns(spark):
    conformed_df = conform_to_schema(
        spark.sql(
            "SELECT '3' AS quantity, 'x' AS note, 2 AS product_id, 1 AS order_id"
        ),
        LINES,
    )
    assert conformed_df.dtypes == create_dataframe(spark, LINES, []).dtypes
    assert (
        conformed_df.collect()
        == create_dataframe(
            spark, LINES, [dict(quantity=3, order_id=1, product_id=2)]
        ).collect()
    )
