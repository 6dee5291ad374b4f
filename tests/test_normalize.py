"""Test schema normalization and the underlying type casts."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    at,
    collect_row_counts,
    collect_column,
    frame,
    collect_rows,
    make_trade,
    trades,
)
from windlass.operators.normalize import (
    TradeColumns,
    cast_decimals,
    cast_timestamps,
    normalize_schema,
    with_bad_columns,
)
from windlass.schemas import LAKE_TRADES

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

number_texts = st.from_regex(
    r" ?[+-]?([0-9]{1,12}\.?[0-9]{0,45}|\.[0-9]{1,12})([eE][+-]?[0-9]{1,2})?",
    fullmatch=True,
)
offsets = st.integers(-18 * 60, 18 * 60).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)


def convert_values(
    spark, convert, column_name: str, data_type: str, values: list, **options
) -> list:
    df = frame(spark, f"position int, {column_name} {data_type}", enumerate(values))
    return [value for _, value in collect_rows(convert(df, **options))]


@few_examples
@given(st.lists(number_texts, min_size=60, max_size=60))
def test_decimal_rounding_matches_exact_arithmetic(spark, raw_values):
    def to_expected_decimal(text: str) -> Decimal | None:
        with localcontext(prec=200):
            rounded = Decimal(text).quantize(Decimal("1e-8"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10**10 else None

    actual = convert_values(
        spark, cast_decimals, "price", "string", raw_values, lenient=True
    )
    assert actual == [to_expected_decimal(text) for text in raw_values]


def test_extreme_exponents_neither_hang_nor_raise(spark):
    raw_values = [
        "1e-999999999",
        "1e-99999999999",
        "0e999999999",
        "1e2147483647",
        f"0.{7:051}e51",
    ]
    actual = convert_values(
        spark, cast_decimals, "price", "string", raw_values, lenient=True
    )
    assert actual == [0, 0, 0, None, 7]


def test_volume_supports_eighteen_integer_digits(spark):
    raw_values = ["999999999999999999.99999999", "999999999999999999.999999995"]
    actual = convert_values(
        spark, cast_decimals, "volume", "string", raw_values, lenient=True
    )
    assert actual == [Decimal(raw_values[0]), None]


def test_floats_are_cast_using_shortest_decimal_representation(spark):
    doubles = [1.000000005, float("nan"), float("inf"), None]
    assert convert_values(spark, cast_decimals, "price", "double", doubles) == [
        Decimal("1.00000001"),
        *[None] * 3,
    ]
    assert convert_values(spark, cast_decimals, "price", "float", [1.1]) == [
        Decimal("1.1")
    ]


@few_examples
@given(
    st.lists(
        st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1), timezones=offsets),
        min_size=40,
    )
)
def test_iso_timestamps_with_any_offset_are_converted_to_utc(spark, timestamps):
    raw_values = [f" {ts.isoformat('T '[ts.day % 2])} " for ts in timestamps]
    expected = [ts.astimezone(timezone.utc).replace(tzinfo=None) for ts in timestamps]
    assert (
        convert_values(spark, cast_timestamps, "trade_timestamp", "string", raw_values)
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [
        ("string", "2025-03-09 02:30:00.0000009"),
        ("timestamp_ntz", at("03-09 02:30")),
        ("long", 1741487400),
        ("double", 1741487400.0),
    ],
)
def test_timestamps_without_timezone_are_treated_as_utc(spark, kind, value):
    actual = convert_values(spark, cast_timestamps, "trade_timestamp", kind, [value])
    assert actual == [at("03-09 02:30")]


def test_dates_are_cast_to_midnight_utc(spark):
    dates = [date(2025, 3, 9)]
    assert convert_values(spark, cast_timestamps, "dispatcher_time", "date", dates) == [
        at("03-09")
    ]


@pytest.mark.parametrize(
    ("convert", "name", "kind", "value"),
    [
        (cast_timestamps, "trade_timestamp", "string", "junk"),
        (cast_timestamps, "dispatcher_time", "string", ""),
        (cast_decimals, "price", "string", "9999999999.999999995"),
        (cast_decimals, "price", "double", 1e10),
        (cast_decimals, "volume", "string", "NaN"),
    ],
)
def test_invalid_values_raise_unless_lenient(spark, convert, name, kind, value):
    with pytest.raises(PySparkException, match=f"Cannot convert {name}"):
        convert(frame(spark, f"{name} {kind}", [(value,)])).collect()
    assert convert_values(spark, convert, name, kind, [value, None], lenient=True) == [
        None,
        None,
    ]


def test_required_timestamp_column_is_case_sensitive(spark):
    df = frame(spark, "price string, TRADE_TIMESTAMP string", [])
    with pytest.raises(
        ValueError, match=r"\['trade_timestamp'\].*\['TRADE_TIMESTAMP', 'price'\]"
    ):
        normalize_schema(df)


def test_normalize_schema_casts_only_configured_columns_and_is_idempotent(spark):
    row = make_trade(
        1, "01-02", price="1.000000005", flags=["a", None], route={"hops": 2}
    )
    normalized_df = normalize_schema(trades(spark, row))
    assert normalized_df.schema.simpleString() == LAKE_TRADES.simpleString()
    assert collect_rows(normalized_df, "price", "flags") == [
        (Decimal("1.00000001"), ["a", None])
    ]
    assert collect_row_counts(normalize_schema(normalized_df)) == collect_row_counts(
        normalized_df
    )


def test_column_names_are_configurable_and_allow_special_characters(spark):
    df = frame(spark, "a string, b string, Price string", [("2025-01-02", "1", "x")])
    normalized_df = normalize_schema(
        df.toDF("t.s", "p x", "Price"), TradeColumns("t.s", price="p x")
    )
    assert normalized_df.dtypes == [
        ("t.s", "timestamp"),
        ("p x", "decimal(18,8)"),
        ("Price", "string"),
    ]


def test_bad_columns_are_listed_in_order(spark):
    df = frame(
        spark,
        "volume string, price string, trade_timestamp string",
        [("x", "", None), (None, "1", "2025-01-02")],
    )
    bad_columns_df = with_bad_columns(df).select(
        F.array_join("bad_columns", " ").alias("names")
    )
    assert collect_column(bad_columns_df, "names") == [
        "",
        "trade_timestamp price volume",
    ]


def test_large_doubles_are_cast_using_shortest_decimal_representation(spark):
    volumes_df = frame(
        spark, "volume double", [(2.82879384806159e17,), (-(2.0**53) - 2,), (1e18,)]
    )
    actual = collect_column(cast_decimals(volumes_df, lenient=True), "volume")
    assert actual == [None, -9007199254740994, 282879384806159000]


def test_custom_time_formats_override_default_format(spark):
    valid = [
        "2025-01-05 10:00:00+00",
        " 2025-01-05T11:30:00.0000009+0130 ",
        "2025-01-05 10:00",
    ]
    valid += ["2025-01-04T16:00:00-18:00", "05/01/2025 10:00", "1736071200000"]
    invalid = [
        "2025-01-05 10:00Z",
        "2025-01-05t10:00",
        "2025-01-05 10:00:00+18:01",
        "0000-01-01",
    ]
    invalid += ["5/1/2025 10:00", "05/01/2025 24:00", "29/02/2025 10:00"]
    invalid += ["173607120000", "2025-01-05\n"]
    raw_df = frame(
        spark, "trade_timestamp string", [(text,) for text in valid + invalid]
    )
    columns = TradeColumns(time_formats=("iso8601", "dd/MM/yyyy HH:mm", "epoch_millis"))
    timestamps = collect_column(
        cast_timestamps(raw_df, columns, lenient=True), "trade_timestamp"
    )
    assert timestamps == [None] * len(invalid) + [at("01-05 10:00")] * len(valid)
    with pytest.raises(ValueError, match="needs yyyy"):
        cast_timestamps(raw_df, TradeColumns(time_formats=("HH:mm",)))
