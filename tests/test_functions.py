"""Table-driven tests for the column functions, mapping inputs to expected outputs."""

from datetime import UTC, date, datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coinstrata.functions import arrays, numbers, payloads, run_files, times
from coinstrata.schemas import TEXT, build_schema
from tests.brute_force import components_of
from tests.rows import make_timestamp


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string") -> None:
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {input_type}"
    )
    outputs = input_df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()
    assert dict(zip(expected, outputs)) == expected


def make_json_number_parser(convert):
    return lambda text: convert(payloads.number_text(F.parse_json(text)))


def test_date_parsing_accepts_only_complete_valid_dates(spark):
    valid_cases = dict.fromkeys(
        times.date_string_variants(date(2025, 3, 7)), date(2025, 3, 7)
    )
    invalid_inputs = [
        None,
        "",
        "2025",
        "2025-03",
        "2025-02-29",
        "2025-03-07T01:00:00Z",
        " 2025-03-07",
    ]
    invalid_inputs += [
        "2025-03-07\n",
        "25-03-07",
        "0000-01-01",
        "2025/03/07",
        "٢٠٢٥-03-07",
    ]
    assert sorted(valid_cases) == ["2025-03-07", "2025-03-7", "2025-3-07", "2025-3-7"]
    assert_maps(spark, times.readable_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_timestamp_parsing_defaults_to_utc_without_offset(spark):
    valid_cases = {
        "2025-03-09T02:30:00Z": make_timestamp(9, 2, 30),
        "2025-03-09 02:30:00": make_timestamp(9, 2, 30),
        "2025-03-09T02:30:00.5": make_timestamp(9, 2, 30, 0.5),
        "2025-03-09T02:30:00.000001+05:30": make_timestamp(8, 21, 0, 0.000001),
        "2025-03-09T23:30:00-04:00": make_timestamp(10, 3, 30),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "2025-03-09",
        "2025-03-09T02:30Z",
        "2025-03-09T24:00:00Z",
    ]
    invalid_inputs += [
        "2025-3-9T02:30:00Z",
        "2025-03-09T02:30:00 UTC",
        "2025-03-09T02:30:00.1234567Z",
    ]
    assert_maps(spark, times.readable_time, valid_cases | dict.fromkeys(invalid_inputs))


def test_timestamps_are_formatted_in_utc(spark):
    def format_variants(timestamp):
        columns = (
            times.format_iso_timestamp(timestamp),
            times.format_compact_timestamp(timestamp),
            times.utc_date(timestamp),
        )
        return F.array(*[column.cast("string") for column in columns])

    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_000, UTC)
    expected = {
        make_timestamp(1): ["2025-03-01T00:00:00Z", "20250301T000000Z", "2025-03-01"],
        make_timestamp(9, 5, 30, 0.00005): [
            "2025-03-09T05:30:00.000050Z",
            "20250309T053000Z",
            "2025-03-09",
        ],
        before_epoch: ["1969-12-31T23:59:59.999000Z", "19691231T235959Z", "1969-12-31"],
        None: [None, None, None],
    }
    assert_maps(spark, format_variants, expected, "timestamp")


def test_rejects_reversed_date_range():
    with pytest.raises(ValueError, match="empty"):
        times.days_between(date(2025, 3, 2), date(2025, 3, 1))


def test_object_path_requires_exact_file_name_pattern(spark):
    name = "coins_markets_20250101T120000Z.parquet"
    invalid_date_name = "coins_markets_20251399T000000Z.parquet"
    expected = {
        name: f"coins_markets/dt=2025-01-01/{name}",
        invalid_date_name: f"coins_markets/dt=2025-13-99/{invalid_date_name}",
    }
    malformed_names = [
        f"{name}.bak",
        f"{name}\n",
        f" {name}",
        name.upper(),
        "x.parquet",
        "",
        None,
    ]
    assert_maps(spark, run_files.object_path, expected | dict.fromkeys(malformed_names))


def test_safe_ratio_is_null_when_undefined(spark):
    expected = {
        (1.0, 4.0): 0.25,
        (1.0, 0.0): None,
        (None, 1.0): None,
        (1e308, 1e-9): None,
    }
    input_type = "struct<part: double, whole: double>"
    assert_maps(
        spark,
        lambda operands: numbers.safe_ratio(operands.part, operands.whole),
        expected,
        input_type,
    )


def test_to_float_accepts_numbers_decimal_strings_and_booleans(spark):
    valid_cases = {
        "1.5": 1.5,
        "-2e3": -2000.0,
        '"1e3"': 1000.0,
        '" 12 "': 12.0,
        '"+.5"': 0.5,
        '"5."': 5.0,
    }
    valid_cases |= {
        "true": 1.0,
        "false": 0.0,
        "0.30000000000000004": 0.30000000000000004,
    }
    invalid_inputs = [
        "null",
        "[1]",
        '{"usd": 1}',
        "1e400",
        '"1e400"',
        '""',
        '"abc"',
        '"true"',
        '"NaN"',
    ]
    invalid_inputs += [
        '"Infinity"',
        '"0x10"',
        '"1_000"',
        '"1d"',
        '"1f"',
        '"1,5"',
        '"\\t1"',
        '"1\\n"',
    ]
    assert_maps(
        spark,
        make_json_number_parser(payloads.to_float),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_to_integer_rounds_half_to_even_and_preserves_int64_precision(spark):
    expected = {
        "0.5": 0,
        "1.5": 2,
        "2.5": 2,
        "-2.5": -2,
        '"2.5000000000000001"': 3,
        "true": 1,
    }
    expected |= {
        '"1.2e12"': 1_200_000_000_000,
        '" 7 "': 7,
        '"1e-999999999"': 0,
        '"x"': None,
    }
    expected |= {str(value): value for value in (2**53 + 1, 2**63 - 1, -(2**63))}
    assert_maps(spark, make_json_number_parser(payloads.to_integer), expected)


def test_only_numbers_outside_int64_range_overflow(spark):
    overflowing = [
        str(2**63),
        str(-(2**63) - 1),
        f'"{2**63}"',
        "1e19",
        "1e400",
        '"-1e400"',
        "9" * 50,
    ]
    non_overflowing = [
        str(2**63 - 1),
        f'"{-(2**63)}"',
        "1e18",
        "null",
        '"Infinity"',
        '"junk"',
        "[]",
        None,
    ]
    expected = dict.fromkeys(overflowing, True) | dict.fromkeys(non_overflowing, False)
    assert_maps(
        spark, lambda text: payloads.overflows_integer(F.parse_json(text)), expected
    )


def test_detects_fractions_beyond_double_precision(spark):
    expected = {"2": False, "2.0": False, '"2e3"': False, "1e30": False, "true": False}
    expected |= {"2.5": True, '"1e-30"': True, "9007199254740993.5": True}
    assert_maps(spark, make_json_number_parser(payloads.has_fraction), expected)


def test_is_json_requires_single_complete_value(spark):
    valid_inputs = ["[]", " {} \n", "1", "null", '"text"', '[{"a": [1, 2]}]']
    invalid_inputs = [
        None,
        "",
        " ",
        "[",
        "[] []",
        "1,2",
        "[1],[2]",
        "[1]]",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
    ]
    assert_maps(
        spark,
        payloads.is_json,
        dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False),
    )


def test_parse_json_objects_requires_array_of_objects(spark):
    def extract_ids(text):
        return payloads.parse_json_objects(text, build_schema(id=TEXT), "id")["id"]

    expected = {"[]": [], '[{"id": "a", "x": [{}]}, {}]': ["a", None]}
    invalid_inputs = [
        '{"id": "a"}',
        "[{}, 1]",
        "[{}, null]",
        "[[]]",
        "[{}] x",
        '[{}],[{"id": "b"}]',
        "[{}",
    ]
    assert_maps(spark, extract_ids, expected | dict.fromkeys(invalid_inputs))


@settings(deadline=None)
@given(st.lists(st.lists(st.floats(allow_nan=False), max_size=5), max_size=5))
def test_list_padding_round_trips(lists):
    column = pa.array(lists, pa.list_(pa.float64()))
    assert arrays.from_padded(*arrays.to_padded(column)).to_pylist() == lists


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_connected_components_use_smallest_node_as_root(edges):
    roots = arrays.merge_roots(np.arange(30), *np.array(edges).T)
    assert dict(enumerate(roots.tolist())) == components_of(range(30), edges)
