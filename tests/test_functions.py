"""Test column expressions against hand-computed results. The corrupted inputs are synthetic."""

import random
from datetime import date, datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests import rows
from tests.dirty_tables import BAD_CLOCKS, DAYS
from trackspark import schemas
from trackspark.functions import clock, content_ids, dates
from trackspark.functions.strict_json import SENTINEL_KEY, decode_object, is_json_value
from trackspark.functions.time_classes import FIVE_MINUTES, TWO_MINUTES
from trackspark.model import facts

VALUE = "value"


@pytest.fixture
def evaluate(spark):
    """Apply a column function to values and return a dict mapping each value to its result."""

    def apply_to_values(column_fn, values):
        df = spark.createDataFrame(pa.table({VALUE: list(values)}))
        return dict(df.select(VALUE, column_fn(col(VALUE))).collect())

    return apply_to_values


def test_clock_seconds(evaluate):
    expected = {
        "00:00:00": 0.0,
        "00:01:08.21": 68.21000000000001,
        "99:99:99": 362439.0,
        None: None,
    }
    expected |= dict.fromkeys(BAD_CLOCKS)
    assert evaluate(clock.clock_seconds, expected) == expected


def test_clock_minute_rounds_half_to_even(evaluate):
    expected = {
        "00:00:30": 0,
        "00:00:30.01": 1,
        "00:01:30": 2,
        "01:02:30": 62,
        "1:00": None,
    }
    assert evaluate(clock.clock_minute, expected) == expected


def test_playing_time(spark):
    cases = [
        ("00:10:00", "00:20:00.5", 5400.0, 600.5),
        ("00:10:00", None, 5400.0, 4800.0),
        ("00:10:00", None, None, None),
        ("00:10:00", "00:09:00", None, -60.0),
        (None, "00:20:00", 5400.0, 0.0),
        (None, None, None, 0.0),
        (None, "late", 5400.0, None),
        ("early", None, 5400.0, None),
    ]
    df = spark.createDataFrame(
        cases, "start string, end string, length double, time double"
    )
    result_df = df.withColumn("time", clock.playing_time(df.start, df.end, df.length))
    assert result_df.collect() == cases


def test_calendar_day_is_strict(evaluate):
    expected = {
        "2000-02-29": date(2000, 2, 29),
        "0000-01-01": None,
        **dict.fromkeys(DAYS),
    }
    assert evaluate(dates.calendar_day, expected) == expected


def test_wall_clock_ignores_utc_offset_and_session_time_zone(evaluate, configured):
    expected = {
        "2025-03-30T02:30:00": datetime(2025, 3, 30, 2, 30),
        "2025-09-01T20:00:00Z": datetime(2025, 9, 1, 20),
        "2025-09-01T20:00:00-03:30": datetime(2025, 9, 1, 20),
        "2025-09-01T20:00:00+0200": None,
        "2025-09-01T24:00:00": None,
        "2025-09-31T20:00:00": None,
    }
    with configured({"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert evaluate(dates.wall_clock, expected) == expected


@pytest.mark.parametrize(
    "classes, expected",
    [
        (FIVE_MINUTES, {0.0: "0-5", 299.999: "0-5", 300.0: "5-10", 9299.9: "150-155"}),
        (FIVE_MINUTES, dict.fromkeys([9300.0, -0.001, 1e300, None])),
        (TWO_MINUTES, {119.5: "0-2", 120.0: "2-4", 9119.9: "150-152", 9120.0: None}),
    ],
)
def test_time_bucket_boundaries(spark, classes, expected):
    timestamps_df = spark.createDataFrame(pa.table({"timestamp": list(expected)}))
    labelled_df = timestamps_df.withColumn("class_no", classes.number()).select(
        "timestamp", classes.label()
    )
    assert dict(labelled_df.collect()) == expected


def test_plain_decimal_returns_shortest_round_trip_string(evaluate):
    rng = random.Random(1)
    values = [0.0, 3.0, -0.5, 0.0005, 0.001, 1e7, 123456789.125, -1.5e-7]
    values += [
        60 * minute + hundredths / 100
        for minute in (1, 44)
        for hundredths in range(6000)
    ]
    values += [rng.uniform(-100, 100) for _ in range(2000)]
    values += [
        2.0**-24,
        2.0**-44,
        2.82879384806159e17,
        2e23,
        -1e22,
        5e-324,
        1.7976931348623157e308,
    ]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-30, 15) for _ in range(2000)]
    expected = {value: np.format_float_positional(value, trim="0") for value in values}
    assert evaluate(content_ids.plain_decimal, values) == expected


def test_negative_zero_is_formatted_as_zero(evaluate):
    assert list(evaluate(content_ids.plain_decimal, [-0.0]).values()) == ["0.0"]


def test_fact_ids_are_content_hashes(spark):
    frame_row = rows.frame(
        rows.sample(55, -0.5, 3.0), holder=7, timestamp="00:01:08.21", match_id=9
    )
    frames_df = rows.table(spark, schemas.TRACKING_FRAMES, [frame_row])
    metadata_df = rows.table(
        spark, schemas.MATCH_METADATA, [rows.document(9, rows.player(7))]
    )

    assert facts.spatial_fact(frames_df).first().id == rows.digest(
        "55.0" + "1.0" + "68.21000000000001" + "-0.5" + "3.0" + "nan" + "9.0"
    )
    assert facts.possession_fact(metadata_df, frames_df).first().id == rows.digest(
        "7.0" + "68.21000000000001" + "9.0" + "100.0"
    )
    assert facts.performance_fact(metadata_df, frames_df).first().id == rows.digest(
        "9" + "7" + "100" + "68.21000000000001" + "LeftBack" + "000" + "False" + "0"
    )


def test_is_json_value_requires_single_complete_value(evaluate):
    valid_json = ["{}", " [1, {}] ", "null", "7", '"text"', '{"a":\n1}']
    invalid_json = [
        "",
        " ",
        "{",
        "{}{}",
        "{},{}",
        "1,2",
        "{} x",
        "1]",
        "{'a': 1}",
        "NaN",
        '{"a":1,}',
    ]
    expected = {**dict.fromkeys(valid_json, True), **dict.fromkeys(invalid_json, False)}
    assert evaluate(is_json_value, expected) == expected


def test_decode_object_requires_all_values_to_match_schema(evaluate):
    schema = schemas.build_struct(
        name=schemas.STRING, count=schemas.INT, size=schemas.DOUBLE
    )
    expected = {
        '{"size": 2, "other": [1], "name": "Zo\\u00eb"}': ("Zoë", None, 2.0),
        '{"name": null, "count": -3}': (None, -3, None),
        '{"name": "null", "Count": 1}': ("null", None, None),
    }
    invalid_inputs = [
        '{"name": 7}',
        '{"name": {}}',
        '{"count": 1.0}',
        '{"count": "1"}',
        '{"count": ""}',
        '{"count": 2147483648}',
        '{"size": "1.5"}',
        '{"size": "NaN"}',
        '{"size": "Infinity"}',
        '{"size": true}',
        '{"count": 1} {"count": 2}',
        f'{{}}, {{"{SENTINEL_KEY}": 0}}]}}',
        "[{}]",
        "null",
    ]
    expected |= dict.fromkeys(invalid_inputs)
    assert (
        evaluate(lambda json_col: decode_object(json_col, schema), expected) == expected
    )
