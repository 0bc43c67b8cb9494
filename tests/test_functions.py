import json
from datetime import date, datetime, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F

from clicktide.functions import times
from clicktide.functions.payloads import parse_payload
from clicktide.runtime import session_settings
from tests.support import assert_rows, at


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def assert_maps(spark, input_type, expression, cases):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"given {input_type}"
    )
    assert_rows(input_df.select("given", expression), cases.items())


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_parse_site_time_requires_valid_timestamp_in_exact_format(spark, any_ansi_mode):
    valid_inputs = [
        "2026-03-08 02:30:00",
        "2024-02-29 23:59:59",
        "1969-12-31 23:59:59",
        "9999-12-31 23:59:59",
    ]
    invalid_inputs = [
        None,
        "",
        "now",
        "2026-02-29 10:00:00",
        "2026-03-02 24:00:00",
        "2026-03-02 10:00:60",
        "0000-01-01 00:00:00",
        "2026-03-02",
        "2026-3-2 10:00:00",
        "2026-03-02T10:00:00",
        "2026-03-02 10:00:00.5",
        "2026-03-02 10:00:00\n",
        " 2026-03-02 10:00:00",
        "2026-03-02 10:00:0 ",
        "2026-03-02 10:00:0Z",
        "2026-03-02 10:00:0.",
        "+026-03-02 10:00:00",
        "٢٠٢٦-03-02 10:00:00",
    ]
    cases = {text: parse_utc(text) for text in valid_inputs} | dict.fromkeys(
        invalid_inputs
    )
    assert_maps(spark, "string", times.parse_site_time("given"), cases)


def test_parse_message_time_requires_and_applies_utc_offset(spark, any_ansi_mode):
    cases = {
        "2026-03-08T02:30:00Z": parse_utc("2026-03-08 02:30:00"),
        "2026-03-08T02:30:00+05:30": parse_utc("2026-03-07 21:00:00"),
        "2026-03-08T22:30:00-03:30": parse_utc("2026-03-09 02:00:00"),
        "2026-03-08T02:30:00-00:30": parse_utc("2026-03-08 03:00:00"),
    }
    invalid_zones = ["", "z", "Z ", "+0530", "+05", "+05:60", "+24:00", ".5Z", "UTC"]
    cases |= dict.fromkeys(
        [
            *(f"2026-03-08T02:30:00{zone}" for zone in invalid_zones),
            "2026-02-30T00:00:00Z",
            None,
        ]
    )
    assert_maps(spark, "string", times.parse_message_time("given"), cases)


def test_pre_epoch_timestamps_round_down(spark):
    input_df = spark.createDataFrame(
        [(parse_utc("1969-12-31 23:59:59.900"),)], "time timestamp"
    )
    converted_df = input_df.select(
        times.epoch_seconds("time"),
        times.utc_date("time"),
        times.floor_time("time", times.HOUR),
        times.format_message_time("time"),
        times.format_time_label("time"),
    )
    hour = parse_utc("1969-12-31 23:00:00")
    assert_rows(
        converted_df,
        [(-1, date(1969, 12, 31), hour, "1969-12-31T23:59:59Z", "1969-12-31 23-59-59")],
    )


def test_formatting_ignores_dst_in_session_time_zone(spark):
    text = "2026-03-08 02:30:00"
    assert_maps(
        spark,
        "timestamp",
        times.format_site_time("given"),
        {parse_utc(text): text, None: None},
    )


def test_period_index_is_exact_beyond_double_precision(spark):
    numbers = [0, -1, -10, -11, 2**62 + 9]
    assert_maps(
        spark,
        "bigint",
        times.period_index("given", 10),
        {number: number // 10 for number in numbers},
    )


def test_shift_back_preserves_fractional_seconds_for_any_delay(spark):
    cases = {
        None: at(0.25),
        10: at(-9.75),
        -5: at(5.25),
        2**31 - 1: at(0.25 - (2**31 - 1)),
    }
    assert_maps(spark, "int", times.shift_back(F.lit(at(0.25)), "given"), cases)


def test_parse_payload_requires_exactly_one_json_object(spark, any_ansi_mode):
    # Synthetic payloads, all intentionally malformed.
    malformed = [
        None,
        b"",
        b" ",
        b"null",
        b"17",
        b'"text"',
        b'[{"value": 1}]',
        b'{"value": 1',
        b'{"user_id": "x", "value": 1',
        b'{"value": 1,}',
        b'{"value": 1} trailing',
        b'{"value": 1}{"value": 2}',
        b'{"value": 1}, {"value": 2}',
        b'{"value": 1}]',
        b'{"user_id": 1, "event_time": "t", "value": 1, "event_type": "a"},{"__end_of_payload__":true}] junk',
        b'{"value": 1, "event_type": {"a":}}',
        b"{'value': 1}",
        b'{"value": NaN}',
        b'{"value": 1, "event_type": "a\xffb"}',
    ]
    cases = dict.fromkeys(malformed, False) | dict.fromkeys(
        [b"{}", b' {\n"value": 1}\n'], True
    )
    assert_maps(spark, "binary", parse_payload("given").isNotNull(), cases)


def test_invalid_field_becomes_null_without_affecting_other_fields(spark):
    user_ids = {
        "-2147483648": -(2**31),
        "2147483648": None,
        '"1"': None,
        "1.0": None,
        "true": None,
    }
    user_ids |= {'{"value": 9}': None, "[1]": None, '""': None, "null": None}
    rows = [
        (f'{{"user_id": {raw_id}, "value": 2, "Value": 3}}'.encode(),)
        for raw_id in user_ids
    ]
    parsed_df = spark.createDataFrame(rows, "payload binary").select(
        parse_payload("payload").alias("fields")
    )
    assert_rows(
        parsed_df.select("fields.user_id", "fields.value"),
        [(user_id, 2) for user_id in user_ids.values()],
    )


def test_non_string_event_type_becomes_compact_json(spark):
    event_types = {
        "7": "7",
        "1.50": "1.5",
        "true": "true",
        "[1, 2]": "[1,2]",
        '{"a": "b"}': '{"a":"b"}',
        "null": None,
    }
    cases = {
        f'{{"event_type": {raw}}}'.encode(): expected
        for raw, expected in event_types.items()
    }
    assert_maps(spark, "binary", parse_payload("given")["event_type"], cases)


def reference_parse_fields(text: str) -> dict | None:
    try:
        fields = json.loads(text)
    except ValueError:
        return None

    def get_int32(name: str) -> int | None:
        value = fields.get(name)
        return value if type(value) is int and -(2**31) <= value < 2**31 else None

    event_time = fields.get("event_time")
    event_type = fields.get("event_type")
    return {
        "user_id": get_int32("user_id"),
        "event_time": event_time,
        "value": get_int32("value"),
        "event_type": event_type,
    }


def test_parse_payload_matches_json_loads_on_valid_and_mutated_payloads(
    spark, any_ansi_mode
):
    # Two synthetic payloads, intentionally corrupted by inserting, replacing or deleting one character.
    valid_payloads = [
        '{"user_id": 987654321, "event_time": "2026-03-02T09:30:00+05:30", "value": -1, "event_type": "play"}',
        '{"user_id":0,"event_time":"","value":214748364,"event_type":"value: 7"}',
    ]
    mutations = {
        text[:position] + character + text[position + num_removed :]
        for text in valid_payloads
        for position, num_removed, character in product(
            range(len(text) + 1), (0, 1), ["", *'07-+.e:,"{}\\ \né٣']
        )
    }
    cases = {text.encode(): reference_parse_fields(text) for text in mutations}
    parsed_df = spark.createDataFrame(zip(cases), "payload binary").select(
        "payload", parse_payload("payload")
    )
    assert {
        bytes(raw): fields and fields.asDict() for raw, fields in parsed_df.collect()
    } == cases
