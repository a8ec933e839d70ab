"""Edge-case tests for the ID, timestamp and text functions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lacuna.functions import ids, text, times
from lacuna.functions.times import OPEN_END
from tests.support import at, frame

INVALID_TIMESTAMPS = [
    "",
    "N/A",
    "2023-02-30",
    "0000-01-01",
    "2024-1-5",
    "2024-01-05Z",
    "2024-01-05T10:00",
    "2024-01-05T24:00:00",
    "2024-01-05T10:00:00.1234567Z",
    "2024-01-05T10:00:00+0530",
    " 2024-01-05",
    "2024-01-05\n",
    "２０２４-01-05",
    None,
]

TEXT_CASES = {
    times.parse_wall_time: {
        "2024-03-10": at("2024-03-10"),
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "2024-03-10T02:30:00.5+05:30": at("2024-03-10 02:30:00.5"),
        "9999-12-31T23:59:59.999999Z": OPEN_END,
        **dict.fromkeys(INVALID_TIMESTAMPS),
    },
    times.parse_utc_time: {
        "2024-03-10": at("2024-03-10"),
        "2024-03-10T08:00:00+05:30": at("2024-03-10 02:30"),
        "2024-03-10T02:00:00-00:30": at("2024-03-10 02:30"),
        "2024-03-10T02:30:00Z": at("2024-03-10 02:30"),
        **dict.fromkeys(INVALID_TIMESTAMPS),
    },
    times.parse_date: {
        "2024-2-9": date(2024, 2, 9),
        "2023-02-29": None,
        "24-02-09": None,
        "2024-02-09 ": None,
    },
    ids.short_name_of: {
        "SEA_TEMP___1_0": "SEA_TEMP",
        "A___B___2": "A___B",
        "A____1": "A_",
        "___": "",
        "PLAIN": None,
    },
    ids.version_of: {"SEA_TEMP_L2___2_1_3": "2.1.3", "A___": "", "PLAIN": None},
    ids.platform_of: {"SEA_TEMP___1": "SEA", "PLAIN": "PLAIN"},
    ids.safe_key: {"Ångström / 0.5°___1": "Ångström_0_5____1"},
    ids.report_name: {"A___B___1_0": "A___B_1_0_filtered_time_gaps.csv", "PLAIN": None},
    text.parse_int: {
        "+20": 20,
        "-2147483648": -(2**31),
        "2147483648": None,
        "2.5": None,
        " 1": None,
        "": None,
    },
    text.strip: {"  a b\t": "a b", "  ": ""},
    text.cause_of: {" Safe MODE : a: b": "safe mode", "ÉCLIPSE": "Éclipse", ":x": ""},
}
TIME_CASES = {
    times.cover_end: {
        at("2024-03-10 01:59:59"): at("2024-03-10 02:00"),
        at("2024-03-10 02:30:00.999999"): at("2024-03-10 02:30:01"),
        at("1969-12-31 23:59:58.5"): at("1969-12-31 23:59:59"),
        at("9999-12-31 23:59:59"): OPEN_END,
        None: None,
    },
    times.render: {
        at("2024-03-10 02:30"): "2024-03-10 02:30:00",
        at("0900-01-01 00:00:00.05"): "0900-01-01 00:00:00.050000",
    },
    times.render_iso: {
        at("2024-03-10 02:30"): "2024-03-10T02:30:00.000000Z",
        OPEN_END: "9999-12-31T23:59:59.999999Z",
    },
    times.epoch_micros: {
        at("2024-03-10 02:30:00.5"): 1_710_037_800_500_000,
        OPEN_END: 253_402_300_799_999_999,
    },
}


@pytest.mark.parametrize("function", [*TEXT_CASES, *TIME_CASES])
def test_known_values(spark, function):
    data_type = "string" if function in TEXT_CASES else "timestamp_ntz"
    cases = (TEXT_CASES | TIME_CASES)[function]
    input_df = frame(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(input_df.select("value", function("value")).collect()) == cases


def test_malformed_json_yields_null_fields(spark):
    # Synthetic JSON documents, each malformed in a different way.
    malformed_bodies = [
        '{"a": "x", "b": [{"c":',
        '{"a": "x", "b": [{}',
        '{"a": "x"} junk',
        '{"a": "x"}}',
        '{"a": "x"} junk}',
        '{"a": "x"}{"a": "y"}',
        '{"a": "x"}, {"_seal": 0}',
        '{"a": "x"}]}',
        '{"a": "x", "b": 5}}',
        "{'a': 'x'}",
        '[{"a": "x"}]',
        "",
        None,
    ]
    documents_df = frame(
        spark, "body string", [(body,) for body in [' {"a": "x"}\n', *malformed_bodies]]
    )
    parsed_df = text.with_parsed_json(
        documents_df, "document", "body", "a string, b array<struct<c string>>"
    )
    assert parsed_df.select(F.count("document.a")).first()[0] == 1


def test_schema_mismatch_nulls_only_the_mismatched_value(spark):
    bodies = ['{"a": "x", "b": [5, {"c": "y"}, []]}', '{"b": "[]", "a": "z"}']
    documents_df = frame(spark, "body string", zip(bodies))
    parsed_df = text.with_parsed_json(
        documents_df, "document", "body", "a string, b array<struct<c string>>"
    )
    assert dict(parsed_df.select("document.a", "document.b.c").collect()) == {
        "x": [None, "y", None],
        "z": None,
    }
