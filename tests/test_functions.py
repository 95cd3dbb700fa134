"""JSON and calendar expressions. The broken JSON here is made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import at, make_df, get_physical_plan, collect_rows, settings
from tillhouse.functions.json_text import (
    as_decimal,
    as_integer,
    minify_json,
    member_names,
    members,
    to_json_object,
    parse_typed_members,
    with_members,
)
from tillhouse.functions.utc import (
    timestamp_literal,
    format_iso_timestamp,
    add_seconds,
    utc_date,
    utc_hour,
    utc_month,
)


def evaluate(column, texts):
    df = make_df([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column).collect()]


def test_members_parses_values_as_strings():
    cases = {
        "{}": {},
        '{"a":"x:y, é}"}': {"a": "x:y, é}"},
        '{"a":""}': {"a": ""},
        '{"a_1":120}': {"a_1": "120"},
        ' {"a" : "caf\\u00e9 \\"x\\""}\n': {"a": 'café "x"'},
        '{"a":null,"b":true,"c":-12}': {"a": None, "b": "true", "c": "-12"},
        '{"a":1.50,"b":1e3}': {"a": "1.50", "b": "1e3"},
        '{"c":0.0001,"d":123456789.125}': {"c": "0.0001", "d": "123456789.125"},
        '{"a": {"z": [1, 2], "b": "x y"}, "b": 2.50}': {
            "a": '{"z":[1,2],"b":"x y"}',
            "b": "2.50",
        },
        '{"a":[19.90, -0]}': {"a": "[19.90,-0]"},
        '{"b":{"c":12345678901234567890.25}}': {"b": '{"c":12345678901234567890.25}'},
        '{"a":["1.50",1.50,"$1"]}': {"a": '["1.50",1.50,"$1"]'},
        '{"a":"ratio \\":1.50\\\\","b":0.10}': {"a": 'ratio ":1.50\\', "b": "0.10"},
        '{"a":"'
        + "long \\n 1.5 " * 50_000
        + '","b":1.0}': {"a": "long \n 1.5 " * 50_000, "b": "1.0"},
    }
    assert evaluate(members("text"), cases) == list(cases.values())


def test_members_is_null_unless_input_is_a_single_valid_object():
    texts = [
        None,
        "",
        "null",
        "7",
        '"a"',
        "[]",
        '[{"a":1}]',
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01.5}',
    ]
    texts += [
        '{"a":01}',
        '{"a":"raw\ttab"}',
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1}{"b":2}',
        '{"a":1},{"b":2}',
    ]
    texts += [
        '{"a":1},{}] junk',
        '{"a":1},null]',
        '{"a":1.5},{"":"   "}]',
        "{1.5:2.5}",
        '{"a":1.}',
        '{"a":[1.5-2]}',
    ]
    assert evaluate(members("text"), texts) == [None] * len(texts)


def test_duplicate_key_is_listed_once_and_resolves_to_first_value():
    df = with_members(
        make_df([('{"a":1,"a":2}',), ('{"a":1.0,"a":2}',)], "text string"), "text"
    )
    assert collect_rows(df.select(member_names("members"), "members.a")) == [
        (["a"], "1"),
        (["a"], "1.0"),
    ]


def test_typed_members_preserve_json_types_and_keep_last_duplicate_key():
    text = '{"a":0,"s":"[true]","b":true,"n":-1.50,"o":{"x":""},"l":[],"z":null,"\\"":"{}","a":"7"}'
    typed_df = make_df([(text,)], "text string").select(
        parse_typed_members("text").alias("typed")
    )
    assert collect_rows(typed_df.select("typed.type", to_json_object("typed"))) == [
        (
            [
                "string",
                "boolean",
                "number",
                "object",
                "array",
                "null",
                "string",
                "string",
            ],
            text.replace('"a":0,', ""),
        )
    ]


def test_filters_do_not_reparse_json(spark):
    parsed_df = with_members(spark.range(1).selectExpr("string(id) AS text"), "text")
    filtered_df = parsed_df.where("members['a'] = 'x' OR members['b'] = 'y'")
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        parsed_df
    ).count("from_json")


def test_parses_integers_and_decimals_from_strings():
    integers = {"7": 7, "-7": -7, "007": 7, "2147483647": 2**31 - 1} | dict.fromkeys(
        ["2147483648", "2.0", " 2", "2\n"]
    )
    assert evaluate(as_integer("text"), integers) == list(integers.values())
    amounts = {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), "1e2": 100}
    amounts |= dict.fromkeys(["99999999.995", "NaN", ""])
    assert evaluate(as_decimal("text", "decimal(10,2)"), amounts) == list(
        amounts.values()
    )


def test_minify_json_preserves_whitespace_in_strings():
    assert evaluate(minify_json("text"), ['{ "a b" :\n[1, "\\" c"] }']) == [
        '{"a b":[1,"\\" c"]}'
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_utc_functions_ignore_session_time_zone(spark, zone):
    timestamps = [at("2025-03-09T02:30:00.75"), at("1969-12-31T23:59:59.5"), None]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        df = make_df([(timestamp,) for timestamp in timestamps], "t timestamp")
        fields_df = df.select(
            utc_date("t"),
            utc_month("t"),
            utc_hour("t"),
            format_iso_timestamp("t"),
            add_seconds("t", 86400),
        )
        assert collect_rows(fields_df) == [
            (
                date(2025, 3, 9),
                date(2025, 3, 1),
                2,
                "2025-03-09T02:30:00",
                at("2025-03-10T02:30:00.75"),
            ),
            (
                date(1969, 12, 31),
                date(1969, 12, 1),
                23,
                "1969-12-31T23:59:59",
                at("1970-01-01T23:59:59.5"),
            ),
            (None,) * 5,
        ]
        literals_df = spark.range(1).select(
            timestamp_literal(date(2025, 3, 9)),
            timestamp_literal(datetime(2025, 3, 9, 2, 30)),
        )
        assert collect_rows(literals_df) == [(at("2025-03-09"), at("2025-03-09T02:30"))]
