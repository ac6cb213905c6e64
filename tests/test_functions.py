"""Edge-case tests for column expressions. The malformed JSON inputs are synthetic."""

from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col, concat_ws, to_json

from tests.compare import canonical_json
from tests.odd_tables import MALFORMED_MESSAGES
from tests.rows import create_df, epoch_ms_at
from tillstream.functions import dates, json_text, text
from tillstream.functions.dates import DayRange
from tillstream.schemas import STRING, build_schema, build_string_schema


@pytest.fixture
def evaluate(spark):
    """Provide a helper that evaluates a column expression and returns results keyed by input."""

    def evaluate_expression(expression, inputs, data_type="string"):
        df = create_df(spark, f"given {data_type}", [(value,) for value in inputs])
        return dict(df.select("given", expression(col("given"))).collect())

    return evaluate_expression


def test_age_counts_completed_years(evaluate):
    expected = {
        "2001-02-28": 20,
        "2001-03-01": 19,
        "2000-02-29": 20,
        "2021-02-28": 0,
        **dict.fromkeys(
            ["2021-03-01", "2001-02-29", "2001-2-3", "2001-02-03 ", "", None]
        ),
    }
    assert (
        evaluate(lambda birth_date: dates.age_years(birth_date, "2021-02-28"), expected)
        == expected
    )


def test_age_reference_date_defaults_to_today(evaluate):
    expected_age = datetime.now(UTC).year - 2000
    assert evaluate(dates.age_years, ["2000-01-01"]) == {"2000-01-01": expected_age}


def test_utc_day_and_hour_ignore_session_time_zone(evaluate):
    expected = {
        epoch_ms_at(): "2024-01-15 00",
        epoch_ms_at(milliseconds=-1): "2024-01-14 23",
        0: "1970-01-01 00",
        -1: "1969-12-31 23",
    }

    def format_day_and_hour(ts):
        return concat_ws(" ", dates.utc_day(ts), dates.utc_hour(ts))

    assert evaluate(format_day_and_hour, expected, "long") == expected


def test_to_local_ms_handles_daylight_saving_time(evaluate):
    expected = {
        epoch_ms_at(): epoch_ms_at(hours=1),
        epoch_ms_at(days=180): epoch_ms_at(days=180, hours=2),
        2**63 - 1: 2**63 - 1,
    }
    assert (
        evaluate(lambda ts: dates.to_local_ms(ts, "Europe/Paris"), expected, "long")
        == expected
    )


def test_timestamp_parsing_requires_exact_format_and_valid_datetime(evaluate):
    invalid_timestamps = [
        "2023-02-29 10:00:00",
        "2024-01-15 24:00:00",
        "2024-01-15 10:00:60",
        "2024-01-15 10:00:00\n",
        "2024-01-15 10:00:00.5",
        "２０２４-01-15 10:00:00",
        "0000-00-00 00:00:00",
        None,
    ]
    expected = {
        "2024-01-15 23:59:59": epoch_ms_at(days=1, seconds=-1),
        **dict.fromkeys(invalid_timestamps),
    }
    assert evaluate(dates.text_ms, expected) == expected


@pytest.mark.parametrize("day", ["2024-02-30", "20240115", "2024-1-5", "", None])
def test_parse_day_rejects_invalid_dates(day):
    with pytest.raises(ValueError):
        dates.parse_day(day)


def test_day_range_bounds_are_inclusive():
    days = ["2024-01-13", "2024-01-14", "2024-01-15", "2024-01-16", None]
    assert [day for day in days if day in DayRange(days[1], days[2])] == days[1:3]
    assert [day for day in days if day in DayRange(last=days[1])] == days[:2]
    assert all(day in DayRange() for day in days)
    with pytest.raises(ValueError):
        DayRange(days[2], days[1])


def test_tokens_are_han_characters_or_alphanumeric_runs(evaluate):
    expected = {
        "Zuvo-X7手机(Pro_2)": ["zuvo", "x7", "手", "机", "pro", "2"],
        "Ｚｕｖｏ CAFÉ📱 İΣ": ["ｚｕｖｏ", "café", "iσ"],
        "?!": [],
        None: None,
    }
    assert evaluate(text.tokens, expected) == expected


@pytest.mark.parametrize(
    ("matches", "query", "found"),
    [
        (text.matches_all, "机手 ZUVO", ["手机\nzuvo", "Zuvo手x机"]),
        (text.matches_any, "zuvo red", ["手机\nzuvo", "Zuvo手x机", "Red-sea"]),
        (text.matches_all, ".* (", []),
        (text.matches_any, "", []),
    ],
)
def test_matches_whole_tokens_only(evaluate, matches, query, found):
    names = ["手机\nzuvo", "Zuvo手x机", "Zuvo2 手机", "Red-sea", "redder", "", None]
    match_results = evaluate(lambda name: matches(name, query), names)
    assert [name for name in names if match_results[name]] == found


def test_highlight_wraps_all_matching_tokens_without_truncating(evaluate):
    filler = "plain words " * 2000
    expected = {
        "ZUVO手机 zuvos": "<em>ZUVO</em><em>手</em><em>机</em> zuvos",
        f"{filler}📱Zuvo": f"{filler}📱<em>Zuvo</em>",
        "": "",
        None: None,
    }
    assert (
        evaluate(lambda name: text.highlight(name, "zuvo 手机"), expected) == expected
    )


def test_json_parsing_requires_single_complete_object(evaluate):
    schema = build_schema(name=STRING, inner=build_string_schema("name"))
    malformed = [
        '{"name": "a"} x',
        '{"name": "a"}}',
        '{"name": "a"',
        "[{}]",
        "{'name': 1}",
        "1",
        " ",
    ]
    malformed += [
        '{},"x":1',
        "{},{}",
        '{},"whole":true}garbage',
        '{},{"seal":""}]}',
        '{}],"x":[{}',
    ]
    expected = {
        '{"name": 12.0}': ("12.0", None),
        '{"name": 12.0, "inner": "wrong shape"}': ("12.0", None),
        ' {"name": 12, "other": [1]}\n': ("12", None),
        '{"inner": "wrong shape", "name": "kept"}': ("kept", None),
        '{"inner": {}}': (None, (None,)),
        "{}": (None, None),
        **dict.fromkeys([*malformed, '{"name": NaN}', "null", None]),
    }
    assert (
        evaluate(lambda message: json_text.json_object(message, schema), expected)
        == expected
    )


def test_schemaless_object_preserves_numeric_precision_and_nulls(spark):
    payload = '{"id": 12345678901234567890, "price": 0.1234567890123456789, "gone": null, "in": [{}]}'
    parsed = json_text.json_object(
        "value", build_schema(data=json_text.JSON_OBJECT_TYPE)
    )
    df = create_df(spark, "value string", [(f'{{"data": {payload}}}',)]).select(
        parsed.alias("parsed")
    )
    assert canonical_json(
        df.select(to_json("parsed.data")).first()[0]
    ) == canonical_json(payload)


def test_lossless_extraction_preserves_numeric_literals(evaluate):
    data = f'{{"a":[1.2345678901234567891e5,1e400,-0.10,7],"b":{"9" * 50},"c":"say \\"1.5, \\\\"}}'
    message = f'{{"long": "{"x 1.5, " * 50_000}", "data": {data}, "after": 2.5 }}'
    assert evaluate(
        lambda json_col: json_text.extract_object_lossless(json_col, "data"), [message]
    ) == {message: data}


def test_invalid_integers_default_to_zero(evaluate):
    expected = {
        "-12": -12,
        **dict.fromkeys(["1.5", "1e3", "n/a", "", str(2**63), None], 0),
    }
    assert evaluate(json_text.integer_or_zero, expected) == expected


def test_variant_first_does_not_change_parse_results(evaluate):
    # Synthetic inputs: a duplicate key, type mismatches, high-precision numbers and malformed JSON.
    edge_cases = [
        '{"table": "a", "table": "b", "data": {}}',
        '{"table": 5, "data": [1]}',
        '{"table": {}, "data": {"id": 12345678901234567890.25, "gone": null, "in": {"x": [true]}}}',
    ]
    schema = build_schema(table=STRING, data=json_text.JSON_OBJECT_TYPE)

    def parse_messages(variant_first):
        parse = partial(
            json_text.json_object, schema=schema, variant_first=variant_first
        )
        return {
            message: (
                body.table,
                body.data
                and {key: variant.toJson() for key, variant in body.data.items()},
            )
            for message, body in evaluate(
                parse, [*edge_cases, *MALFORMED_MESSAGES]
            ).items()
            if body is not None
        }

    assert parse_messages(variant_first=True) == parse_messages(variant_first=False)
