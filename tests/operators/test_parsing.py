"""Tests for JSON parsing with strict syntax and lenient types. All malformed JSON here is synthetic."""

import json

from gridledger.operators.parsing import with_parsed_json
from gridledger.schemas.types import BIGINT, STRING, array_of, record
from tests.support import records

ITEM_SCHEMA = record(
    id=BIGINT, name=STRING, parts=array_of(record(sizes=array_of(BIGINT)))
)


def parse_items(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [
        row["item"]
        for row in records(with_parsed_json(df, "text", ITEM_SCHEMA, "item"))
    ]


def test_returns_null_unless_input_is_single_valid_json_object(spark):
    texts = [
        None,
        "",
        "null",
        "[]",
        '[{"id": 1}]',
        '{"id": 1',
        '{"id": 1} and more',
        '{"id": 1}, {"id": 2}',
        "{'id': 1}",
        '{"id": NaN}',
        '{"id": "n/a", "parts": [{"sizes": [1}]}',
        "<html></html>",
        '{"id": 1}], "x": [1',
        '{"id": 1}], "x": [',
        '{"id": 1}], "_": [{"id": 2}',
        '{"id": 1}]}, "x": {"y": [',
        '{"id": 1}]}}',
        '{"id": "n/a"}, "x": 1',
    ]
    assert parse_items(spark, texts) == [None] * len(texts)


def test_malformed_json_detection_matches_python_parser(spark):
    valid_json = '{"id": "n/a", "new": [{"a": "}]"}], "parts": [7, {"sizes": [1, true]}], "name": "x"}'
    texts = [
        valid_json[:offset] + suffix
        for offset in range(len(valid_json))
        for suffix in (
            "",
            valid_json[offset + 1 :],
            *(char + valid_json[offset:] for char in '{}[],:"1'),
        )
    ]

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    parsed = dict(zip(texts, parse_items(spark, texts), strict=True))
    assert [
        text
        for text, item in parsed.items()
        if (item is not None) != is_json_object(text)
    ] == []


def test_type_mismatch_does_not_affect_other_values(spark):
    texts = [
        '{"id": "n/a", "name": 12, "new": {"id": 3}}',
        '{"parts": [7, {"sizes": [1, "x", 3]}, {"sizes": {}}], "id": 2, "name": [true]}',
        '\n{\n "name": "\\u00e9",\n "parts": [], "id": 1.5\n}\n',
    ]
    assert parse_items(spark, texts) == [
        {"id": None, "name": "12", "parts": None},
        {
            "id": 2,
            "name": "[true]",
            "parts": [None, {"sizes": [1, None, 3]}, {"sizes": None}],
        },
        {"id": None, "name": "é", "parts": []},
    ]


def test_number_in_string_field_preserves_original_format(spark):
    numbers = [
        "1.50",
        "1.5",
        "1e3",
        "-0",
        "-0.0E+00",
        "12345678901234567890.5",
        "9" * 30,
    ]
    texts = [f'{{"name" : {number}\n, "parts": [7]}}' for number in numbers]
    assert [item["name"] for item in parse_items(spark, texts)] == numbers

    embedded_json = '{"name": 1.50, "a": 1}'
    edge_cases = [
        json.dumps({"name": embedded_json}),
        '{"name": 01.5}',
        '{"name": 1.}',
        '{"name": 1.5x}',
    ]
    assert [item and item["name"] for item in parse_items(spark, edge_cases)] == [
        embedded_json,
        None,
        None,
        None,
    ]
