"""Fuzz the CSV and JSON parsing expressions against Python's csv and json modules, including malformed input."""

import csv
import io
import json
import random

from pyspark.sql.functions import col, transform, when

from linepulse.functions.csv_text import split_fields, unquote
from linepulse.functions.json_text import parse_object, string_value
from linepulse.toolkit.small_tables import create_local_dataframe


def _evaluate(spark, texts, expression) -> dict:
    return dict(
        create_local_dataframe(spark, "text STRING", zip(texts))
        .select("text", expression)
        .collect()
    )


def test_fields_written_by_csv_module_round_trip(spark):
    rng, expected = random.Random(3), {}
    for _ in range(2000):
        fields = [
            "".join(rng.choices('a é,"\\\t', k=rng.randrange(4)))
            for _ in range(rng.randrange(2, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(fields)
        expected[buffer.getvalue()] = [field or None for field in fields]
    expected |= dict.fromkeys(['"open', 'a,"b"c', 'a"b', '"a""', ' "a"'])
    assert (
        _evaluate(spark, expected, transform(split_fields(col("text")), unquote))
        == expected
    )


def test_json_is_accepted_exactly_when_the_json_module_accepts_it(spark):
    valid_json = '{"skipped": [1.5e3, -0, {"deep": null}, "a\\n\\u00e9"], "name": "é \\"x\\"", "after": true}'
    rng, texts = random.Random(5), {valid_json}
    for _ in range(6000):
        text = valid_json
        for _ in range(rng.randrange(1, 3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"{}[]\",:\\'0.-+e/ \n\t"])
                + text[pos + rng.randrange(2) :]
            )
        texts.add(text)

    def get_expected_name(text):
        try:
            value = json.loads(text)
        except ValueError:
            return "refused"
        return value.get("name")

    parsed = parse_object(col("text"), "name: VARIANT")
    actual = _evaluate(
        spark,
        texts,
        when(parsed.isNull(), "refused").otherwise(string_value(parsed["name"])),
    )
    assert {
        text: name for text, name in actual.items() if name != get_expected_name(text)
    } == {}
