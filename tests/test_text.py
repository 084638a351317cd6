"""Fuzz the text parsers against Python equivalents, applying one or two edits to valid inputs."""

import random
import re
from datetime import date

from pyspark.sql import functions as F

from starloom.functions.text import WHITE_SPACE, strip, to_day, to_integer
from tests.support import create_dataframe

FUZZ_CHARACTERS = (
    "0159--++ .TLe_~:\x00\x1c\x7f\N{DEVANAGARI DIGIT ONE}\N{ZERO WIDTH SPACE}"
)


def generate_mutations(*values):
    rng, mutations = random.Random(5), set(values)
    for _ in range(20_000):
        text = rng.choice(values)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            replacement = rng.choice(
                ["", rng.choice(WHITE_SPACE), *rng.sample(FUZZ_CHARACTERS, 3)]
            )
            text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
        mutations.add(text)
    return sorted(mutations)


def assert_matches_python_parser(spark, spark_parser, python_parser, texts):
    df = create_dataframe(spark, [(text,) for text in texts], "text string")
    parsed = dict(df.select("text", spark_parser(F.col("text"))).collect())
    assert parsed == {text: python_parser(text) for text in texts}


def test_strip(spark):
    assert_matches_python_parser(
        spark,
        strip,
        lambda text: text.strip(WHITE_SPACE),
        generate_mutations("", " a b ", "\xe9"),
    )


def test_integer_parsing(spark):
    def parse_integer(text):
        match = re.fullmatch("[+-]?[0-9]+", text.strip(WHITE_SPACE))
        return (
            int(match[0]) if match and int(match[0]) in range(-(2**63), 2**63) else None
        )

    texts = generate_mutations(
        "7", "-30", " +007 ", str(2**63 - 1), str(-(2**63)), "0" * 30 + "1"
    )
    assert_matches_python_parser(spark, to_integer, parse_integer, texts)


def test_date_parsing(spark):
    def parse_date(text):
        match = re.fullmatch("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text)
        try:
            return date(*map(int, match.groups())) if match else None
        except ValueError:
            return None

    texts = generate_mutations(
        "2020-02-29", "2019-9-6", "2019-1-31", "2019-10-1", "0001-01-01", "1900-02-28"
    )
    assert_matches_python_parser(spark, to_day, parse_date, texts)
