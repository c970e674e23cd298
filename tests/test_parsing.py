"""Test the parsing expressions against simple character-by-character reference parsers."""

import math
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from quayside.functions.parsing import empty_to_null, parse_as, split_fields
from tests.awkward_data import EDGE_CASE_NUMBERS
from tests.support import evaluate


def enumerate_strings(alphabet, max_length):
    return [
        "".join(t)
        for size in range(max_length + 1)
        for t in product(alphabet, repeat=size)
    ]


def reference_parse_number(text, convert, allowed_chars, is_in_range):
    trimmed = text.strip(" ")
    if not set(trimmed) <= set(allowed_chars):
        return None
    try:
        number = convert(trimmed)
    except ValueError:
        return None
    return number if is_in_range(number) else None


def read_fields(line):
    """Split a line into fields per RFC 4180, returning None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else [field or None for field in fields]


@pytest.mark.parametrize(
    ("data_type", "convert", "allowed", "fits"),
    [
        (IntegerType(), int, "+-0123456789", lambda n: -(2**31) <= n < 2**31),
        (LongType(), int, "+-0123456789", lambda n: -(2**63) <= n < 2**63),
        (DoubleType(), float, "+-0123456789.eE", math.isfinite),
    ],
)
def test_numeric_parsing_matches_reference(spark, data_type, convert, allowed, fits):
    boundary_cases = product((31, 63), (1, -1), (-1, 0))
    boundary_values = [
        str(sign * 2**bits + offset) for bits, sign, offset in boundary_cases
    ]
    texts = [
        *enumerate_strings("1-+.e d", 4),
        *EDGE_CASE_NUMBERS,
        *boundary_values,
        "1\n",
        "1\u2028",
        "0" * 30 + "1",
    ]
    actual = evaluate(spark, texts, "string", lambda text: parse_as(text, data_type))
    assert actual == [
        reference_parse_number(text, convert, allowed, fits) for text in texts
    ]


def test_parse_as_string_returns_input_unchanged(spark):
    texts = [" a ", "", None, "é"]
    assert (
        evaluate(spark, texts, "string", lambda text: parse_as(text, StringType()))
        == texts
    )


def fields_of(line):
    return F.transform(split_fields(line), empty_to_null)


@pytest.mark.parametrize(
    ("alphabet", "longest"), [('a," ', 7), (',"\0\uffff\ufeff\\\r', 5)]
)
def test_split_fields_follows_rfc_4180_for_all_short_lines(spark, alphabet, longest):
    lines = enumerate_strings(alphabet, longest)
    assert evaluate(spark, lines, "string", fields_of) == list(map(read_fields, lines))


def test_quoted_fields_round_trip(spark):
    texts = enumerate_strings('a," \0\uffff\\', 4)[1:]
    lines = [",".join(['"' + text.replace('"', '""') + '"'] * 3) for text in texts]
    assert evaluate(spark, lines, "string", fields_of) == [[text] * 3 for text in texts]


def test_split_fields_returns_null_for_multiline_or_null_input(spark):
    assert (
        evaluate(spark, ["a\nb,c", '"a\nb",c,d', None], "string", fields_of)
        == [None] * 3
    )


def test_long_fields_and_special_characters_are_preserved(spark):
    # Synthetic stress input: 200,000 escaped quotes, with and without a closing quote.
    long_field = 'x""' * 200_000
    lines = [f'1,"{long_field}",z', f'1,"{long_field},z', "\\,\0\u2028,😀\u0085"]
    assert evaluate(spark, lines, "string", fields_of) == [
        ["1", 'x"' * 200_000, "z"],
        None,
        ["\\", "\0\u2028", "😀\u0085"],
    ]
