from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.rows import create_df
from wakeline.functions import strict_json


def test_accepts_only_single_object_without_duplicate_keys(spark):
    accepted = ["{}", ' \n{"a": [1, {"a": 2}], "A": null}\t', '{"a":"]"}']
    # Synthetic, deliberately invalid JSON inputs.
    rejected = [
        *(
            None,
            "",
            " ",
            "null",
            "5",
            '"{}"',
            "[{}]",
            "{",
            '{"a":1,}',
            "{'a':1}",
            '{"a":NaN}',
            '{"a":01}',
        ),
        *(
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{}],[",
            "{},0]",
            '{"a":1,"a":1}',
            '{"a":{"b":1,"b":2}}',
            '{"a":"\t"}',
        ),
    ]
    expected = [
        (text, text in accepted, text in accepted) for text in accepted + rejected
    ]
    parsed = strict_json.parse_object(F.col("text"), strict_json.VARIANT_MAP_TYPE)
    input_df = create_df(spark, "text string", zip(accepted + rejected))
    assert_rows_equal(
        input_df.select(
            "text", strict_json.is_object(F.col("text")), parsed.isNotNull()
        ),
        expected,
    )


def test_json_types(spark):
    types = {
        '"5"': "string",
        "5": "number",
        "5.5": "number",
        "5e300": "number",
        "true": "boolean",
        "null": "null",
    }
    types |= {'{"a(":1}': "object", "[1.5]": "array"}
    input_df = create_df(spark, "text string", zip(types))
    assert_rows_equal(
        input_df.select("text", strict_json.json_type(F.parse_json(F.col("text")))),
        types.items(),
    )


def test_parse_exact_long_accepts_only_integers_in_range(spark):
    valid_cases = {
        "5": 5,
        "-007": -7,
        "5.0": 5,
        "-0.0": 0,
        "12e3": 12000,
        "1200E-2": 12,
        "0.5e1": 5,
        "0e99999999999": 0,
    }
    valid_cases |= {
        "9223372036854775807.000": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
    }
    invalid_inputs = [
        "5.5",
        "5.000000000000000000000000000000000000000001",
        "1e-1",
        "1e19",
        "9223372036854775808",
        "1e400",
    ]
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    input_df = create_df(spark, "text string", zip(expected))
    assert_rows_equal(
        input_df.select("text", strict_json.parse_exact_long(F.col("text"))),
        expected.items(),
    )
