import pytest

from fitloom.runtime import create_local_dataframe
from fitloom.sources.literals import parse_array_literal, parse_lines

SCHEMA = "id smallint not null, note string, readings array<double>"
# Synthetic input lines, some deliberately invalid, mapped to their expected parse results.
LINES = {
    "(1, 'it''s (a, b)', '{1.5, NULL, -2}')": (
        1,
        "it's (a, b)",
        [1.5, None, -2.0],
        None,
    ),
    "(2,'',NULL)": (2, "", None, None),
    "(3, 'NULL', '{}')": (3, "NULL", [], None),
    "(4, null, '{null}')": (4, None, [None], None),
    "(40000, 'a', '{}')": (None, None, None, "out_of_range"),
    f"(5, 'a', '{{{'9' * 400}}}')": (None, None, None, "out_of_range"),
    "(NULL, 'a', '{}')": (None, None, None, "not_null"),
    "(6, 'it's', '{}')": (None, None, None, "malformed"),
    "(7, bare, '{}')": (None, None, None, "malformed"),
    " ": (None, None, None, "empty"),
    None: (None, None, None, "empty"),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_lines_returns_values_and_rejection_reasons(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    parsed_df = parse_lines(
        create_local_dataframe(spark, zip(LINES), "line string"), "line", SCHEMA
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == LINES


def test_unsupported_type_raises_before_reading_rows(spark):
    with pytest.raises(ValueError, match="map"):
        parse_lines(
            create_local_dataframe(spark, [], "line string"), "line", "m map<int,int>"
        )


def test_parses_array_literals_and_returns_null_for_invalid_input(spark):
    valid_cases = {"{1, -2,NULL}": [1, -2, None], " { } ": []}
    cases = valid_cases | dict.fromkeys(
        ["{1.5}", "{3000000000}", "{1", "1,2", "{1}''{2}", "NULL", None]
    )
    parsed_df = create_local_dataframe(spark, zip(cases), "text string").select(
        "text", parse_array_literal("text", "int")
    )
    assert dict(parsed_df.collect()) == cases
