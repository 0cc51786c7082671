"""Parse lines of SQL-style literal values, such as `(44, NULL, 2.5, '{3,-1}')`, into typed columns.

Lines are validated and split by regular expressions inside the JVM. Invalid lines are flagged
instead of raising an error. All quantifiers in the patterns are possessive, so very long lines
match in linear time without overflowing the stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from fitloom.functions.sql_text import quoted

# Rejection reasons for invalid lines.
EMPTY = "empty"
MALFORMED = "malformed"
OUT_OF_RANGE = "out_of_range"
NOT_NULL = "not_null"

_NULL = "(?i:null)"
_INTEGER = "[+-]?+[0-9]++"
_DECIMAL = rf"{_INTEGER}(?:\.[0-9]++)?+"
_QUOTED = "'(?:[^']++|'')*+'"
_FIELD = f"{_QUOTED}|[^ ,()]++"
_QUOTE = "chr(39)"


def parse_lines(lines_df: DataFrame, text_col: str, schema: str) -> DataFrame:
    """Parse `text_col` and add the columns of `schema`, plus a `reason` column.

    `reason` is null for a valid line. Otherwise it holds the rejection reason, and the parsed
    columns are all null. Columns may be integers, doubles, quoted strings or arrays of numbers in
    quoted braces, and may be declared `not null`.
    """
    fields = StructType.fromDDL(schema).fields
    fields_pattern = " *+, *+".join(
        _literal_pattern(field.dataType) for field in fields
    )
    is_well_formed = col(text_col).rlike(rf"\A *+\( *+{fields_pattern} *+\) *+\z")
    # Explode a single-element array so later filters don't re-evaluate the regex for every column.
    literals = explode(
        array(when(is_well_formed, regexp_extract_all(text_col, lit(_FIELD), 0)))
    )
    split_df = lines_df.select("*", literals.alias("_pieces"))

    value_exprs = []
    overflow_checks = []
    null_checks = ["false"]
    for i, field in enumerate(fields):
        literal_expr = f"_pieces[{i}]"
        value_col = f"_value{i}"
        value_exprs.append(f"{_value_sql(literal_expr, field.dataType)} AS {value_col}")
        overflow_checks.append(_overflow_sql(literal_expr, value_col, field.dataType))
        if not field.nullable:
            null_checks.append(f"{value_col} IS NULL")
    reason_expr = f"""CASE WHEN coalesce(trim({quoted(text_col)}), '') = '' THEN '{EMPTY}'
                      WHEN _pieces IS NULL THEN '{MALFORMED}'
                      WHEN {" OR ".join(overflow_checks)} THEN '{OUT_OF_RANGE}'
                      WHEN {" OR ".join(null_checks)} THEN '{NOT_NULL}' END AS reason"""
    return (
        split_df.selectExpr("*", *value_exprs)
        .selectExpr("*", reason_expr)
        .selectExpr(
            *map(quoted, lines_df.columns),
            *[
                f"if(reason IS NULL, _value{i}, NULL) AS {quoted(f.name)}"
                for i, f in enumerate(fields)
            ],
            "reason",
        )
    )


def parse_array_literal(text_col: str, element_type: str = "double") -> Column:
    """Parse a column of array literals, such as `{3, -1, NULL}`; null if malformed or out of range."""
    data_type = ArrayType(DataType.fromDDL(element_type))
    literal_expr = f"concat({_QUOTE}, {quoted(text_col)}, {_QUOTE})"
    value_expr = _value_sql(literal_expr, data_type)
    checked_value = expr(
        f"if({_overflow_sql(literal_expr, value_expr, data_type)}, NULL, {value_expr})"
    )
    return when(
        expr(literal_expr).rlike(rf"\A{_literal_pattern(data_type)}\z"), checked_value
    )


def _literal_pattern(data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            pattern = _INTEGER
        case DoubleType():
            pattern = _DECIMAL
        case StringType():
            pattern = _QUOTED
        case ArrayType(elementType=IntegralType() | DoubleType() as element_type):
            element_pattern = _literal_pattern(element_type)
            pattern = rf"' *+\{{ *+(?:{element_pattern}(?: *+, *+{element_pattern})*+)?+ *+\}} *+'"
        case _:
            raise ValueError(f"cannot load literals of type {data_type.simpleString()}")
    return f"(?:{pattern}|{_NULL})"


def _value_sql(literal_expr: str, data_type: DataType) -> str:
    """Build SQL that parses a well-formed literal, yielding null if it is NULL or overflows its type."""
    unquoted = f"if(startswith({literal_expr}, {_QUOTE}), substr({literal_expr}, 2, length({literal_expr}) - 2), NULL)"
    if isinstance(data_type, StringType):
        return f"replace({unquoted}, {_QUOTE} || {_QUOTE}, {_QUOTE})"
    if isinstance(data_type, ArrayType):
        literal_expr = f"regexp_extract_all({unquoted}, '[^{{}}, ]++', 0)"
        return f"try_cast({literal_expr} AS {data_type.simpleString()})"
    # Failed casts are slow, so skip the cast for the text NULL, which sorts after signs and digits.
    return f"try_cast(if({literal_expr} < 'N', {literal_expr}, NULL) AS {data_type.simpleString()})"


def _overflow_sql(literal_expr: str, value_expr: str, data_type: DataType) -> str:
    """Build a SQL predicate that is true if a number in a well-formed literal overflows its type."""
    match data_type:
        case IntegralType():
            return f"({value_expr} IS NULL AND {literal_expr} RLIKE '[0-9]')"
        case DoubleType():
            return f"abs({value_expr}) = double('inf')"
        case ArrayType(elementType=DoubleType()):
            return f"arrays_overlap({value_expr}, array(double('inf'), double('-inf')))"
        case ArrayType():
            return f"array_size(array_compact({value_expr})) < regexp_count({literal_expr}, '[0-9]++')"
        case _:
            return "false"
