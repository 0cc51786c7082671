"""Text expressions for word tokenization and coordinate formatting."""

from __future__ import annotations

import unicodedata
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, regexp_replace, when

from fitloom.functions.arrays import ColumnOrName, as_column

_LETTER_BEFORE_NEGATION = r"(\p{L})(?=n't)"
_WORD = r"[\p{L}\p{N}]++(?:'\p{L}++)*+"
# List the assigned emoji ranges explicitly so that emoji newer than the JVM's Unicode tables also match.
_EMOJI_RUNS = groupby(
    map(chr, range(0x1F300, 0x1FB00)), lambda char: unicodedata.category(char) != "Cn"
)
_EMOJI = "".join(
    f"{run[0]}-{run[-1]}"
    for run in [list(run) for is_assigned, run in _EMOJI_RUNS if is_assigned]
)
_SYMBOL = rf"[^\p{{Z}}\p{{C}}]|(?=[\x{{1F300}}-\x{{1FAFF}}])[{_EMOJI}]"


def tokenize_words(text: ColumnOrName) -> Column:
    """Split text into word and punctuation tokens, preserving order, case and Unicode form.

    "didn't" splits into "did" and "n't", while "o'clock" remains one token. Each visible
    non-alphanumeric character becomes a separate token.
    """
    text = as_column(text)
    separated = when(
        text.contains("n't"), regexp_replace(text, _LETTER_BEFORE_NEGATION, "$1 ")
    )
    return regexp_extract_all(separated.otherwise(text), lit(f"{_WORD}|{_SYMBOL}"), 0)


def coordinate_text(x: ColumnOrName, y: ColumnOrName, decimals: int = 0) -> Column:
    """Format `(x, y)` in fixed-point notation with `decimals` places; null if either value is null or non-finite."""
    x, y = (
        as_column(coord).try_cast(f"decimal(38, {decimals})").cast("string")
        for coord in (x, y)
    )
    return concat(lit("("), x, lit(", "), y, lit(")"))
