"""Reading numbers out of scraped stat cells.

Stat cells arrive as text: digits, one-decimal rates, the placeholder ``--``
for a game not played, empty cells and junk such as ``1,204``, ``N/A`` or
``75T``.  A cell holds a number when its text, trimmed of white space, is an
optional sign followed by digits with at most one decimal point.  Anything
else is NULL.

All parsing is done with built-in expressions (one regular-expression
extraction plus a cast), so it runs inside whole-stage code generation and
gives the same answer whether ANSI mode is on or off: the extracted text is
always a valid literal, and the narrowing to ``int`` uses ``try_cast`` so an
out-of-range value becomes NULL instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Optional sign, then digits with at most one decimal point, surrounded by
# optional white space.  Group 1 is the number without the white space.
NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+))\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stat_text(c: str | Column) -> Column:
    """The numeric text of a cell (sign, digits, point), or NULL."""
    return F.nullif(F.regexp_extract(_col(c).cast("string"), NUMBER_PATTERN, 1), F.lit(""))


def stat_double(c: str | Column, dtype=None) -> Column:
    """A stat cell as a double; NULL for placeholders, junk and NULL.

    Numeric columns are passed through as doubles; text is parsed.
    """
    if dtype is not None and isinstance(dtype, NumericType):
        return _col(c).cast("double")
    return stat_text(c).try_cast("double")


def stat_doubles(columns: list[str]) -> Column:
    """The numbers of several stat cells as one array of doubles, in their order.

    Each cell is parsed once per row, by one short expression for all of
    them, however many there are.
    """
    texts = F.transform(F.array(*[F.col(c).cast("string") for c in columns]), lambda cell: F.regexp_extract(cell, NUMBER_PATTERN, 1))
    return F.transform(texts, lambda text: F.nullif(text, F.lit("")).try_cast("double"))


def stat_int(c: str | Column, dtype=None) -> Column:
    """A stat cell as an int, truncated toward zero; NULL when not a number.

    Values outside the int range become NULL.
    """
    if dtype is not None and isinstance(dtype, NumericType):
        return _col(c).try_cast("int")
    return stat_text(c).try_cast("double").try_cast("int")


def zero_filled(c: str | Column) -> Column:
    """A stat cell as a double where anything that is not a number is 0."""
    return F.coalesce(stat_double(c), F.lit(0.0))


def cell_class(c: str | Column) -> Column:
    """Classify a text cell as ``numeric``, ``placeholder``, ``null`` or ``junk``.

    Numeric needs at least one digit; ``--`` exactly is the placeholder;
    everything else that is not NULL (empty text included) is junk.
    """
    col = _col(c)
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(col.rlike(NUMBER_PATTERN), F.lit("numeric"))
        .when(col == F.lit("--"), F.lit("placeholder"))
        .otherwise(F.lit("junk"))
    )
