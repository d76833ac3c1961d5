"""Numeric text, rounding and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the feed files use for a missing number.
NULL_TOKENS = ("NULL", "NA", "nan")

# A plain decimal number once ',' is read as the decimal point: optional sign,
# digits with an optional fraction, optional exponent, blanks around allowed.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def is_null_token(col: Column) -> Column:
    """True when a field is empty, blank or one of :data:`NULL_TOKENS`."""
    trimmed = F.trim(col)
    return (trimmed == "") | trimmed.isin(*NULL_TOKENS)


def decimal_comma_number(col: Column) -> Column:
    """Read text with a decimal comma as a DOUBLE; anything else gives NULL.

    Text holding both '.' and ',' (a thousands separator such as 1.234,5),
    empty fields and the null tokens are not numbers.
    """
    dotted = F.translate(col, ",", ".")
    both = col.contains(".") & col.contains(",")
    return F.when(~both & dotted.rlike(_NUMBER), F.trim(dotted).try_cast("double"))


def finite_number(col: Column) -> Column:
    """Read text with a decimal point as a DOUBLE; other text, infinities and NaN give NULL.

    Sign, exponent and blanks around the number are allowed, a type suffix such as ``1.5d`` is not.
    """
    value = F.when(col.rlike(_NUMBER), F.trim(col).try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def money_round(col: Column) -> Column:
    """Round a DOUBLE to cents: the value times 100 to the nearest integer,
    halves to even, divided by 100 (so 2.125 gives 2.12 and 1.015 gives 1.01)."""
    return F.rint(col * 100) / 100


def ledger_round(col: Column) -> Column:
    """Round a movement to 2 decimals, half away from zero, on its shortest
    decimal form (10.125 gives 10.13, 0.005 gives 0.01), as an exact decimal."""
    return F.round(col, 2).cast("decimal(18,2)")


def python_float_text(col: Column) -> Column:
    """Render a DOUBLE the way a spreadsheet export writes it: the shortest
    round-trip digits, fixed notation between 1e-4 and 1e16 (``13.2``,
    ``-1.5``, ``34.0``), scientific outside (``1e+16``, ``1e-05``).

    Spark's own text form switches to ``1.0E7`` style at 1e7 and 1e-3, so its
    digits and exponent are re-laid here.
    """
    text = col.cast("string")
    sci = r"^(-?)(\d)(?:\.(\d+))?E(-?\d+)$"
    sign = F.regexp_extract(text, sci, 1)
    digits = F.concat(F.regexp_extract(text, sci, 2), F.regexp_extract(text, sci, 3))
    digits = F.regexp_replace(digits, r"0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(text, sci, 4).cast("int")
    ndig = F.length(digits)
    fixed_big = F.concat(
        sign,
        F.rpad(digits, F.greatest(exp + 1, ndig).cast("int"), "0").substr(F.lit(1), exp + 1),
        F.lit("."),
        F.when(ndig > exp + 1, digits.substr(exp + 2, F.lit(1 << 16))).otherwise(F.lit("0")),
    )
    fixed_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    mantissa = F.when(
        ndig > 1, F.concat(digits.substr(1, 1), F.lit("."), digits.substr(F.lit(2), F.lit(1 << 16)))
    ).otherwise(digits)
    scientific = F.concat(
        sign,
        mantissa,
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    relaid = (
        F.when((exp >= 0) & (exp < 16), fixed_big)
        .when((exp < 0) & (exp >= -4), fixed_small)
        .otherwise(scientific)
    )
    return (
        F.when(F.isnan(col), F.lit("nan"))
        .when(col == float("inf"), F.lit("inf"))
        .when(col == float("-inf"), F.lit("-inf"))
        .when(text.rlike(sci), relaid)
        .otherwise(text)
    )
