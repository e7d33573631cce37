"""Printf patterns for numbers, compiled to native Column expressions.

A report's author writes '%.1f%%' or '%+08.2f' and expects the digits that C and Python
print: those of the binary value, so 2.675 gives 2.67 and 0.125 gives 0.12.  Spark's own
format_string rounds the shortest decimal text half up instead.
"""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = re.compile(r"%(?:(?P<percent>%)|(?P<flags>[-+ 0]*)(?P<width>\d*)(?:\.(?P<places>\d*))?(?P<kind>[difF]))")
_MOST_PLACES = 10

# Parts a double into two halves whose products are exact.
_SPLITTER = float((1 << 27) + 1)


def _halves(value):
    spread = value * _SPLITTER
    high = spread - (spread - value)
    return high, value - high


def _beyond_tie(size: Column, low: Column, places: int) -> Column:
    """The sign of ``size`` minus the middle between ``low`` and the next number with as
    many places.  Twice the scaled size is an odd whole number there, and the part of
    that product that a double can't hold is worked out as well."""
    scale = 2.0 * 10 ** places
    product = size * scale
    (high, rest), (scale_high, scale_rest) = _halves(size), _halves(scale)
    lost = high * scale_high - product + high * scale_rest + rest * scale_high + rest * scale_rest
    middle = F.round(low.cast("double") * scale) + 1.0
    return F.signum(product - middle + lost)


def _digits(size: Column, places: int) -> Column:
    """``size``, which isn't negative, with so many places; ties go to the even digit.

    What is behind the decimal point is rounded by itself: as a double of its own it
    shows digits that the shortest text of the whole number leaves out."""
    step, half = Decimal(1).scaleb(-places), Decimal(5).scaleb(-places - 1)
    kind = f"decimal(38,{places})"

    def rounded(part: Column) -> Column:
        exact = part["rest"].cast("decimal(38,20)")
        low = F.floor(exact, F.lit(places)).cast(kind)
        over, side = exact - low, _beyond_tie(part["rest"], low, places)
        digits = (part["whole"].cast("decimal(20,0)") + low).cast(kind)
        odd = F.right(digits.cast("string"), F.lit(1)).isin("1", "3", "5", "7", "9")
        up = (over > F.lit(half)) | ((over == F.lit(half)) & ((side > 0) | ((side == 0) & odd)))
        return F.when(up, digits + F.lit(step)).otherwise(digits).cast(kind).cast("string")

    whole = F.floor(size)
    part = F.struct(whole.alias("whole"), (size - whole.cast("double")).alias("rest"))
    # Inside an array each part is worked out once.
    return F.when(size < 1e18, F.transform(F.array(part), rounded)[0])


def format_pattern(x: Column, pattern: str) -> Column:
    """``x`` in a printf ``pattern`` with one number (d, i, f or F; flags, width and up to
    ten places) and any other text, %% being a percent sign.

    Missing (NULL, NaN) gives ''.  Numbers of 1e18 and more keep their shortest text,
    with an exponent.  Other patterns raise a ValueError."""
    fields = list(_FIELD.finditer(pattern))
    numbers = [field for field in fields if not field["percent"]]
    if len(numbers) != 1 or "%" in _FIELD.sub("", pattern):
        raise ValueError(f"not a pattern for one number: {pattern!r}")
    places = 6 if numbers[0]["places"] is None else int(numbers[0]["places"] or 0)
    whole = numbers[0]["kind"] in "di"
    if places > _MOST_PLACES or whole and numbers[0]["places"]:
        raise ValueError(f"too many places: {pattern!r}")

    number = x.cast("double")
    size = F.abs(number)
    text = F.when(size < 1e18, F.floor(size)).cast("string") if whole else _digits(size, places)
    text = F.coalesce(text, size.cast("string"))
    flags, width = numbers[0]["flags"], int(numbers[0]["width"] or 0)
    # A whole number has no negative zero.
    negative = number <= -1 if whole else number.cast("string").startswith("-")
    sign = F.when(negative, "-").otherwise("+" if "+" in flags else " " if " " in flags else "")
    if "0" in flags and "-" not in flags:
        text = F.lpad(text, F.greatest(F.length(text), F.lit(width) - F.length(sign)), F.lit("0"))
    text = F.concat(sign, text)
    pad = F.rpad if "-" in flags else F.lpad
    text = pad(text, F.greatest(F.length(text), F.lit(width)), F.lit(" "))

    before, after = (_FIELD.sub("%", part) for part in (pattern[:numbers[0].start()], pattern[numbers[0].end():]))
    return F.when(number.isNull() | F.isnan(number), F.lit("")).otherwise(F.concat(F.lit(before), text, F.lit(after)))
