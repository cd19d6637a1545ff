"""Column expressions: dates, keys, exact rounding, text clean-up, missing values.

Everything here builds built-in Spark expressions, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode White_Space: TAB..CR, NEXT LINE and the separator categories (space, line,
# paragraph), which include NO-BREAK SPACE and the ideographic space.
WHITESPACE_CLASS = r"[\t-\r\x{85}\p{Z}]"

_CENT = Decimal("0.01")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(c: Column | str) -> Column:
    """Calendar day of a timestamp (time zone free for ``timestamp_ntz``)."""
    return F.to_date(col(c))


def month_key(c: Column | str) -> Column:
    """``yyyy-MM`` partition key of a date or timestamp."""
    return F.date_format(col(c), "yyyy-MM")


def underscore_key(c: Column | str) -> Column:
    """Path-friendly key: every space replaced by an underscore; null stays null."""
    return F.translate(col(c), " ", "_")


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col(c), rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z", "")


def ntz(value: str | _dt.date | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on the session time zone."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, _dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def day_after(value: str | _dt.date) -> Column:
    """Midnight at the start of the day after ``value``, as ``timestamp_ntz``."""
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return ntz(value + _dt.timedelta(days=1))


def as_date(value: str | _dt.date) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def int_div(a: Column, b: Column) -> Column:
    """Exact integral division of two integer columns."""
    return F.call_function("div", a, b)


def _cents_to_decimal(cents: Column, precision: int) -> Column:
    return (cents.cast("decimal(21,0)") * F.lit(_CENT)).cast(T.DecimalType(precision, 2))


def mean_half_up(total: Column, n: Column, precision: int = 23) -> Column:
    """``round(total / n, 2)`` half away from zero, computed on the exact quotient.

    ``total`` and ``n`` are integer columns (a sum and a count).  Rounding is done in
    integer arithmetic, so large groups cannot be rounded twice; ``n = 0`` gives null.
    """
    a = F.abs(total)
    cents = int_div(a * 200 + n, n * 2)
    signed = F.when(total < 0, -cents).otherwise(cents)
    return F.when(n > 0, _cents_to_decimal(signed, precision))


def mean_half_even(total: Column, n: Column, precision: int = 23) -> Column:
    """``round(total / n, 2)`` half to even (banker's rounding) on the exact quotient."""
    a = F.abs(total) * 100
    q = int_div(a, n)
    r2 = (a - q * n) * 2
    up = (r2 > n) | ((r2 == n) & (F.pmod(q, F.lit(2)) == 1))
    cents = q + F.when(up, 1).otherwise(0)
    signed = F.when(total < 0, -cents).otherwise(cents)
    return F.when(n > 0, _cents_to_decimal(signed, precision))


def full_name_clean(first: Column | str, last: Column | str) -> Column:
    """First name, a space and last name, a null part read as empty, then stripped."""
    return strip_ws(F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "),
                             F.coalesce(col(last), F.lit(""))))


def full_name_concat(first: Column | str, last: Column | str) -> Column:
    """SQL ``CONCAT(first, ' ', last)``: null parts are skipped, nothing is trimmed."""
    return F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "),
                    F.coalesce(col(last), F.lit("")))


def is_missing(c: Column | str, data_type: T.DataType) -> Column:
    """Null, or NaN for floating columns; never null itself."""
    c = col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; 0 (not null) on empty input."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def status(violations: Column) -> Column:
    return F.when(violations == 0, F.lit("passed")).otherwise(F.lit("failed"))


def decimal_text(c: Column | str) -> Column:
    """A number as text without trailing zeros: 58.00 -> '58', 37.50 -> '37.5'."""
    s = col(c).cast("string")
    return F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, r"0+\z", ""), r"\.\z", "")
                  ).otherwise(s)


def html_unescape(c: Column | str) -> Column:
    """Decode the entities a renderer writes: &lt; &gt; &quot; &#39; &nbsp; and &amp;.

    ``&amp;`` is decoded last so that an escaped entity such as ``&amp;lt;`` becomes
    the text ``&lt;`` and is not decoded twice.
    """
    c = col(c)
    for entity, text in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                         ("&#x27;", "'"), ("&nbsp;", "\u00a0"), ("&#160;", "\u00a0")):
        c = F.replace(c, F.lit(entity), F.lit(text))
    return F.replace(c, F.lit("&amp;"), F.lit("&"))


def csv_field(c: Column | str) -> Column:
    """A CSV field: quoted only when it holds a comma, quote, CR or LF; quotes doubled."""
    c = col(c)
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.rlike('[,"\r\n]'), quoted).otherwise(F.coalesce(c, F.lit("")))
