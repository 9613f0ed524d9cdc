"""Strict, JVM-side parsers for raw feed values, written as Spark SQL expressions.

Each parser takes the SQL name of a raw column (and of its stripped text, for
string columns) and returns ``(value, invalid)`` as SQL expression text: the
typed value (null when the raw value is empty or invalid) and a boolean that
is true when a non-empty raw value could not be parsed.  Whole validation
stages are then applied with a single ``selectExpr`` call, so plans are built
in one round trip and evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, DateType, DoubleType, FloatType, IntegralType, StringType, TimestampType

# Every Unicode white-space character (str.isspace): tab, line feed, vertical tab,
# form feed, carriage return, the four information separators, space, next line,
# no-break space, ogham space mark, en quad to hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Plain decimal text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# ISO calendar dates.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO date-times with a mandatory zone designator (Z or +hh, +hhmm, +hh:mm).
_CLOCK = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?"
INSTANT_TEXT = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ]{_CLOCK}(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$"
# The compact form of such a date-time, which is written out before it is checked.
COMPACT_INSTANT = r"^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})([0-9]{2})"
# Site-local date-times: no zone designator; a bare date means midnight.
LOCAL_TEXT = rf"^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ]{_CLOCK})?$"
# A clock without seconds, which gains ':00' before casting.
_NO_SECONDS = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})(Z|[+-].*)?$"

WIDE_DECIMAL = "decimal(38,12)"
BIGINT_MIN = -(2**63)
BIGINT_MAX = 2**63 - 1


def lit(text: str) -> str:
    """A Spark SQL string literal; every character outside printable ASCII is escaped."""
    out = []
    for ch in text:
        if ch in "\\'":
            out.append("\\" + ch)
        elif 32 <= ord(ch) < 127:
            out.append(ch)
        else:
            out.append("\\u%04x" % ord(ch))
    return "'" + "".join(out) + "'"


def name(column: str) -> str:
    """A quoted SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def strip_text(c: str) -> str:
    """Strip Unicode white space; blank becomes null.

    Text that begins and ends with a visible ASCII character, as most does, is taken as it is.
    """
    text = f"cast({c} as string)"
    visible = f"ascii({text}) between 33 and 126 and ascii(right({text}, 1)) between 33 and 126"
    return f"(case when {visible} then {text} else nullif(btrim({text}, {lit(WHITESPACE)}), '') end)"


def is_empty(c: str, dtype: DataType) -> str:
    """Null, blank text or a float NaN."""
    if isinstance(dtype, StringType):
        return f"({strip_text(c)} is null)"
    if isinstance(dtype, (DoubleType, FloatType)):
        return f"({c} is null or isnan({c}))"
    return f"({c} is null)"


def _finite(c: str) -> str:
    return f"(not isnan({c}) and abs({c}) != double('inf'))"


def _result(empty: str, value: str) -> tuple[str, str]:
    v = f"(case when not {empty} then {value} end)"
    return v, f"(not {empty} and {v} is null)"


def parse_number(c: str, dtype: DataType, stripped: str | None = None) -> tuple[str, str]:
    """A finite number as ``decimal(38,12)``; invalid for any other non-empty value."""
    if isinstance(dtype, StringType):
        text = stripped or strip_text(c)
        value = f"(case when {text} rlike {lit(DECIMAL_TEXT)} then try_cast({text} as {WIDE_DECIMAL}) end)"
        return _result(f"({text} is null)", value)
    if isinstance(dtype, (DoubleType, FloatType)):
        return _result(is_empty(c, dtype), f"(case when {_finite(c)} then try_cast({c} as {WIDE_DECIMAL}) end)")
    return _result(f"({c} is null)", f"try_cast({c} as {WIDE_DECIMAL})")


def parse_bigint(c: str, dtype: DataType, stripped: str | None = None) -> tuple[str, str]:
    """An integral value within signed 64 bits; '2.0' is 2."""
    if isinstance(dtype, IntegralType):
        return f"cast({c} as bigint)", "false"
    wide, invalid = parse_number(c, dtype, stripped)
    # A remainder test: comparing with a rounded copy would widen both sides to a lossy common type.
    integral = f"({wide} % 1 = 0 and {wide} between {BIGINT_MIN} and {BIGINT_MAX})"
    value = f"(case when {integral} then cast(cast({wide} as decimal(38,0)) as bigint) end)"
    return value, f"({invalid} or ({wide} is not null and not {integral}))"


def parse_date(c: str, dtype: DataType, stripped: str | None = None) -> tuple[str, str]:
    """An ISO calendar date (``yyyy-mm-dd``); the raw text is not trimmed."""
    if isinstance(dtype, DateType):
        return c, "false"
    text = f"cast({c} as string)"
    value = f"(case when {text} rlike {lit(ISO_DATE)} then try_cast({text} as date) end)"
    return _result(_empty(c, dtype, stripped), value)


def _with_seconds(text: str) -> str:
    filled = f"regexp_replace({text}, {lit(_NO_SECONDS)}, '$1:00$2')"
    return f"replace(case when substr({text}, 17, 1) = ':' then {text} else {filled} end, ',', '.')"


def parse_instant(c: str, dtype: DataType, stripped: str | None = None) -> tuple[str, str]:
    """An instant from text that states ``Z`` or an offset; the raw text is not trimmed."""
    if isinstance(dtype, TimestampType):
        return c, "false"
    text = f"cast({c} as string)"
    text = f"(case when substr({text}, 9, 1) = 'T' then regexp_replace({text}, {lit(COMPACT_INSTANT)}, '$1-$2-$3T$4:$5:$6') else {text} end)"
    value = f"(case when {text} rlike {lit(INSTANT_TEXT)} then try_cast({_with_seconds(text)} as timestamp) end)"
    return _result(_empty(c, dtype, stripped), value)


def parse_local(c: str, dtype: DataType, stripped: str | None = None) -> tuple[str, str]:
    """A site-local wall-clock time from text without a zone designator."""
    text = f"cast({c} as string)"
    value = f"(case when {text} rlike {lit(LOCAL_TEXT)} then try_cast({_with_seconds(text)} as timestamp_ntz) end)"
    return _result(_empty(c, dtype, stripped), value)


def parse_text(c: str, dtype: DataType, stripped: str | None = None) -> tuple[str, str]:
    return (stripped or strip_text(c)), "false"


def _empty(c: str, dtype: DataType, stripped: str | None) -> str:
    if stripped is not None and isinstance(dtype, StringType):
        return f"({stripped} is null)"
    return is_empty(c, dtype)


PARSERS = {
    "text": parse_text,
    "bigint": parse_bigint,
    "numeric": parse_number,
    "date": parse_date,
    "instant": parse_instant,
    "local": parse_local,
}
