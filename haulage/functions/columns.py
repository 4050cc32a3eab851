"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as _dt
import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def as_of_literal(as_of: _dt.datetime | str) -> Column:
    """A zoneless timestamp literal.

    Built from text rather than from a Python ``datetime`` so that neither the
    Python process' zone nor the session zone shifts it.
    """
    text = as_of if isinstance(as_of, str) else as_of.isoformat(sep=" ")
    return F.lit(text).cast(T.TimestampNTZType())


def month_key(ts: Column) -> Column:
    """``yyyy-MM`` of a zoneless timestamp, independent of the session time zone.

    ``date_format`` passes through the session zone and can shift wall-clock
    times that fall in a daylight-saving gap; year and month cannot.
    """
    return F.when(ts.isNull(), F.lit(None).cast(T.StringType())).otherwise(
        F.format_string("%04d-%02d", F.year(ts), F.month(ts))
    )


def floor_div(x: Column, d: int) -> Column:
    """Integer division rounding toward negative infinity (``x // d``)."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast(T.LongType())


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a zoneless timestamp, whatever the session time zone."""
    seconds = (ts - as_of_literal("1970-01-01 00:00:00")).cast("interval second").cast("decimal(20,6)")
    return (seconds * MICROS_PER_SECOND).cast(T.LongType())


def round_2dp(x: Column) -> Column:
    """Round to 2 places, halves away from zero, as a double.

    Rounding is applied to the exact decimal value when ``x`` is decimal.
    """
    return F.round(x, 2).cast(T.DoubleType())


def ratio_2dp(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded to 2 places; NULL for a 0 or NULL divisor."""
    return round_2dp(F.try_divide(numerator, denominator))


def duration_text(seconds: Column) -> Column:
    """Render whole seconds the way Python prints a ``timedelta``.

    ``3:04:05`` below a day, ``1 day, 0:00:00``, ``12 days, 3:04:05`` and
    ``-1 day, 23:00:00`` for minus one hour: days are floored and the rest is
    always a positive clock time.
    """
    days = floor_div(seconds, SECONDS_PER_DAY)
    rest = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    clock = F.format_string(
        "%d:%02d:%02d",
        (rest / 3600).cast(T.LongType()),
        (F.pmod(rest, F.lit(3600)) / 60).cast(T.LongType()),
        F.pmod(rest, F.lit(60)),
    )
    day_part = F.format_string(
        "%d %s, ", days, F.when(F.abs(days) == 1, F.lit("day")).otherwise(F.lit("days"))
    )
    return F.when(seconds.isNull(), F.lit(None).cast(T.StringType())).when(
        days == 0, clock
    ).otherwise(F.concat(day_part, clock))


def _base_letters() -> tuple[str, str]:
    """Letters that Unicode composes of a base letter and marks, and those base letters."""
    composed = [(chr(c), unicodedata.normalize("NFD", chr(c))) for c in range(0xC0, 0x2000)]
    pairs = [(c, d[0]) for c, d in composed if len(d) > 1 and all(unicodedata.combining(m) for m in d[1:])]
    return "".join(c for c, _ in pairs), "".join(b for _, b in pairs)


def folded_text(text: Column) -> Column:
    """Text in lower case, without accents or outer white space, and with single spaces.

    Composed and decomposed spellings give the same result, and folding it
    again changes nothing.
    """
    plain = F.regexp_replace(F.translate(F.lower(text), *_base_letters()), r"\p{M}+", "")
    return F.trim(F.regexp_replace(plain, r"[\s\p{Z}]+", " "))


def dict_lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Exact-match lookup in a small constant dictionary; NULL when absent."""
    result = None
    for k, v in mapping.items():
        cond = key == F.lit(k)
        result = F.when(cond, F.lit(v)) if result is None else result.when(cond, F.lit(v))
    return result


def struct_lookup(
    key: Column,
    mapping: Mapping[str, Sequence[object]],
    fields: Sequence[str],
    struct_type: T.StructType,
) -> Column:
    """Exact-match lookup returning a struct; a NULL struct when the key is unknown."""
    result = None
    for k, values in mapping.items():
        value = F.struct(*[F.lit(v).alias(name) for name, v in zip(fields, values)])
        cond = key == F.lit(k)
        result = F.when(cond, value) if result is None else result.when(cond, value)
    return result.otherwise(F.lit(None)).cast(struct_type)
