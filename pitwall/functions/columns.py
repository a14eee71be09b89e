"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points of the modern scale for finishing positions 1 to 10.
MODERN_POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)

RACE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
HH_MM_SS = r"^\d{2}:\d{2}:\d{2}$"
LAP_TEXT = r"^(\d+):(\d{2})\.(\d{3})$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """``first`` + one space + ``last``; NULL when either part is NULL."""
    return F.concat(col_(first), F.lit(" "), col_(last))


def race_timestamp(date: str | Column, time: str | Column) -> Column:
    """Race start from a DATE and an ``HH:mm:ss`` text, read as UTC. NULL,
    without error, for a NULL, ``\\N`` or malformed time."""
    t = col_(time)
    # Read as UTC whatever the session time zone: the text carries "Z".
    text = F.concat(col_(date).cast("string"), F.lit(" "), t, F.lit("Z"))
    return F.when(t.rlike(HH_MM_SS),
                  F.try_to_timestamp(text, F.lit(RACE_TIME_FORMAT + "XXX")))


def position_score(position: str | Column, cutoff: int = 10) -> Column:
    """``cutoff + 1 - position``: 10 for a win down to 1 for tenth."""
    return F.lit(cutoff + 1) - col_(position)


def truncate_points(points: str | Column) -> Column:
    """Points as a whole number, fraction dropped toward zero."""
    return col_(points).cast("int")


def modern_points(position: str | Column) -> Column:
    """Points of the modern scale for a position; 0 outside the top ten or
    for a NULL position."""
    pts = F.array(*[F.lit(p) for p in MODERN_POINTS])
    p = col_(position)
    return F.when(p.between(1, len(MODERN_POINTS)),
                  F.element_at(pts, p.cast("int"))).otherwise(F.lit(0))


def lap_text_ms(text: str | Column) -> Column:
    """``m:ss.mmm`` after trimming blanks as milliseconds; anything else
    (NULL, empty, ``\\N``, other shapes) is NULL."""
    t = F.trim(col_(text))
    ok = t.rlike(LAP_TEXT)
    ms = (F.regexp_extract(t, LAP_TEXT, 1).cast("int") * 60000
          + F.regexp_extract(t, LAP_TEXT, 2).cast("int") * 1000
          + F.regexp_extract(t, LAP_TEXT, 3).cast("int"))
    return F.when(ok, ms)


def normalised_text(c: str | Column) -> Column:
    """Lower-cased with surrounding blanks removed; NULL stays NULL."""
    return F.lower(F.trim(col_(c)))


def is_placeholder(c: str | Column) -> Column:
    """Text that is empty or the ``\\N`` marker once blanks are removed."""
    t = F.trim(col_(c))
    return (t == F.lit("")) | (t == F.lit("\\N"))


def drop_day(file_date: str | Column) -> Column:
    """A ``yyyy-MM-dd`` drop label as a day number, for range frames."""
    return F.datediff(F.to_date(col_(file_date)), F.lit("1970-01-01").cast("date"))
