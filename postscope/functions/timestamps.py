"""Timestamp validation and repair expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postscope.schema import TIMESTAMP_FORMAT

# Exact shape of a valid created_at: zero-padded fields, nothing before or after.
_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_valid_timestamp(c: Column) -> Column:
    """True when c is exactly yyyy-MM-dd HH:mm:ss naming a real date and time; false for null."""
    return F.coalesce(
        c.rlike(_SHAPE) & F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)).isNotNull(),
        F.lit(False),
    )


def file_day_part(file_name: Column) -> Column:
    """The third '_'-separated part of a file name, or null when the name has fewer parts."""
    part = F.split_part(file_name, F.lit("_"), F.lit(3))
    return F.when(part != "", part)


def file_day_number(file_name: Column) -> Column:
    """The day of the month a file name carries, 1 to 31, or null when it carries none."""
    part = file_day_part(file_name)
    return F.when(part.rlike(r"^[0-9]{1,2}\z"), part.cast("int")).cast("int").alias("file_day")


def has_file_day(file_name: Column) -> Column:
    """True when the file name's third '_' part is a day number 1 to 31."""
    return F.coalesce(file_name.rlike(r"^[^_]*_[^_]*_(0?[1-9]|[12][0-9]|3[01])(_|\z)"), F.lit(False))


def file_date(file_name: Column, month: str) -> Column:
    """The date month-DD for the day DD in the file name, or null when it names no real date."""
    n = file_day_number(file_name)
    text = F.concat(F.lit(month + "-"), F.lpad(n.cast("string"), 2, "0"))
    return F.when(n.between(1, 31), F.try_to_date(text, "yyyy-MM-dd"))


def repair_time_of_day(file_name: Column) -> Column:
    """One time of day per file, HH:mm:ss, from the first 8 hex digits of md5(file name)."""
    secs = F.pmod(F.conv(F.substring(F.md5(file_name), 1, 8), 16, 10).cast("bigint"), F.lit(86400))
    hh = F.lpad((secs / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((secs % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("string"), 2, "0")
    return F.concat_ws(":", hh, mm, ss)


def repaired_created_at(created_at: Column, file_name: Column, month: str) -> Column:
    """created_at when valid, else the file's day of the month plus the file's time of day.

    A row that needs repair from a file without a real day stops the job with an error.
    """
    fdate = file_date(file_name, month)
    repaired = F.concat(
        F.coalesce(
            F.date_format(fdate, "yyyy-MM-dd"),
            F.raise_error(F.concat(F.lit("source file has no day of the month: "), file_name)),
        ),
        F.lit(" "),
        repair_time_of_day(file_name),
    )
    return F.when(is_valid_timestamp(created_at), created_at).otherwise(repaired)


def day_of(created_at: Column) -> Column:
    """The date part of a repaired created_at; null, never an error, for text that is no date."""
    return F.try_to_date(F.substring(created_at, 1, 10), "yyyy-MM-dd")


def utc_instant(created_at: Column) -> Column:
    """created_at read as a UTC instant when valid, else null; independent of the session zone."""
    return F.when(
        is_valid_timestamp(created_at),
        F.try_to_timestamp(F.concat(created_at, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")),
    )
