"""Number and date formatting for report cells."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_format,
    lit,
    when,
)

from bankgauge.functions.periods import quarter_of, year_of

MISSING = "—"


@dataclass(frozen=True)
class NumberFormat:
    """Display format for numbers. Rounds half to even, based on the double's exact value."""

    decimals: int = 2
    suffix: str = ""
    thousands: bool = False
    always_signed: bool = False

    def __call__(self, value: Column) -> Column:
        pattern = "#,##0" if self.thousands else "0"
        if self.decimals:
            pattern += "." + "0" * self.decimals
        sign = when(value < 0, "-").otherwise("+" if self.always_signed else "")
        digits = call_function("format_number", F.abs(value), lit(pattern))
        return coalesce(concat(sign, digits, lit(self.suffix)), lit(MISSING))


def format_count_of_total(count: Column, total: Column) -> Column:
    """Format a count and a total, e.g. ``2 of 5``."""
    return concat(count.cast("string"), lit(" of "), total.cast("string"))


def day_text(day: Column) -> Column:
    """Format a date, e.g. ``03 May 2024``."""
    return date_format(day, "dd MMMM yyyy")


def period_text(number: Column) -> Column:
    """Format a ``quarter_number``, e.g. ``Q4 2024``."""
    return concat(lit("Q"), quarter_of(number), lit(" "), year_of(number))
