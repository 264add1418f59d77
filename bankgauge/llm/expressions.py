"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    lpad,
    regexp_count,
    shiftrightunsigned,
    transform,
    translate,
    unhex,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOUBLE_PRECISION_BITS = 53


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(*cols: Column | str) -> Column:
    """Return a 128-bit hash of the columns. A 64-bit hash would collide over billions of rows."""
    halves = [lpad(F.hex(xxhash64(lit(seed), *cols)), 16, "0") for seed in (1, 2)]
    return unhex(concat(*halves))


def uniform(seed: int, *cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that is deterministic across runs and task retries."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *cols), 64 - DOUBLE_PRECISION_BITS)
    return bits / lit(float(2**DOUBLE_PRECISION_BITS))


def null_safe_join_key(value: Column) -> Column:
    """Encode a value as a non-null string join key that preserves null-safe equality."""
    return coalesce(concat(lit("="), value.cast("string")), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return transform(array(value), lambda computed: body(computed))[0]
