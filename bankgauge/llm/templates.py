"""Tokenise text into words and into templates with placeholders for numbers, names and units.

"Ann ran 5 km" has the words ``ann ran 5 km`` and the template ``<name> ran <number> <unit>``. The
two arrays are aligned by index, so the words at the placeholder positions are the slot values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()

# Units of length, mass, volume, time, speed, currency, etc. A plural -s or -es may follow.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch ft foot feet yd yard mi mile
    mg g kg milligram gram kilogram oz ounce lb pound ton tonne
    ml l milliliter millilitre liter litre cup pint quart gallon
    ms s sec second min minute h hr hour day week month year mph kph
    cent dollar euro pence yen rupee usd eur gbp percent degree
""".split()

# English words that often start a sentence, so they aren't treated as names when capitalised.
SENTENCE_STARTERS = """
    A An The This That These Those Each Every There I You He She It We They
    How What When Where Which Who Why If In On At For To Of And But Then Is Are Do Does Did
""".split()

# A token has letters or digits, but not both, so "5km" is two tokens. "1,200.50" is one.
TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+"

# Approximates one word in scripts that don't separate words with spaces.
UNSPACED_WORD_PATTERN = (
    r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}ー]{2}"
    r"|[\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{4}"
)


def spaced(text: Column) -> Column:
    """Return space-separated tokens with a leading and trailing space, dropping punctuation."""
    tokens = regexp_extract_all(text, lit(TOKEN_PATTERN), 0)
    return concat_ws(" ", lit(""), tokens, lit(""))


def words(spaced_text: Column) -> Column:
    """Split ``spaced`` text into lowercase words. Text with no words yields one empty string."""
    return split(lower(trim(spaced_text)), " ")


def estimate_word_count(tokens: Column) -> Column:
    """Estimate the word count, given that a token in an unspaced script can be a whole clause."""
    counts = transform(
        tokens, lambda token: regexp_count(token, lit(UNSPACED_WORD_PATTERN))
    )
    return aggregate(
        counts, lit(0), lambda total, count: total + greatest(count, lit(1))
    )


def template(spaced_text: Column) -> Column:
    """Like ``words``, with placeholders for numbers, the units after them and capitalised words."""
    number_pattern = (
        rf" (?:\p{{N}}[^ ]*+|(?i:{_build_alternation_pattern(NUMBER_WORDS)}))(?= )"
    )
    unit_pattern = rf"{NUMBER} (?i:{_build_alternation_pattern(UNITS)}(?:e?s)?)(?= )"
    name_pattern = rf" (?=\p{{Lu}}\p{{Ll}})(?!{_build_alternation_pattern(SENTENCE_STARTERS)} )[^ ]++"
    replaced = regexp_replace(spaced_text, number_pattern, f" {NUMBER}")
    replaced = regexp_replace(replaced, unit_pattern, f"{NUMBER} {UNIT}")
    return words(regexp_replace(replaced, name_pattern, f" {NAME}"))


def is_slot(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def _build_alternation_pattern(choices: list[str]) -> str:
    """Build a regex matching any of the words, grouped by first letter so mismatches fail fast."""
    suffixes: dict[str, list[str]] = {}
    for word in choices:
        suffixes.setdefault(word[0], []).append(word[1:])
    return (
        "(?:"
        + "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in suffixes.items())
        + ")"
    )
