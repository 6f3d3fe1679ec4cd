"""Extract price, area and district from the free text of a Vietnamese property listing.

Each value is the first case-insensitive match in the text. The patterns are deliberately simple, and saved
collections depend on their behaviour: ``2,5 tỷ`` parses as 5 tỷ and ``70.5m2`` as 5, while ``m²``, ``triệu``
and districts that have a name instead of a number are not recognised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    isnan,
    lit,
    regexp_count,
    regexp_substr,
    translate,
    when,
)

_WHITESPACE = r"\p{IsWhite_Space}*+"
# Match a full run of digits. The lookbehind prevents starting mid-run, which keeps the search linear on long numbers.
_DIGITS = r"[0-9](?<![0-9]{2})[0-9]*+"

# Listing formats: price in "tỷ" (billion đồng), area in "m2", and "quận" (district) followed by a number.
PRICE_PATTERN = rf"{_DIGITS}(?:\.[0-9]++)?+(?={_WHITESPACE}[tT][ỷỶ])"
AREA_PATTERN = rf"{_DIGITS}(?={_WHITESPACE}[mM]2)"
LOCATION_PATTERN = rf"[qQ][uU][ậẬ][nN]{_WHITESPACE}[0-9]++"


def extract_price(text: Column) -> Column:
    """Extract the price in đồng. Appending the exponent as text keeps 1.07 tỷ exact, unlike multiplying a double."""
    return concat(regexp_substr(text, lit(PRICE_PATTERN)), lit("e9")).cast("double")


def extract_area(text: Column) -> Column:
    """Extract the area in square metres, or null if the number overflows a bigint."""
    return regexp_substr(text, lit(AREA_PATTERN)).try_cast("bigint")


def lower_location(location: Column) -> Column:
    """Lowercase only the letters used in numbered districts, which is much cheaper than full Unicode case mapping."""
    return translate(location, "QUẬN", "quận")


def extract_location(text: Column) -> Column:
    """Extract the district in lowercase, preserving its original whitespace."""
    return lower_location(regexp_substr(text, lit(LOCATION_PATTERN)))


def listing_metadata(text: Column) -> dict[str, Column]:
    """Return the price, area and location expressions by column name, for ``DataFrame.withColumns``."""
    return {
        "price": extract_price(text),
        "area": extract_area(text),
        "location": extract_location(text),
    }


def district_number(location: Column) -> Column:
    """Extract the first number in a location, normalizing ``quận9`` and ``quận 09`` to the same district."""
    return regexp_substr(location, lit("[0-9]+")).try_cast("bigint")


def unambiguous_district_number(location: Column) -> Column:
    """Like :func:`district_number`, but null if the location contains multiple numbers."""
    return when(regexp_count(location, lit("[0-9]+")) == 1, district_number(location))


def is_positive(amount: Column) -> Column:
    """Check whether the amount is positive, excluding NaN, which Spark treats as larger than any number."""
    return (amount > 0) & ~isnan(amount)


def is_positive_and_finite(amount: Column) -> Column:
    return (amount > 0) & (amount < float("inf"))
