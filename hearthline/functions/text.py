"""String cleaning, matching and numeric parsing for feed and form data."""

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters. The ideographic space (U+3000) has the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_NUMBER_PATTERN = r"^ *-?[0-9]{1,12}([.][0-9]{1,2})? *\z"
_COORDINATE_PATTERN = r"^ *-?[0-9]+([.][0-9]+)? *\z"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def null_as_false(condition: Column) -> Column:
    """Replace null with false in a boolean column."""
    return F.coalesce(condition, F.lit(False))


def non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor empty. Whitespace counts as non-empty."""
    return text.isNotNull() & (text != "")


def empty_as_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def null_as_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace. Spark's trim removes only spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_text(text: Column) -> Column:
    """Lowercase, trim and collapse repeated spaces so that formatting variants compare equal."""
    return F.regexp_replace(F.lower(F.trim(text)), " {2,}", " ")


def _matches_regex(text: Column, pattern: str) -> Column:
    # A regex avoids the seconds that the first lower() or ilike() call in a JVM spends building case-mapping tables.
    return text.rlike(f"(?isu){pattern}")


def contains_any(
    text: Column, terms: Iterable[str], ignore_case: bool = False
) -> Column:
    """Return whether the text contains any term as a literal substring, or false for null input."""
    conditions = (
        _matches_regex(text, re.escape(term)) if ignore_case else text.contains(term)
        for term in terms
    )
    return null_as_false(any_of(conditions))


def matches_search(text: Column, term: Column | str) -> Column:
    """Return whether the text contains a search term, ignoring case. Only % and _ act as wildcards."""
    if isinstance(term, str):
        return _matches_regex(
            text, re.escape(term).replace("%", ".*").replace("_", ".")
        )
    escaped = F.replace(term, F.lit("\\"), F.lit("\\\\"))
    return F.ilike(text, F.concat(F.lit("%"), escaped, F.lit("%")))


def number(text: Column) -> Column:
    """Parse a plain number as decimal(18,2). Return null for other input, such as 'Call' or '$450,000'."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("decimal(18,2)"))


def positive_number(text: Column) -> Column:
    """Parse like `number`, but return null unless positive, because feeds use 0 for an unknown price or area."""
    return F.nullif(F.greatest(number(text), F.lit(0)), F.lit(0))


def parse_coordinate(text: Column) -> Column:
    """Parse a latitude or longitude as a double. Return null unless the text is a plain decimal number."""
    return F.when(text.rlike(_COORDINATE_PATTERN), text.try_cast("double"))
