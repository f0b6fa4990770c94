"""Listing status codes and their display categories on the site."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.functions.text import any_of, null_as_false

ACTIVE = "ACT"
SOLD = "SOLD"

# Status codes matched by each site filter.
CATEGORIES = {
    "For Sale": ("ACT", "CTG", "NEW", "PCG", "BOM", "EXT"),
    "For Rent": ("RAC",),
    "Sold": ("SOLD",),
}
UNKNOWN = "Unknown"

# Status code variants that boards use for a sold listing.
SOLD_SPELLINGS = ("SOLD", "SLD")


def status_category(status: Column) -> Column:
    """Map a status code to its category by exact match, defaulting to 'Unknown'."""
    labels = (
        F.when(status.isin(*codes), category) for category, codes in CATEGORIES.items()
    )
    return F.coalesce(*labels, F.lit(UNKNOWN))


def is_sold(*statuses: Column) -> Column:
    """Return whether any status exactly matches a sold code. The result is never null."""
    return null_as_false(any_of(status.isin(*SOLD_SPELLINGS) for status in statuses))
