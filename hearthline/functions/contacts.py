"""Column expressions for contact names, phone numbers and the default health score."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.functions.text import empty_as_null, non_empty, strip
from hearthline.functions.times import elapsed

# Points that each client relationship stage adds to the default health score.
STAGE_POINTS = {"Nurture": 5, "Past Client": 10, "Active": 15, "Under Contract": 20}


def full_name(first_name: Column, last_name: Column) -> Column:
    """Join the first and last name with a space and trim whitespace. Return '' if both are missing."""
    return strip(F.concat_ws(" ", first_name, last_name))


def _strip_phone_punctuation(phone: Column) -> Column:
    return F.translate(phone, ".-() ", "")


def national_number(phone: Column) -> Column:
    """Extract the 10-digit North American number, or null if there are too few digits or invalid characters.

    A 12-digit value starting with 19 is treated as an 11-digit number with a trailing '.0' from a spreadsheet export.
    """
    digits = _strip_phone_punctuation(phone)
    spreadsheet_case = F.when(
        digits.rlike(r"^19[0-9]{10}\z"), F.substring(digits, 2, 10)
    )
    return spreadsheet_case.when(
        digits.rlike(r"^[0-9]{10,}\z"), F.substring(digits, -10, 10)
    )


def format_phone(phone: Column) -> Column:
    """Format a phone number as '(AAA) BBB-CCCC', prefixed with '+1 ' if it has that country code.

    Unrecognized values are returned with punctuation removed, or as null if that leaves an empty string.
    """
    digits = _strip_phone_punctuation(phone)
    country_prefix = F.when(
        (F.length(digits) == 11) & digits.startswith("1"), "+1 "
    ).otherwise("")
    formatted_number = F.regexp_replace(
        national_number(phone), "(...)(...)(....)", "($1) $2-$3"
    )
    return F.coalesce(F.concat(country_prefix, formatted_number), empty_as_null(digits))


def engagement_score() -> Column:
    """Compute a contact's default health score (0 to 100) as of its updated_at.

    Recency contributes up to 50 points with a 45-day half-life. An email and a phone number add 15 each,
    and the stage adds up to 20.
    """
    idle_days = elapsed(
        F.col("last_contacted_at"), F.col("updated_at"), timedelta(days=1)
    )
    recency_points = F.when(
        idle_days.isNotNull(), 50 * F.pow(0.5, F.greatest(idle_days, F.lit(0)) / 45)
    ).otherwise(0)
    channel_count = sum(
        non_empty(F.col(name)).cast("int")
        for name in ("primary_personal_email", "primary_personal_phone")
    )
    stage_points = F.coalesce(
        *(
            F.when(F.col("stage") == name, points)
            for name, points in STAGE_POINTS.items()
        ),
        F.lit(0)
    )
    return F.round(recency_points + 15 * channel_count + stage_points).cast("int")
