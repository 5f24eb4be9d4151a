"""Driver age bands."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class AgeBand(NamedTuple):
    """An age range with inclusive bounds in years; None means unbounded on that side."""

    label: str
    min_age: int | None
    max_age: int | None


# The members of the age dimension. The booked trip fact matches only bands with both bounds.
BOOKED_BANDS = (
    AgeBand("18-30", 18, 30),
    AgeBand("31-50", 31, 50),
    AgeBand("over 50", 50, None),
)
CLOSED_BANDS = tuple(band for band in BOOKED_BANDS if band.max_age is not None)

# Every age falls in exactly one of these bands.
COMPLETE_BANDS = (
    AgeBand("under 18", None, 17),
    *CLOSED_BANDS,
    AgeBand("over 50", 51, None),
)


def age_band(age: Column, bands: Sequence[AgeBand] = COMPLETE_BANDS) -> Column:
    """Return the label of the first band containing the age, or null. Uses an expression to avoid a range join."""
    return F.coalesce(*(F.when(_is_in_band(band, age), band.label) for band in bands))


def _is_in_band(band: AgeBand, age: Column) -> Column:
    if band.min_age is None:
        return age <= band.max_age
    if band.max_age is None:
        return age >= band.min_age
    return age.between(band.min_age, band.max_age)
