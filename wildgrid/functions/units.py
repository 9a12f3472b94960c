"""Area conversions to acres, the unit used in impact statements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Corridor and regional reports convert square metres; site reports use a rounded pixel size.
ACRES_PER_SQUARE_METER = 0.000247105
PIXEL_AREA_M2 = 900
SITE_ACRES_PER_PIXEL = 0.222394


def acres(area_m2: Column) -> Column:
    """Convert square metres to acres without rounding."""
    return area_m2 * ACRES_PER_SQUARE_METER


def pixel_acres(pixel_count: Column) -> Column:
    """Convert a count of 30 m pixels to acres without rounding."""
    return acres(pixel_count * PIXEL_AREA_M2)


def whole_site_acres(pixel_count: Column) -> Column:
    """Convert a count of site map pixels to whole acres, rounding half to even."""
    return F.rint(pixel_count * SITE_ACRES_PER_PIXEL).cast("bigint")
