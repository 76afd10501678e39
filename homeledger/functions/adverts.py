"""Column expressions for advert codes, sellers and prices."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger.columns import AGENCY, CODE

LISTING_URL_PREFIX = "https://example.invalid/listing/"

# Shown in reports when an advert has no agency or no group.
NULL_PLACEHOLDER = "-"

# Sellers enter 0 or 1 to mean "price on request".
PLACEHOLDER_PRICE = 1


def code_to_string(column: str) -> Column:
    """Cast a code or group id to string. Ids always compare lexicographically, so '100' < '99'."""
    return F.col(column).cast("string")


def surrogate_key(first_col: str, second_col: str) -> Column:
    """Return the SHA-256 hex digest of two ids joined by an underscore; null if either is null."""
    return F.sha2(
        F.concat(code_to_string(first_col), F.lit("_"), code_to_string(second_col)), 256
    )


def listing_url(code_col: str = CODE, prefix: str = LISTING_URL_PREFIX) -> Column:
    """Build the URL of an advert's page on the portal."""
    return F.concat(F.lit(prefix), F.col(code_col), F.lit("/"))


def default_if_null(column: Column | str, default: object) -> Column:
    return F.coalesce(column, F.lit(default))


def agency() -> Column:
    """Return the advert's agency. All private sellers share one placeholder agency."""
    return default_if_null(AGENCY, NULL_PLACEHOLDER).alias("agency")


def price_difference(
    first_col: str = "first_price", second_col: str = "second_price"
) -> Column:
    return F.col(first_col) - F.col(second_col)


def asking_price(column: str = "price") -> Column:
    """Return the price, or null if it is a placeholder."""
    return F.when(F.col(column) > PLACEHOLDER_PRICE, F.col(column))


def positive_or_null(column: str) -> Column:
    """Return the value, or null if it is zero or negative."""
    return F.when(F.col(column) > 0, F.col(column))


def price_band(tolerance_pct: float, offset: float = 0.0) -> Column:
    """Bucket the price into a logarithmic band.

    Each band is more than twice as wide as a gap of ``tolerance_pct`` percent of the higher price.
    Prices of zero or less share one band.
    """
    band_width = -2.01 * math.log1p(-tolerance_pct / 100)
    return default_if_null(F.floor(F.log("price") / band_width + offset), 0)


def candidate_price_bands(tolerance_pct: float) -> Column:
    """Return the one or two bands covering prices within ``tolerance_pct`` of the row's price."""
    return F.array_distinct(
        F.array(price_band(tolerance_pct, -0.499), price_band(tolerance_pct, 0.499))
    )
