"""Display rules for prices, ratings and stock. Prices and averages are exact decimals, rounded half away from zero."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    greatest,
    least,
    lit,
    repeat,
    try_divide,
    when,
)

from shipshelf.functions.conditions import first_match
from shipshelf.functions.text import null_if_empty

# Stock is low below its threshold (units); a discount is high at or above its threshold (percent).
LOW_STOCK_THRESHOLD = 5
HIGH_DISCOUNT_THRESHOLD = 30

MAX_STARS = 5
UNCATEGORISED_LABEL = "Uncategorised"


@dataclass(frozen=True)
class CardStyle:
    """Product card display settings that vary between shop pages."""

    low_below: int = LOW_STOCK_THRESHOLD
    overdrawn_is_red: bool = False
    badge_truncated: bool = False


CARD_STYLES = {
    "storefront": CardStyle(),
    "catalogue": CardStyle(low_below=11, overdrawn_is_red=True, badge_truncated=True),
}


def discount_or_zero(discount_pct: Column) -> Column:
    """Return the discount percentage, replacing null with 0."""
    return coalesce(discount_pct, lit(Decimal("0.00")))


def discounted_price(price: Column, discount_pct: Column) -> Column:
    """Return the discounted price, rounded to two decimal places."""
    return (price * (100 - discount_or_zero(discount_pct)) * Decimal("0.01")).cast(
        "decimal(12,2)"
    )


def published_price(price: Column, discount_pct: Column) -> Column:
    """Return the discounted price, or the full price if that is 0, so the API never advertises a product as free."""
    sale_price = discounted_price(price, discount_pct)
    return when(sale_price == 0, price).otherwise(sale_price)


def mean_rating(rating: Column) -> Column:
    """Aggregate ``rating`` to its exact mean, rounded to two decimal places, or null if there are no ratings."""
    return try_divide(F.sum(rating).cast("decimal(20,0)"), count(rating)).cast(
        "decimal(12,2)"
    )


def rating_stars(avg_rating: Column) -> Column:
    """Format an average rating as five filled or empty stars. A null rating gives five empty stars."""
    filled_stars = least(greatest(F.round(avg_rating), lit(0)), lit(MAX_STARS)).cast(
        "int"
    )
    return concat(
        repeat(lit("★"), filled_stars), repeat(lit("☆"), MAX_STARS - filled_stars)
    )


def stock_band(
    stock: Column,
    low_stock_threshold: int = LOW_STOCK_THRESHOLD,
    negative_is_sold_out: bool = False,
) -> Column:
    """Classify stock as 'red' (sold out), 'orange' (low) or 'green'. Negative stock counts as low by default."""
    is_sold_out = stock <= 0 if negative_is_sold_out else stock == 0
    return first_match(
        {"red": is_sold_out, "orange": stock < low_stock_threshold}, otherwise="green"
    )


def discount_badge(discount_pct: Column, truncate: bool = False) -> Column:
    """Return the integer percentage for the discount badge, or null if the product is not discounted."""
    return when(
        discount_pct > 0,
        (discount_pct if truncate else F.round(discount_pct)).cast("int"),
    )


def section_label(category_name: Column) -> Column:
    """Return the category name as the shop section label, or ``UNCATEGORISED_LABEL`` if it is null or empty."""
    return coalesce(null_if_empty(category_name), lit(UNCATEGORISED_LABEL))
