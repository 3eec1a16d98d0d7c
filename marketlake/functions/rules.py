"""Business rules as Column-to-Column functions.

Every rule is a built-in Spark expression, so it stays inside whole-stage code generation.
In each banding rule the first matching band wins.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- contact cleansing --------------------------------------------------------------------

def clean_email(c: Column | str) -> Column:
    """Trim surrounding spaces and lower-case; no validation, NULL stays NULL."""
    return F.lower(F.trim(_c(c)))


def repair_email(c: Column | str) -> Column:
    """Remove every white-space character (also inside the address), then lower-case."""
    return F.lower(F.regexp_replace(_c(c), r"(?U)\s+", ""))


def clean_phone(c: Column | str) -> Column:
    """Keep only digits, '+' and '-'; an extension's digits run into the number."""
    return F.regexp_replace(_c(c), r"[^0-9+\-]", "")


def default_first_name(c: Column | str) -> Column:
    """NULL or blank becomes 'Unknown'; otherwise the trimmed name."""
    trimmed = F.trim(_c(c))
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit("Unknown")).otherwise(trimmed)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by a space, NULLs skipped; never NULL."""
    return F.concat_ws(" ", _c(first), _c(last))


def normalise_text_key(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case with Unicode rules; empty becomes NULL."""
    stripped = F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "")
    return F.nullif(F.lower(stripped), F.lit(""))


def normalise_status(c: Column | str) -> Column:
    """Status trimmed and lower-cased."""
    return F.lower(F.trim(_c(c)))


def seller_user_id(seller_id: Column | str) -> Column:
    """The user id inside a seller id that is exactly 'S' followed by digits, else NULL."""
    s = _c(seller_id)
    return F.when(s.rlike(r"^S[0-9]+\z"), F.substr(s, F.lit(2)).try_cast("bigint"))


# --- dates and segments -------------------------------------------------------------------

def days_between(as_of: date, d: Column | str) -> Column:
    """Calendar days from a date to ``as_of``; negative for a later date."""
    return F.datediff(F.lit(as_of), _c(d)).cast("int")


def user_status(account_age_days: Column | str, last_login_date: Column | str, as_of: date) -> Column:
    """'new' under 30 days of age; 'inactive' without a login or with none in 90 days; else 'active'."""
    age = _c(account_age_days)
    since = F.datediff(F.lit(as_of), _c(last_login_date))
    return (
        F.when(age < 30, F.lit("new"))
        .when(_c(last_login_date).isNull() | (since > 90), F.lit("inactive"))
        .otherwise(F.lit("active"))
    )


def tenure_segment(tenure_days: Column | str) -> Column:
    """Exclusive bounds: < 30 new, < 180 growing, < 365 established, else veteran (NULL too)."""
    t = _c(tenure_days)
    return (
        F.when(t < 30, F.lit("new"))
        .when(t < 180, F.lit("growing"))
        .when(t < 365, F.lit("established"))
        .otherwise(F.lit("veteran"))
    )


def recency_segment(days_since_last_login: Column | str) -> Column:
    """Inclusive bounds: NULL never_logged_in, <= 7, <= 30, <= 90, else dormant."""
    d = _c(days_since_last_login)
    return (
        F.when(d.isNull(), F.lit("never_logged_in"))
        .when(d <= 7, F.lit("active_recent"))
        .when(d <= 30, F.lit("active_month"))
        .when(d <= 90, F.lit("inactive_quarter"))
        .otherwise(F.lit("dormant"))
    )


def listing_age_segment(days_on_market: Column | str) -> Column:
    """Inclusive bounds: <= 7 new, <= 30 recent, <= 90 standard, else stale (NULL too)."""
    d = _c(days_on_market)
    return (
        F.when(d <= 7, F.lit("new"))
        .when(d <= 30, F.lit("recent"))
        .when(d <= 90, F.lit("standard"))
        .otherwise(F.lit("stale"))
    )


def price_category(price: Column | str) -> Column:
    """< 10,000 budget, < 25,000 mid, < 40,000 premium, else luxury; NULL stays NULL."""
    p = _c(price)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < 10000, F.lit("budget"))
        .when(p < 25000, F.lit("mid"))
        .when(p < 40000, F.lit("premium"))
        .otherwise(F.lit("luxury"))
    )


def geo_key(city: Column | str, state: Column | str, postal_code: Column | str) -> Column:
    """City, state and postal code joined by '_', NULLs skipped."""
    return F.concat_ws("_", _c(city), _c(state), _c(postal_code))


def listing_title(year: Column | str, make: Column | str, model: Column | str) -> Column:
    return F.concat_ws(" ", _c(year).cast("string"), _c(make), _c(model))


def base_price(year: Column | str, mileage: Column | str, reference_year: int) -> Column:
    """Depreciation price: max(2000, 50000 - 1000 x age in years - 0.05 x km), as money.

    NULL when year or mileage is NULL (``greatest`` alone would skip the NULL).
    """
    y, km = _c(year), _c(mileage)
    raw = (
        F.lit(50000).cast("decimal(20,2)")
        - (F.lit(reference_year) - y).cast("decimal(20,2)") * F.lit(1000)
        - km.cast("decimal(20,2)") * F.lit(0.05).cast("decimal(4,2)")
    )
    value = F.greatest(F.lit(2000).cast("decimal(20,2)"), raw).cast("decimal(12,2)")
    return F.when(y.isNull() | km.isNull(), F.lit(None).cast("decimal(12,2)")).otherwise(value)


def to_utc(local_ts: Column | str, zone: str) -> Column:
    """Reinterpret a wall-clock timestamp of ``zone`` as an instant in UTC."""
    return F.to_utc_timestamp(_c(local_ts), zone)


def share_pct(part: Column, whole: Column) -> Column:
    """100 x part / whole as a double, NULL on a zero whole."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL on a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
