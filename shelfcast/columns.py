"""Column groups and forecast dimensions shared by the whole library."""

SERIES_KEYS = ["store_nbr", "family"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "date"]
STORE_DAY_KEYS = ["date", "store_nbr"]
CALENDAR_ENTRY_KEYS = ["date", "copy_no"]

# A forecast predicts HORIZON_DAYS days from HISTORY_DAYS days of history. The first PUBLIC_DAYS days
# are scored as "public", the rest as "private".
HISTORY_DAYS = 200
HORIZON_DAYS = 16
PUBLIC_DAYS = 5
DAYS_PER_WEEK = 7

STORE_ATTRIBUTES = ["city", "state", "store_type", "cluster"]
STATIC_FEATURES = [*STORE_ATTRIBUTES, *SERIES_KEYS]
HOLIDAY_ATTRIBUTES = ["holiday_type", "locale", "locale_name"]
CYCLICAL_FEATURES = ["month_sin", "month_cos", "dow_sin", "dow_cos"]
TEXT_INTERACTIONS = [
    "store_family_interaction",
    "onpromo_promo_sum7_interaction",
    "onpromo_state_interaction",
    "promo_sum7_state_interaction",
]


def encoded(feature: str) -> str:
    """Return the name of the integer-encoded column for ``feature``."""
    return f"{feature}_encoded"
