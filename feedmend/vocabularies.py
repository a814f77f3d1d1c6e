"""Controlled vocabularies and default values used for standardization."""

UNKNOWN = "UNKNOWN"
DEFAULT_SIZE = "N/A"
DEFAULT_DESCRIPTION = "No description available"

# Closed vocabularies: map each accepted upper-case spelling to its canonical value.
GENDERS = {
    "M": "MALE",
    "MALE": "MALE",
    "F": "FEMALE",
    "FEMALE": "FEMALE",
    "O": "OTHER",
    "OTHER": "OTHER",
}
CUSTOMER_STATUSES = {
    status: status for status in ("ACTIVE", "INACTIVE", "PENDING", "SUSPENDED")
}
PAYMENT_STATUSES = {
    "COMPLETED": "COMPLETED",
    "PAID": "COMPLETED",
    "PENDING": "PENDING",
    "UNPAID": "PENDING",
    "FAILED": "FAILED",
}
ORDER_STATUSES = {
    status: status
    for status in (
        "DELIVERED",
        "PENDING",
        "IN_TRANSIT",
        "PROCESSING",
        "SHIPPED",
        "CANCELLED",
        "RETURNED",
    )
}

# Orders with these statuses are excluded from revenue.
VOID_ORDER_STATUSES = ("CANCELLED", "RETURNED")

# Open vocabularies: map known upper-case aliases to canonical values. Other values pass through.
STATE_CODES = {
    "CALIFORNIA": "CA",
    "NEW YORK": "NY",
    "ILLINOIS": "IL",
    "TEXAS": "TX",
    "PENNSYLVANIA": "PA",
    "ARIZONA": "AZ",
    "FLORIDA": "FL",
    "GEORGIA": "GA",
}
CITY_ALIASES = {
    "LA": "Los Angeles",
    "LOSANGELES": "Los Angeles",
    "NYC": "New York",
    "NEW YORK CITY": "New York",
    "NEW_YORK": "New York",
    "PHILA": "Philadelphia",
    "CHGO": "Chicago",
}

# Lower-case strings parsed as booleans. The lenient lists also accept order and payment statuses.
TRUE_WORDS = ("true", "yes", "t", "y", "on", "active")
FALSE_WORDS = ("false", "no", "f", "n", "off", "inactive")
LENIENT_TRUE_WORDS = ("true", "yes", "active", "completed", "delivered")
LENIENT_FALSE_WORDS = (
    "false",
    "no",
    "inactive",
    "failed",
    "pending",
    "cancelled",
    "returned",
)

# Personal name formatting: suffixes get a trailing period; surname prefixes are followed by a capital letter.
NAME_SUFFIXES = ("jr", "sr", "ii", "iii", "iv", "md", "phd", "dds")
SURNAME_PREFIXES = ("mc", "mac", "o'")

# Placeholder strings that source exports use for a missing customer status.
MISSING_STATUS_VALUES = ("", " ", "None")
