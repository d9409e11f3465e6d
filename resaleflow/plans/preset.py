"""The housing-resale preset: allowed values, period, thresholds and the
field rules. Every operator takes these as parameters; this module is the
one place they are fixed for resale transactions.
"""

from __future__ import annotations

import datetime as dt

from resaleflow.operators.rules import Rule, allowed_rule, date_rule, pattern_rule

# Sales kept by ingest and accepted by validation: January 2012 to December 2016.
PERIOD = (dt.date(2012, 1, 1), dt.date(2016, 12, 31))

# The 26 towns accepted by validation.
TOWNS = (
    "ANG MO KIO", "BEDOK", "BISHAN", "BUKIT BATOK", "BUKIT MERAH",
    "BUKIT PANJANG", "BUKIT TIMAH", "CENTRAL AREA", "CHOA CHU KANG",
    "CLEMENTI", "GEYLANG", "HOUGANG", "JURONG EAST", "JURONG WEST",
    "KALLANG/WHAMPOA", "MARINE PARADE", "PASIR RIS", "PUNGGOL",
    "QUEENSTOWN", "SEMBAWANG", "SENGKANG", "SERANGOON", "TAMPINES",
    "TOA PAYOH", "WOODLANDS", "YISHUN",
)

# The 8 flat types accepted by validation; both spellings of multi-generation
# are valid and are never merged.
FLAT_TYPES = (
    "1 ROOM", "2 ROOM", "3 ROOM", "4 ROOM", "5 ROOM",
    "EXECUTIVE", "MULTI-GENERATION", "MULTI GENERATION",
)

# The 21 flat models accepted by validation.
FLAT_MODELS = (
    "IMPROVED", "NEW GENERATION", "MODEL A", "STANDARD", "SIMPLIFIED",
    "MODEL A-MAISONETTE", "MAISONETTE", "APARTMENT", "TERRACE",
    "ADJOINED FLAT", "TYPE S1", "TYPE S2", "DBSS", "MODEL A2",
    "PREMIUM APARTMENT", "PREMIUM MAISONETTE", "MULTI GENERATION",
    "PREMIUM APARTMENT LOFT", "2-ROOM", "3GEN", "IMPROVED-MAISONETTE",
)

# Storey band: two decimal digits (any script), ' TO ', two decimal digits,
# case-sensitive; one trailing line feed is tolerated, as Python's '$' does.
STOREY_PATTERN = r"(?dU)^\d{2} TO \d{2}$"

# Plausible floor areas in square metres, inclusive.
AREA_BOUNDS = (20.0, 400.0)
# A price more than this many sample deviations from its group mean, or at
# most the floor, is an anomaly.
Z_LIMIT = 3.0
PRICE_FLOOR = 10000.0

PRICE = "resale_price"
AREA = "floor_area_sqm"
ANOMALY_KEYS = ["flat_type", "town"]

# Failure reasons, one per stage.
DUPLICATE_KEY = "duplicate_key_lower_price"
CLEANING_FAILED = "additional_cleaning_failed"
ANOMALOUS = "anomalous_price"
IDENTIFIER_DUPLICATE = "transform_duplicate_identifier"

# Combined table columns, in order.
COMBINED_COLUMNS = [
    "month", "town", "flat_type", "block", "street_name", "storey_range",
    "floor_area_sqm", "flat_model", "lease_commence_date", "resale_price",
    "remaining_lease",
]
CLEANED_COLUMNS = COMBINED_COLUMNS + ["lease_end_year"]

# Upper bounds on group counts that follow from validation: every kept row
# has an allowed town and flat type and a month inside the period.
MONTHS_IN_PERIOD = (PERIOD[1].year - PERIOD[0].year) * 12 + PERIOD[1].month - PERIOD[0].month + 1
ANOMALY_GROUPS_BOUND = len(TOWNS) * len(FLAT_TYPES)
AVERAGE_GROUPS_BOUND = MONTHS_IN_PERIOD * len(TOWNS) * len(FLAT_TYPES)


def field_rules() -> list[Rule]:
    """The five field rules, in the order their codes are listed."""
    return [
        date_rule("invalid_date", "month", *PERIOD),
        allowed_rule("invalid_town", "town", TOWNS),
        allowed_rule("invalid_flat_type", "flat_type", FLAT_TYPES),
        allowed_rule("invalid_flat_model", "flat_model", FLAT_MODELS),
        pattern_rule("invalid_storey_range", "storey_range", STOREY_PATTERN),
    ]
