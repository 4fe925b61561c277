"""Business rules of the recall warehouse: patterns, code lists and thresholds.

Every job takes these as defaults, so a caller can swap a rule set without
touching the jobs. Patterns are written for Java regular expressions as Spark
evaluates them; ``(?iU)`` makes matching case-insensitive and Unicode-aware,
``(?U)`` makes ``\\b`` and ``\\s`` Unicode-aware.
"""

from __future__ import annotations

# The 52 state codes of the state dimension (50 states, then DC and PR), in the
# order a nationwide recall lists them.
STATE_CODES: tuple[str, ...] = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
    "DC", "PR",
)

# Legal words removed anywhere in a firm name before punctuation is folded.
LEGAL_WORDS = r"\b(incorporated|inc\.?|l\.?l\.?c\.?|l\.?p\.?|corp\.?|corporation|co\.?|company|ltd\.?)\b"

# Distribution text that claims nationwide distribution.
NATIONWIDE = r"nation[- ]?wide|throughout the (united states|us)\b"

# A whole-word state code in upper-cased distribution text.
STATE_TOKEN = r"\b(" + "|".join(STATE_CODES) + r")\b"

# First number in a free-text quantity: a digit, then digits or commas.
QUANTITY = r"([0-9][0-9,]*)"

# A range of lot numbers, each with at most one letter behind it.
LOT_RANGE = r"(?i:\blot codes) ([0-9]{1,9})[A-Z]? (?i:through) ([0-9]{1,9})[A-Z]?\b"

# Hazard tags: the first pattern found anywhere in the reason text wins, in
# this order; no match gives "other" and a null reason "unspecified".
HAZARD_RULES: tuple[tuple[str, str], ...] = (
    ("listeria", r"listeria"),
    ("salmonella", r"salmonella"),
    ("ecoli", r"e\.?\s*coli|o157"),
    ("botulinum", r"botulin"),
    ("allergen_milk", r"undeclared milk|milk allergen"),
    ("allergen_peanut", r"undeclared peanut|peanut allergen"),
    ("allergen_egg", r"undeclared egg"),
    ("allergen_other", r"undeclared (soy|wheat|tree nut|sulfite|allergen)"),
    ("foreign_metal", r"metal"),
    ("foreign_plastic", r"plastic"),
    ("mold", r"\bmold\b|mould"),
    ("label", r"mislabel|net weight|expiration|color additive"),
)
HAZARD_NO_MATCH = "other"
HAZARD_NO_REASON = "unspecified"

# Severity rank of the exact classification text.
CLASS_RANKS: tuple[tuple[str, int], ...] = (("Class I", 1), ("Class II", 2), ("Class III", 3))
CLASS_I = "Class I"
STATUS_ONGOING = "Ongoing"

# Dates outside these years are treated as typing errors.
MIN_YEAR = 1990
MAX_YEAR = 2030

# Firm flags, in priority order, and their thresholds.
FLAG_PRIORITY: tuple[str, ...] = ("chronic_high_severity", "chronic", "acute_severe", "watch")
CHRONIC_ROLLING_RECALLS = 12
CHRONIC_CLASS_I_PCT = 40
ACUTE_CLASS_I_PCT = 50

# Advisory data-quality gates: (name, snapshot measure, threshold, comparator, note).
# Percentages use the silver recall count, at least 1, as denominator.
GATES: tuple[tuple[str, str, float, str, str], ...] = (
    ("pct_missing_init_date", "missing_init_date", 8.0, "<=",
     "Share of recalls without a usable initiation date; they cannot enter the marts."),
    ("pct_stale_ongoing", "stale_ongoing", 15.0, "<=",
     "Share of recalls still marked Ongoing although they carry a valid termination date."),
    ("pct_unparsed_exposure", "unparsed_exposure", 20.0, "<=",
     "Share of recalls whose distribution text names no state; per recall, not per bridge row."),
    ("avg_name_variants", "avg_name_variants", 1.05, ">=",
     "Mean distinct printed names per firm key; near 1 means aliases are not collapsing."),
    ("class_i_share", "class_i", 5.0, ">=",
     "Share of Class I recalls; a very low share usually means a broken filter."),
)

# Report sizes.
TOP_FIRMS = 12
TOP_STATES = 15
TOP_HAZARDS = 6
TOP_LAG_HAZARDS = 10

# The 19 public fields of an enforcement record, in published order.
PUBLIC_FIELDS: tuple[str, ...] = (
    "recall_number", "event_id", "classification", "status", "recalling_firm",
    "city", "state", "country", "product_description", "product_quantity",
    "reason_for_recall", "distribution_pattern", "voluntary_mandated",
    "recall_initiation_date", "report_date", "center_classification_date",
    "termination_date", "code_info", "product_type",
)

# Extra members the enforcement API returns beside the public fields.
API_EXTRA_FIELDS: tuple[str, ...] = (
    "address_1", "postal_code", "initial_firm_notification", "more_code_info", "fei_number",
)

# Renames applied when conforming raw records, and the 17 fields that always exist after.
CONFORM_RENAMES: tuple[tuple[str, str], ...] = (("recalling_firm", "recalling_firm_raw"), ("state", "firm_state"))
EXPECTED_FIELDS: tuple[str, ...] = (
    "recall_number", "event_id", "classification", "status", "recalling_firm_raw",
    "city", "firm_state", "country", "product_description", "product_quantity",
    "reason_for_recall", "distribution_pattern", "voluntary_mandated",
    "recall_initiation_date", "report_date", "center_classification_date",
    "termination_date",
)
