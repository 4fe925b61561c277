"""Column-level building blocks: each takes and returns a Spark ``Column``."""

from .dates import days_between, gated_date, iso_text, month_start, repaired_dates
from .numeric import class_rank, is_class_i, is_stale_ongoing, rounded_ratio
from .text import all_hazards, all_states, exposed_states, firm_key, hazard_tag, is_nationwide, listed_states, quantity

__all__ = [
    "all_hazards", "all_states", "class_rank", "days_between", "exposed_states", "firm_key", "gated_date",
    "hazard_tag", "is_class_i", "is_nationwide", "is_stale_ongoing", "iso_text", "listed_states",
    "month_start", "quantity", "repaired_dates", "rounded_ratio",
]
