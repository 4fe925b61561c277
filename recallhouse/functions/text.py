"""Column expressions over free text: firm keys, hazard tags, states, quantities.

All are built-in Spark expressions, so they run inside whole-stage codegen and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rules


#: Options with which Spark's parser takes only what is JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def firm_key(name: Column | str, legal_words: str = rules.LEGAL_WORDS) -> Column:
    """Matching key of a printed firm name.

    Lower-case, spell out '&', blank out legal words wherever they stand, blank
    out everything but a-z, 0-9 and white space, then collapse and trim spaces.
    A null name or an empty result gives 'UNKNOWN'.
    """
    s = F.lower(_col(name))
    s = F.replace(s, F.lit("&"), F.lit(" and "))
    s = F.regexp_replace(s, "(?iU)" + legal_words, " ")
    s = F.regexp_replace(s, r"(?U)[^a-z0-9\s]", " ")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    s = F.trim(s)
    return F.coalesce(F.nullif(s, F.lit("")), F.lit("UNKNOWN"))


def hazard_tag(reason: Column | str, hazard_rules=rules.HAZARD_RULES) -> Column:
    """Label of the first hazard pattern found in the reason text, by rule order."""
    reason = _col(reason)
    expr = F.when(reason.isNull(), F.lit(rules.HAZARD_NO_REASON))
    for label, pattern in hazard_rules:
        expr = expr.when(reason.rlike("(?iU)" + pattern), F.lit(label))
    return expr.otherwise(F.lit(rules.HAZARD_NO_MATCH))


def all_hazards(reason: Column | str, hazard_rules=rules.HAZARD_RULES) -> Column:
    """Labels of all hazard patterns found in the reason text, by rule order; null for a null reason."""
    reason = _col(reason)
    found = F.array(*[F.when(reason.rlike("(?iU)" + pattern), F.lit(label)) for label, pattern in hazard_rules])
    return F.when(reason.isNotNull(), F.array_compact(found))


def is_nationwide(text: Column | str, pattern: str = rules.NATIONWIDE) -> Column:
    """1 when the distribution text claims nationwide distribution, else 0 (null gives 0)."""
    return F.coalesce(_col(text).rlike("(?iU)" + pattern), F.lit(False)).cast("int")


def all_states() -> Column:
    """The 52 state codes as an array literal, in dimension order."""
    return F.array(*[F.lit(s) for s in rules.STATE_CODES])


def listed_states(text: Column | str, token: str = rules.STATE_TOKEN) -> Column:
    """Whole-word state codes in the upper-cased text, distinct, in first-seen order."""
    return F.array_distinct(F.regexp_extract_all(F.upper(_col(text)), F.lit("(?U)" + token), 1))


def exposed_states(text: Column | str) -> Column:
    """States a distribution text exposes: all 52 when nationwide, else the listed codes.

    Null text gives an empty array.
    """
    text = _col(text)
    return (
        F.when(text.isNull(), F.array().cast("array<string>"))
        .when(is_nationwide(text) == 1, all_states())
        .otherwise(listed_states(text))
    )


def quantity(text: Column | str, pattern: str = rules.QUANTITY) -> Column:
    """First number in a free-text quantity with commas removed, as a double; none gives null."""
    digits = F.regexp_extract(_col(text), pattern, 1)
    return F.replace(digits, F.lit(","), F.lit("")).try_cast("double")


def is_json(c: Column | str) -> Column:
    """True if the whole text is one JSON value; null, blank or with text after the value: false.

    Spark's parser stops after the first value. As an element of an array with
    a mark behind it, a value followed by anything else breaks the array or lacks the mark.
    """
    marked = F.from_json(F.concat(F.lit("["), c, F.lit(",0]")), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(marked) == 2) & (F.try_element_at(marked, F.lit(2)) == "0"), F.lit(False))
