"""recallhouse: a Spark-native warehouse for food-recall enforcement records.

Raw landed records become bronze, silver and gold tables: firm names are
normalised, dates repaired, hazards tagged and free-text distribution notes
turned into state exposures; the marts give firm scorecards, a watchlist,
per-capita state rates, monthly hazard trends and data-quality gates. Every
step is a DataFrame transformation built from Spark's own functions.
"""

__version__ = "0.1.0"
