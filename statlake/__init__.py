"""statlake: Spark jobs for statistical tables of one measure per territory and period.

Records fetched from a statistical values API are landed unchanged (Bronze),
cleaned and typed (Silver), checked by a quality gate and published as Gold
indicators.  Around that core the package offers revision tracking, series
analysis, territorial reconciliation, registry matching, payload auditing and
streaming ingestion, all written as DataFrame transformations that Catalyst
plans and that scale out with the data.
"""

__version__ = "0.1.0"
