"""Urban tree inventory engine on Spark: load, validate, clean, correct, report and stream.

Subpackages: ``sources`` (raw readers, loaders, storage), ``operators``
(integrity rules, cleaning, corrections, ranking, sampling, enrichment),
``functions`` (column expressions and SQL functions), ``plans`` (the star,
the reports, profiles and whole-database jobs) and ``streaming``.
"""
