"""Row rules, integrity checks, cleaning, corrections, ranking, sampling and enrichment over DataFrames."""
