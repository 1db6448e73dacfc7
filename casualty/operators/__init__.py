"""DataFrame operators: standardize, enrich, band, flag, build the fact, metrics and checks."""
