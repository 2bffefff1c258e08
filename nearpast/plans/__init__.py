"""Query plan helpers for handling data skew and truncating lineage."""
