"""Reports for tuning join settings and diagnosing join results."""
