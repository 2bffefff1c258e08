"""End-to-end jobs that load, join, repair and maintain stored tables."""
