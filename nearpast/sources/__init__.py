"""Readers and writers for topics, updatable tables, text feeds and binary records."""
