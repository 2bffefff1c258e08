"""Shared operator utilities: size-checked joins, connected components and array helpers."""
