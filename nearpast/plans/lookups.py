"""Skew-tolerant joins of a large table to a lookup table of any size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct

from nearpast.plans.skew import is_small

# Maximum total size of the keys that `among` broadcasts.
MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_KEY = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    also: Column | None = None,
) -> DataFrame:
    """Join `df` to a table with one row per key, on null-safe keys and the extra condition `also`.

    Null-safe keys also force a separate shuffle for an aggregated `lookup_df`. Adaptive
    query execution needs that to split the partitions in which `df` has a hot key.
    """
    key_aliases = {key: f"_looked_up_{index}" for index, key in enumerate(keys)}
    key_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    condition = reduce(
        and_, key_conditions if also is None else [*key_conditions, also]
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def among(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left semi join `df` to `lookup_df` on all lookup columns, using null-safe equality.

    Size affects only the plan: keys under the size limit are broadcast to avoid shuffling a large `df`.
    """
    keys = lookup_df.distinct()
    if not is_small(df):
        key_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_KEY
        if (keys.agg(F.sum(key_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
            keys = broadcast(keys)
    return lookup_join(df, keys, lookup_df.columns, "left_semi")
