"""Archive patches, each of which fully overwrites the sections of history it covers.

A section is one record key in one UTC hour of event time. A higher `patch_id` is newer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from nearpast.functions.arrival import EVENT_TIME, RECORD_KEY
from nearpast.functions.times import HOUR, truncate
from nearpast.plans.lookups import lookup_join

SECTION = (RECORD_KEY, "section_hour")


def with_section_hour(df: DataFrame) -> DataFrame:
    """Add `section_hour`, which together with the record key identifies a record's section."""
    return df.withColumn("section_hour", truncate(EVENT_TIME, HOUR))


def with_null_patch_id(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Align original records with the schema of patched records, using a null `patch_id`."""
    null_patch_id = lit(None).cast(archive.schema["patch_id"].dataType)
    return with_section_hour(
        df.withColumn("patch_id", null_patch_id).select(*archive.columns)
    )


def get_pending_sections(archive: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each section's latest patch, unless `stored` is up to date."""
    patch_rows = with_section_hour(archive.dropna(subset=[RECORD_KEY, EVENT_TIME]))
    latest_patches = patch_rows.groupBy(*SECTION).agg(
        F.max("patch_id").alias("patch_id")
    )
    patched = stored.where("patch_id IS NOT NULL")
    applied_patches = patched.groupBy(*SECTION).agg(F.max("patch_id").alias("_applied"))
    joined = latest_patches.join(applied_patches, list(SECTION), "left")
    pending_patches = joined.where("_applied IS NULL OR _applied < patch_id")
    return lookup_join(
        patch_rows, pending_patches, [*SECTION, "patch_id"], "left_semi"
    ).distinct()
