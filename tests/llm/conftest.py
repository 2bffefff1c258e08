"""Fixtures for the operators that prepare training data."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from nearpast.llm.support.frames import MAX_BROADCAST_VALUES
from nearpast.plans import lineage
from nearpast.session import default_settings


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that small inputs use the same join strategy as large ones."""
    settings = {
        MAX_BROADCAST_VALUES: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        yield


@pytest.fixture
def broadcast_keys(
    monkeypatch: pytest.MonkeyPatch, capsys: pytest.CaptureFixture
) -> set[str]:
    """Collect the first join key of each broadcast join in the plans materialized so far."""
    join_keys = set()
    original_stored = lineage._stored

    def capture_join_keys(df: DataFrame, path: str) -> DataFrame:
        df.explain()
        join_keys.update(
            re.findall(r"BroadcastHashJoin \[.*?(\w+)#", capsys.readouterr().out)
        )
        return original_stored(df, path)

    monkeypatch.setattr(lineage, "_stored", capture_join_keys)
    return join_keys
