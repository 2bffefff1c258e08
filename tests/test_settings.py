"""Tests for duration parsing, field lists, job settings and the CLI."""

from __future__ import annotations

from datetime import timedelta

import pytest

from nearpast import declare_stream
from nearpast.cli import main
from nearpast.functions.fields import project
from nearpast.functions.times import parse_duration
from tests.samples import EXAMPLE_X, EXAMPLE_Y, create_df, append_parquet, record


@pytest.mark.parametrize(
    ("text", "seconds"),
    [("PT5S", 5), ("pt1m", 60), ("P1DT1H", 90_000), ("PT0,25S", 0.25)],
)
def test_parses_iso_8601_durations(text, seconds):
    assert parse_duration(text) == timedelta(seconds=seconds)


@pytest.mark.parametrize(
    "text", ["", "P", "PT", "5s", "PT5", "P1M", "PT-5S", "PT1S1M", "P1DT"]
)
def test_rejects_malformed_durations(text):
    with pytest.raises(ValueError, match="ISO-8601"):
        parse_duration(text)


@pytest.mark.parametrize(
    ("field_list", "complaint"),
    [
        ("val", "expected"),
        ("val as a,", "expected"),
        ("val as a, val as b", "repeated source"),
        ("val as a, key1 as a", "repeated output"),
        ("Val as a", "lacks Val"),
    ],
)
def test_rejects_invalid_field_lists(spark, field_list, complaint):
    with pytest.raises(ValueError, match=complaint):
        project(create_df(spark, []), field_list)


def test_stream_uses_ingest_time_unless_time_field_is_declared(spark):
    df = create_df(spark, [record(0, 1, arrives=7)])
    assert declare_stream("x", df).first()[:2] == (1552680000007, "rk1")
    assert declare_stream("x", df, "event_time").first()[:2] == (1552680000000, "rk1")


def test_cli_loads_and_joins_text_files_end_to_end(spark, tmp_path, capsys):
    source = str(tmp_path)
    root = str(tmp_path / "loaded")
    for topic, rows, command in (("x", EXAMPLE_X, "load"), ("y", EXAMPLE_Y, "watch")):
        append_parquet(tmp_path / topic, rows)
        main(["dump", source, topic, f"{source}/{topic}-text"])
        main([command, root, topic, f"{source}/{topic}-text"])
    main(["join", root, "--backfill", "--window", "PT1S", "--save", f"{source}/result"])
    joined_df = spark.read.parquet(f"{source}/result").select("val_1", "val_2")
    assert dict(joined_df.collect()) == {0: 10, 1: 10, 5: 50, 6: 50}

    main(["join", source])
    main(["offsets", root, "x", "y"])
    main(["purge", root, "x", "P7D"])
    stdout = capsys.readouterr().out
    assert all(
        text in stdout for text in ("1552680010000_k2", "end_offset", "n_deleted")
    )


@pytest.mark.parametrize("options", [[], ["--into", "totals", "--key", "key2"]])
def test_cli_runs_sql(spark, tmp_path, options):
    append_parquet(tmp_path / "x", EXAMPLE_X)
    statement = "SELECT key2, max(rowtime) AS t FROM x GROUP BY key2"
    output_path = f"{tmp_path}/result"
    declare_args = ["--declare", "x", "event_time"]
    main(
        [
            "sql",
            str(tmp_path),
            statement,
            *declare_args,
            "--save",
            output_path,
            *options,
        ]
    )
    assert spark.read.parquet(output_path).collect() == [("k2", 1552680013000)]


def test_cli_runs_queries_and_reports_errors(spark, awkward_dir, capsys):
    main(["query", awkward_dir, "copartition_check"])
    for invalid_args in (["--window", "soon"], ["--left-topic", "missing"]):
        with pytest.raises(SystemExit):
            main(["join", awkward_dir, *invalid_args])
    captured = capsys.readouterr()
    assert "n_x_stranded" in captured.out
    assert "ISO-8601" in captured.err and "does not exist" in captured.err
