import json
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from respframe.sources.tables import SCHEMAS
from respframe.streaming import jobs, windows
from tests.comparison import to_sorted_tuples


def at(hour, minute=0):
    """Return a naive datetime on the day of New York's spring-forward DST transition."""
    return datetime(2024, 3, 10, hour, minute)


def test_windows_recover_after_restart_close_on_watermark_and_count_late_rows(
    spark, frame, tmp_path, settings, monkeypatch
):
    settings(
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    input_dir, checkpoint_dir, out_dir = (
        str(tmp_path / name) for name in ("inbox", "progress", "windows")
    )

    def append_events(*events):
        frame(SCHEMAS["events"], [(0, *event) for event in events]).write.mode(
            "append"
        ).parquet(input_dir)

    def run_stream():
        stream_df = jobs.read_input_stream(spark, input_dir, "events")
        windows.track_windows(
            stream_df,
            checkpoint_dir,
            out_dir,
            "ts",
            "event_type",
            width="1 hour",
            lateness="90 minutes",
        )
        return to_sorted_tuples(windows.read_window_totals(spark, out_dir))

    def write_and_crash(*args):
        jobs.write_increment(*args)
        raise InterruptedError

    append_events(
        (at(0, 10), "a", 1.0),
        (at(1, 59), "a", 2.0),
        (at(2, 45), "a", 4.0),
        (at(2), None, float("nan")),
    )
    initial_totals = [
        (at(0), "a", 1, 1),
        (at(1), "a", 1, 2),
        (at(2), None, 1, 0),
        (at(2), "a", 1, 4),
    ]
    assert run_stream() == initial_totals

    # The watermark is now 01:15, so the 00:00 window is closed and the 01:00 window is still open.
    append_events(
        (at(0, 50), "a", 8.0),
        (at(0, 50), "a", 8.0),
        (at(1), "a", 32.0),
        (None, "b", 64.0),
        (at(6), "a", 128.0),
    )
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(windows, "write_increment", write_and_crash)
        run_stream()
    late_totals = [(None, "a", 2, 16), (None, "b", 1, 64)]
    updated_window = (at(1), "a", 2, 34)
    assert (
        run_stream()
        == run_stream()
        == [
            *late_totals,
            initial_totals[0],
            updated_window,
            *initial_totals[2:],
            (at(6), "a", 1, 128),
        ]
    )

    last_commit = max(
        (tmp_path / "progress" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    watermark_ms = json.loads(last_commit.read_text().splitlines()[1])[
        "nextBatchWatermarkMs"
    ]
    assert watermark_ms == (at(4, 30) - datetime(1970, 1, 1)).total_seconds() * 1000
