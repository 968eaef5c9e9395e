"""Tests for streaming runs that use a temporary checkpoint directory."""

from camtally.sources.tables import Tables
from camtally.streaming.job import StreamJob
from camtally.streaming.replay import run_available_now, replay

MIN_DELTAS_FOR_SNAPSHOT_KEY = "spark.sql.streaming.stateStore.minDeltasForSnapshot"


class SnapshotIntervalProbe(StreamJob):
    """Records the stream's state store snapshot interval, in micro-batches."""

    def write(self, batch_df, batch_id):
        self.spacing = int(batch_df.sparkSession.conf.get(MIN_DELTAS_FOR_SNAPSHOT_KEY))

    def read(self):
        return self.spacing


def test_state_snapshots_are_enabled_only_for_persistent_checkpoints(
    spark, odd_folder, tmp_path
):
    feed_df = Tables(spark, odd_folder).feed_stream()
    default_interval = int(spark.conf.get(MIN_DELTAS_FOR_SNAPSHOT_KEY))
    assert run_available_now(SnapshotIntervalProbe(), feed_df) > 1_000_000
    assert replay(SnapshotIntervalProbe(), feed_df, 1) > 1_000_000
    assert (
        replay(SnapshotIntervalProbe(), feed_df, 1, progress_path=str(tmp_path))
        == default_interval
    )
