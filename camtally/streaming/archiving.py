"""Streaming jobs that archive the feed, either raw or enriched with location names."""

from pyspark.sql import DataFrame

from camtally.archive.store import Archive
from camtally.model import FEED, NAMED_DETECTIONS
from camtally.streaming.dedup import FirstDeliveryJob
from camtally.streaming.job import StreamJob
from camtally.streaming.serving import with_current_names


class RawArchiveJob(StreamJob):
    """Archive every delivery, including retries and invalid rows, for replay and auditing."""

    def __init__(self, archive: Archive):
        self._archive = archive

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the micro-batch without caching, since it is stateless and written only once."""
        self.write(batch_df, batch_id)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        self._archive.append(batch_df, f"{self.stream_id}-{batch_id}")

    def read(self) -> DataFrame:
        return self._archive.read(FEED)


class EnrichedArchiveJob(FirstDeliveryJob):
    """Archive the first delivery of each detection, enriched with its location name if known."""

    def __init__(self, archive: Archive, locations_path: str):
        self._archive = archive
        self._locations_path = locations_path

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        df = with_current_names(batch_df, self._locations_path)
        self._archive.append(
            df.select(*NAMED_DETECTIONS.names), f"{self.stream_id}-{batch_id}"
        )

    def read(self) -> DataFrame:
        return self._archive.read(NAMED_DETECTIONS)
