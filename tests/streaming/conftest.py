import pytest

from camtally.model import FEED, LOCATIONS
from camtally.sources.tables import read_stream
from tests.build import places, save


class StreamHarness:
    """Run a streaming job against fixed source and checkpoint directories, restarting it each time."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.source = folder / "source"
        self.progress = str(folder / "progress")

    def run(self, job, rows=None, schema=FEED):
        """Append any given rows to the source, process all new data and return the job's output."""
        if rows is not None:
            save(self.source, schema, rows)
        events_df = read_stream(self.spark, str(self.source), schema)
        self.query = job.start(events_df, self.progress, availableNow=True)
        self.query.awaitTermination()
        return job.read()


@pytest.fixture
def stream(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def listed(tmp_path):
    """Return the path to a location table containing IDs 1 and 2."""
    return save(tmp_path / "locations", LOCATIONS, places([1, 2]))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
