from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from cabstand.schemas import POSITION_COLUMNS
from cabstand.sources.tables import read_table
from cabstand.sources.topics import FolderTopic
from cabstand.streaming.runner import AVAILABLE_NOW
from tests.building import make_df

NUM_WAVES = 3


class TopicFeeder:
    """Publish batches of messages to test topics and restart a streaming job for each batch."""

    def __init__(self, spark, folder: Path):
        self.trips = FolderTopic(spark, str(folder / "trips"), "trips")
        self.requests = FolderTopic(spark, str(folder / "requests"), "requests")
        self.output = str(folder / "output")
        self._spark = spark
        self._checkpoint = folder / "checkpoint"

    def send(self, topic, *messages):
        topic.publish(make_df(self._spark, "trip_messages", messages).drop("topic"))

    def run(self, start_job, *args, **options):
        """Run the job until it has processed all messages published since the last run."""
        query = start_job(
            *args, checkpoint=str(self._checkpoint), trigger=AVAILABLE_NOW, **options
        )
        query.awaitTermination()
        return query

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
        commits_dir = self._checkpoint / "commits"
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def run_over(self, data_dir, start_job, *args, **options):
        """Process data_dir's messages out of order, simulating a crash after each batch but the last."""
        for batch_index in range(NUM_WAVES):
            in_batch = pmod(F.hash(*POSITION_COLUMNS), lit(NUM_WAVES)) == batch_index
            for topic, table in (self.trips, "trip_messages"), (
                self.requests,
                "request_messages",
            ):
                topic.publish(
                    read_table(self._spark, data_dir, table)
                    .filter(in_batch)
                    .drop("topic")
                )
            if batch_index:
                self.forget_last_commit()
            self.run(start_job, *args, **options)
        self.run(start_job, *args, **options)


@pytest.fixture
def feed(spark, tmp_path):
    return TopicFeeder(spark, tmp_path)
