from cabstand.streaming.ingest import (
    summarise_ingested_files,
    start_file_ingest,
    start_file_publisher,
)
from tests.building import HEADER, line


def test_each_landing_file_is_ingested_once(spark, feed, tmp_path):
    landing_dir = tmp_path / "landing"

    def ingest_and_count_records(**rows_per_file):
        for name, count in rows_per_file.items():
            (landing_dir / f"{name}.csv").write_text(
                "\n".join([HEADER, *[line()] * count])
            )
        feed.run(
            start_file_ingest, spark, str(landing_dir), feed.output, files_per_batch=1
        )
        return dict(
            summarise_ingested_files(spark, feed.output)
            .select("file_name", "records")
            .collect()
        )

    assert ingest_and_count_records() == {}
    assert ingest_and_count_records(a=2, b=3) == {"a.csv": 2, "b.csv": 3}
    feed.forget_last_commit()
    assert ingest_and_count_records(c=1) == {"a.csv": 2, "b.csv": 3, "c.csv": 1}
    assert ingest_and_count_records() == {"a.csv": 2, "b.csv": 3, "c.csv": 1}


def test_files_are_published_once_despite_batch_replay(feed, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in "abc":
        (landing_dir / f"{name}.csv").write_text("\n".join([HEADER, line(), line()]))
    for _ in range(2):
        feed.run(start_file_publisher, str(landing_dir), feed.trips, files_per_batch=1)
        feed.forget_last_commit()
    batches = feed.trips.read().groupBy("msg_timestamp").count().collect()
    assert [batch["count"] for batch in batches] == [2, 2, 2]
    assert sorted(row.msg_offset for row in feed.trips.read().collect()) == list(
        range(6)
    )
