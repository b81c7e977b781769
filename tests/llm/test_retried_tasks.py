"""Results are unchanged when tasks fail after producing output and are retried, as on executor loss."""

import os

import pytest
from pyspark import TaskContext

from cabstand.llm import queries
from tests.comparing import assert_same_rows


def inject_first_attempt_failure(map_in_arrow):
    def patched_map_in_arrow(df, func, schema):
        def run_then_fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure that is made up for the test")

        return map_in_arrow(df, run_then_fail_first_attempt, schema)

    return patched_map_in_arrow


@pytest.mark.parametrize(
    "job",
    [
        queries.toxicity_scores,
        queries.repeated_passages,
        queries.near_duplicate_classes,
        queries.nearest_embeddings,
    ],
)
def test_task_retries_do_not_change_result(spark, monkeypatch, job):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    expected = job(spark, data_dir).collect()
    dataframe_cls = type(spark.range(0))
    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        inject_first_attempt_failure(dataframe_cls.mapInArrow),
    )
    assert_same_rows(job(spark, data_dir).collect(), expected)
