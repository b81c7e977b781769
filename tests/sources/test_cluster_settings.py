"""Test the session configuration required on a cluster. All hosts and credentials are fake."""

from unittest.mock import Mock

import pytest

from cabstand.sources.database import Database
from cabstand.sources.workspace import shared_folder


def make_cluster_session(settings):
    spark = Mock()
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get, spark.conf.getAll = settings.get, settings
    return spark


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:/work/"}))
        == "hdfs:/work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_cluster_requires_jdbc_url():
    with pytest.raises(RuntimeError, match="spark.cabstand.jdbc.url"):
        Database.of_session(make_cluster_session({}))


def test_jdbc_options_are_read_from_session_and_password_is_hidden_in_repr():
    jdbc_options = {
        "url": "jdbc:postgresql://db.example/trips",
        "password": "made-up",
        "numPartitions": 3,
    }
    settings = {
        f"spark.cabstand.jdbc.{name}": value for name, value in jdbc_options.items()
    }
    database = Database.of_session(make_cluster_session(settings))
    assert (database.url, database.connections) == (jdbc_options["url"], 3)
    assert database.options == {"password": "made-up"}
    assert "made-up" not in repr(database)
