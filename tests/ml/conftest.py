import pandas as pd
import pytest

from cabstand.ml.features import FEATURES
from cabstand.sources.tables import read_table
from tests.comparing import select


@pytest.fixture(scope="package", params=["usual_data", "odd_data"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_usual(data, usual_data):
    return data == usual_data


@pytest.fixture(scope="package")
def usable(data):
    """Return the labeled trips with valid features and a non-null label, computed without Spark."""
    query = f"""
        SELECT id, {", ".join(FEATURES)}, trip_duration, strftime(pickup_datetime, '%Y-%m'),
            coalesce(trim(id, ' ')[-1] IN ('0', '5'), false),
            trip_duration BETWEEN 60 AND 10800 AND haversine_distance_km <= 100
        FROM records WHERE origin = 'labeled_trips' AND has_features AND trip_duration IS NOT NULL
    """
    columns = ["id", *FEATURES, "label", "month", "held_out", "ordinary"]
    return pd.DataFrame(select(data, query), columns=columns)


@pytest.fixture(scope="package")
def trips(spark, usual_data):
    return read_table(spark, usual_data, "labeled_trips")


@pytest.fixture(scope="package")
def model_folder(tmp_path_factory):
    return tmp_path_factory.mktemp("models")
