import pytest


@pytest.fixture
def frame(spark):
    """Builds a DataFrame of several partitions from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
