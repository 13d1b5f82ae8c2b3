import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark: SparkSession):
    """Make a documents table of (doc_id, text) pairs over several partitions."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, "s", 0) for i, t in rows], SCHEMA).repartition(3)

    return make
