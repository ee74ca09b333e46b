"""Small tables, written to files as the operators expect them."""

import pytest


@pytest.fixture
def saved(spark, tmp_path):
    """Write rows as a Parquet table of a few files and read it back."""
    count = iter(range(100))

    def save(rows, schema, files=3):
        path = str(tmp_path / f"table-{next(count)}")
        spark.createDataFrame(rows, schema).repartition(files).write.parquet(path)
        return spark.read.parquet(path)

    return save
