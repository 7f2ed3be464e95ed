import pytest


@pytest.fixture(autouse=True)
def few_tasks(configure):
    configure({"spark.sql.shuffle.partitions": "3"})
