import pytest


@pytest.fixture(autouse=True)
def library_on_workers(spark):
    from tripcast.config import python_workers_can_import

    python_workers_can_import(spark)


@pytest.fixture()
def documents(spark):
    """Build a documents table from texts, or from (id, text, source) rows."""

    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "a") for i, r in enumerate(rows)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string")

    return build
