import pytest
from pyspark.sql import DataFrame

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs(spark):
    """Build a documents table from texts; sources take turns, and the last row's is null."""

    def build(texts: list[str | None]) -> DataFrame:
        rows = [(i, t, "en", None if i and i == len(texts) - 1 else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build
