"""One local Spark session for the tests of the corpus operators."""

import os
import tempfile

import pytest

from feira.session import get_session

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="feira-llm-tests-")
    session = get_session("feira-llm-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "6",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (id, text) or (id, text, source) rows."""
    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)
    return build
