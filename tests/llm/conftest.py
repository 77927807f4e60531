"""Fixtures for the corpus operator tests."""

import pytest

from tests.llm.texts import EDGE_CASE_ROWS, EDGE_CASE_SCHEMA
from tests.support import limits, read_parquet_rows, table
from voxcohort.llm.bloom import MAX_BLOOM_BLOCKS
from voxcohort.llm.decontamination import BENCHMARK_BYTES
from voxcohort.llm.language_model import LOOKUP_TOKENS
from voxcohort.llm.simhash import MAX_BUCKET_SIZE
from voxcohort.llm.tables import MAX_BROADCAST_BYTES
from voxcohort.runtime import ROWS_PER_TASK

LOW_LIMITS = {
    MAX_BROADCAST_BYTES: 0,
    LOOKUP_TOKENS: 5,
    MAX_BUCKET_SIZE: 3,
    MAX_BLOOM_BLOCKS: 1,
    BENCHMARK_BYTES: 200,
    ROWS_PER_TASK: 2,
}


@pytest.fixture(params=["small", "large"])
def any_size(request, spark):
    """Run a test twice: with default limits, and with limits low enough to force the large-corpus code paths."""
    with limits(spark, LOW_LIMITS if request.param == "large" else {}):
        yield


@pytest.fixture(scope="session")
def odd_docs(spark):
    return table(spark, EDGE_CASE_SCHEMA, *EDGE_CASE_ROWS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, EDGE_CASE_SCHEMA)


@pytest.fixture(scope="session")
def corpus(study_folder):
    """Map each ``doc_id`` in the test dataset to its text, replacing nulls with empty strings."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_parquet_rows(study_folder, "documents")
    }
