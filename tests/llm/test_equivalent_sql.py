"""Compare corpus reports with reference DuckDB queries on the same tables, for the columns expressible in SQL."""

import duckdb
import pytest

from tests.support import assert_rows, tuples
from voxcohort.llm import queries
from voxcohort.llm.corpus import SCHEMAS, load_reference_sql


@pytest.mark.parametrize(
    ("report", "name"),
    [
        (queries.exact_duplicates, "exact_duplicates"),
        (queries.url_verdicts, "url_verdicts"),
        (queries.source_mix, "source_sizes"),
        (queries.repeated_passages, "repeated_passages"),
    ],
)
def test_report_matches_reference_sql(spark, study_folder, report, name):
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{study_folder}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(load_reference_sql(name)).to_arrow_table()
    assert_rows(
        report(spark, study_folder).select(expected.column_names), tuples(expected)
    )
