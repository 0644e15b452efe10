"""Test corpus jobs against reference SQL queries, where an equivalent query exists."""

import pytest

from creditloom.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql

REFERENCE_SQL = {
    queries.top_k_search: queries_sql.HIGHEST_INNER_PRODUCTS,
    queries.near_duplicate_texts: queries_sql.SHINGLE_SIMILARITY_CLASSES,
    queries.line_dedup: queries_sql.TEXTS_WITHOUT_REPEATED_WINDOWS,
    queries.near_duplicate_embeddings: queries_sql.COSINE_COMPONENTS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, medium_dir, job):
    assert_same_rows(job(spark, medium_dir), run_sql(medium_dir, REFERENCE_SQL[job]))
