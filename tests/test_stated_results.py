"""Compare each SQL-expressible query with its reference SQL on typical, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.stated_results import REFERENCE_SQL
from tests.support import LARGE_INPUT_CONF, assert_matches_sql

# Maps each dataset fixture name to the Spark configuration used to query it.
CONF_BY_BANK = {"bank": {}, "awkward_bank": LARGE_INPUT_CONF, "empty_bank": {}}
CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit the selected comparisons to a thread pool up front, since a query on small tables uses only one core."""

    def assert_matches_reference(query, data_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        yield {
            (tables, query): pool.submit(
                assert_matches_reference,
                query,
                request.getfixturevalue(tables),
                CONF_BY_BANK[tables],
            )
            for tables, query in (
                (case["tables"], case["query"]) for case in selected_cases
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.filterwarnings("ignore:status is left unchanged")
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
@pytest.mark.parametrize("tables", CONF_BY_BANK)
def test_query_matches_reference_sql(comparisons, tables, query):
    comparisons[tables, query].result()
