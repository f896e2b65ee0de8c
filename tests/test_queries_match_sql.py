"""Check query results against their reference SQL, where one is defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import STATEMENTS, assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["folder"], case["name"]): pool.submit(
                assert_matches_sql,
                spark,
                request.getfixturevalue(case["folder"]),
                case["name"],
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(comparisons, folder, name):
    n_rows = comparisons[folder, name].result()
    assert n_rows > 0 or folder == "empty_dir"
