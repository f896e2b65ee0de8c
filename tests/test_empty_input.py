"""Test empty-input handling for queries that have no reference SQL."""

import pytest

from strainscope.operators.factorization import NoModelError
from tests.helpers import QUERIES, STATEMENTS

MODEL_SELECTION_QUERIES = [
    "learn_factors",
    "logs_to_targeted_clusters",
    "hand_over_stages_as_text",
]
OTHER_QUERIES = sorted(
    QUERIES.keys() - STATEMENTS.keys() - {*MODEL_SELECTION_QUERIES, "tune_factor_grid"}
)


@pytest.mark.parametrize("name", OTHER_QUERIES)
def test_query_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize("name", MODEL_SELECTION_QUERIES)
def test_model_selection_raises_no_model_error(spark, empty_dir, name):
    with pytest.raises(NoModelError):
        QUERIES[name](spark, empty_dir)


def test_grid_search_reports_no_best_model(spark, empty_dir):
    grid = QUERIES["tune_factor_grid"](spark, empty_dir).collect()
    metrics = [(row.n_test, row.rmse, row.worst_errors, row.is_best) for row in grid]
    assert metrics == [(0, None, [], False)] * 4
