"""Check queries against hand-computed results to catch logic errors shared by a query and its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from math import log10

import pytest

from strainscope.operators.matrix import TimeWindow
from strainscope.queries.clustering import cluster_drift
from strainscope.queries.targets import cluster_breakouts
from strainscope.sources import tables
from tests.awkward import write_tables
from tests.helpers import QUERIES, assert_rows

UNKNOWN = "Not specified"

# Synthetic test data. Cluster 1 is concentrated in one industry and cluster 2 in one country. The only
# member of cluster 3 is the empty string, a substring of every signature. Cluster 4 has no members.
TABLES = {
    tables.REPORT_LINES: [
        (1, "(0.1,2,(A_B,3)\t(C_D,2))"),
        (2, "(0.2,2,(E,3)\t(Z,9))"),
        (3, "(0.3,1,(,4))"),
        (4, ""),
    ],
    tables.DETECTIONS: [
        ("a", 10, "TW", "A_B.x", "Bank"),
        ("a", 10, "JP", "A_B.w", "Bank"),
        ("a", 30, "XXX", "C_D", "Bank"),
        ("b", 86400, "", "A_B.x", "Bank"),
        ("b", 86390, None, "C_D", "Bank"),
        ("c", None, "TW", "A_B.w", "Bank"),
        ("c", -1, "", "xC_D.q", "Bank"),
        ("d", 5, "US", "E", "-"),
        ("e", 5, "", "E", None),
        ("f", 5, "US", "E", UNKNOWN),
        ("f", 6, "US", "E", "Gov"),
        ("g", 7, "", "Q", "Gov"),
        (None, 1, "DE", "A_B.x", "Gov"),
        ("a", 1, "DE", None, "Gov"),
    ],
    tables.LOG_LINES: [
        ("s1", "a\t1\tTW\tA_B\tBank"),
        ("s1", "a\t1\tTW\tA_B\tBank"),
        ("s1", "z\t+02\t\tC_D\tBank\textra"),
        ("s1", "junk"),
        ("s2", "\t3\tDE\tE\t-\t\t"),
        ("s3", "a\tx\tTW\tA_B\tBank"),
    ],
    tables.HOST_INDEX: [("a", 1), ("b", 2), ("c", 3), ("d", 4)],
    tables.FAMILY_INDEX: [("A_B", 1), ("C_D", 2), ("E", 3), ("Z", 4)],
    tables.RATINGS: [
        (1, 1, 1, False),
        (1, 2, 9, True),
        (2, 2, 1, False),
        (2, 3, 1, True),
        (5, 1, 1, True),
    ],
    tables.HOST_FACTORS: [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [1.0, 1.0]),
        (4, [1.0, 1.0]),
    ],
    tables.FAMILY_FACTORS: [
        (1, [2.0, 0.0]),
        (2, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (4, [0.0, 3.0]),
    ],
    tables.CENTERS: [
        (7, [2.0, 0.0]),
        (9, [1.0, 1.0]),
        (8, [1.0, 1.0]),
        (6, [0.0, 3.0]),
    ],
}

EXPECTED = {
    "family_catalog": [
        ("A_B", 4, 2, 3, "A_B.w", 10, 86400),
        ("C_D", 2, 1, 2, "C_D", 30, 86390),
        ("E", 4, 1, 3, "E", 5, 6),
        ("Q", 1, 1, 1, "Q", 7, 7),
        ("xC_D", 1, 1, 1, "xC_D.q", -1, -1),
    ],
    "host_profiles": [
        ("a", 3, 2, 1, 2, "JP"),
        ("b", 2, 2, 1, 0, "XXX"),
        ("c", 2, 2, 1, 1, "XXX"),
        ("d", 1, 1, 1, 1, "US"),
        ("e", 1, 1, 1, 0, "XXX"),
        ("f", 2, 1, 2, 1, "US"),
        ("g", 1, 1, 1, 0, "XXX"),
    ],
    "shard_quality_report": [
        ("s1", 4, 1, 1, 1, 1, 0, 2),
        ("s2", 1, 0, 0, 0, 0, 1, 1),
        ("s3", 1, 1, 0, 0, 0, 0, 0),
    ],
    "audit_saved_run": [
        ("host", 3, True, True, 0, 0),
        ("host", 4, True, True, 0, 0),
        ("host", 5, False, False, 0, 1),
        ("family", 3, True, True, 0, 1),
        ("family", 4, True, True, 0, 0),
    ],
    "split_coverage": [(2, 3, 1, 1, 1)],
    "cluster_drift": [
        (1, 2, 7, 1, 0.5),
        (2, 2, 6, 1, 0.5),
        (3, 1, None, 0, 0.0),
        (4, 0, None, 0, 0.0),
    ],
    "cluster_concentration": [
        (1, "industry", "Bank", 3, 1.0, 7 / 3),
        (1, "country", "TW", 2, 1.0, 2.0),
        (2, "industry", UNKNOWN, 3, 1.0, 7 / 3),
        (2, "country", "US", 2, 1.0, 2.0),
        (3, "industry", "Bank", 7, 3 / 7, 1.0),
        (3, "country", "TW", 4, 0.5, 1.0),
    ],
    "targeting_by_chance": [
        (1, "industry", "Bank", 3, 3 / 7, 3 * log10(7 / 3)),
        (2, "country", "US", 2, 0.5, 2 * log10(2)),
    ],
    "campaign_timeline": [
        (1, -1, 1, 1, 1, 1),
        (1, 0, 4, 2, 2, 3),
        (1, 1, 1, 1, 0, 3),
        (2, 0, 4, 3, 3, 3),
    ],
    "targeted_exposure_totals": [
        ("pair", "Bank", "JP", 1, 1, 1),
        ("pair", "Bank", "TW", 2, 2, 1),
        ("pair", "Bank", "XXX", 3, 3, 1),
        ("pair", "Gov", "US", 1, 1, 1),
        ("pair", "Gov", "XXX", 1, 0, 0),
        ("pair", UNKNOWN, "US", 2, 2, 1),
        ("pair", UNKNOWN, "XXX", 1, 1, 1),
        ("industry", "Bank", "*", 3, 3, 1),
        ("industry", "Gov", "*", 2, 1, 1),
        ("industry", UNKNOWN, "*", 3, 3, 1),
        ("country", "*", "JP", 1, 1, 1),
        ("country", "*", "TW", 2, 2, 1),
        ("country", "*", "US", 2, 2, 1),
        ("country", "*", "XXX", 5, 4, 2),
        ("all", "*", "*", 7, 6, 2),
    ],
    "targeted_families": [("A_B", 3, 1, 2, "Bank", None), ("E", 3, 2, 1, None, "US")],
    "substring_overmatches": [
        (1, "xC_D", 1, 1),
        (3, "A_B", 4, 3),
        (3, "C_D", 2, 2),
        (3, "E", 4, 3),
        (3, "Q", 1, 1),
        (3, "xC_D", 1, 1),
    ],
    "cluster_host_support": [(1, 1, 1, 2), (1, 2, 2, 2), (2, 1, 3, 2)],
    "family_infection_order": [(1, "A_B", "C_D", 1, 1, 0, 5.0)],
    "hosts_at_risk": [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (2, 1, 3, 2.5),
        (2, 2, 4, 2.5),
        (2, 3, 1, 0.5),
    ],
    "holdout_ranking_quality": [
        (1, 2, 1, 0.5, 0.5),
        (10, 2, 2, 1.0, 0.75),
        (100, 2, 2, 1.0, 0.75),
    ],
    "backtest_findings": [
        (1, "industry", "Bank", 3, 2, 1, 0, "confirmed"),
        (2, "country", "US", 2, 0, 0, 1, "refuted"),
    ],
    "export_evidence_text": [
        (1, "raw", "(a,MD_info(1,TW,A_B,Bank))"),
        (1, "raw", "(a,MD_info(1,TW,A_B,Bank))"),
        (1, "raw", "(z,MD_info(2,XXX,C_D,Bank))"),
        (1, "guid", "a"),
        (1, "guid", "z"),
        (2, "raw", "(,MD_info(3,DE,E,-))"),
        (2, "guid", ""),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.fixture(scope="module")
def comparisons(spark, example_dir):
    """Run the result comparisons in a thread pool, since one small query leaves most cores idle."""

    def assert_query_result(name):
        assert_rows(QUERIES[name](spark, example_dir), EXPECTED[name])

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(assert_query_result, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_result(comparisons, name):
    comparisons[name].result()


def test_drift_breaks_ties_by_lowest_center_id(spark, tmp_path):
    report_override = {tables.REPORT_LINES: [(1, "(A_B,1)(Z,1)"), (2, "(C_D,1)(E,1)")]}
    drift_df = cluster_drift(spark, write_tables(tmp_path, TABLES | report_override))
    assert_rows(drift_df, [(1, 2, 6, 1, 0.5), (2, 2, 8, 2, 1.0)])


def test_invalid_timestamps_are_counted_but_excluded_from_origin(spark, example_dir):
    assert_rows(
        cluster_breakouts(spark, example_dir, TimeWindow(7, 86400)),
        [
            (1, "industry", "Bank", 10, None, 2),
            (1, "country", "JP", 10, 10, 0),
            (2, "industry", None, None, None, 4),
            (2, "country", None, None, None, 3),
            (3, "industry", "Gov", 7, 10, 6),
            (3, "country", "JP", 10, 10, 3),
        ],
    )
