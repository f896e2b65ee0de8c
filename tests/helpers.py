"""Test helpers for reading the sample tables without Spark and comparing results."""

import math
import sys
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np

from strainscope.queries import shared_sql
from strainscope.queries.catalog import all_queries

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def connect(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def fetch(data_dir, statement):
    """Run a SQL statement against the directory's tables and return all rows."""
    with connect(data_dir) as connection:
        return connection.execute(statement).fetchall()


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=repr)


def _values_match(ours, theirs):
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(ours, list | tuple) and isinstance(theirs, list | tuple):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    return ours == theirs


def _mask_float(value):
    if isinstance(value, list | tuple):
        return [_mask_float(item) for item in value]
    return None if isinstance(value, float) else value


def assert_rows(df, expected):
    """Assert that the DataFrame has the expected rows, in any order, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=lambda row: repr(_mask_float(row)))
        for rows in (df.collect(), expected)
    )
    assert [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ][:3] == []
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(spark, data_dir, name):
    """Assert that a query's columns and rows match its reference SQL, and return the row count."""
    result_df = QUERIES[name](spark, data_dir)
    with connect(data_dir) as connection:
        cursor = connection.execute(STATEMENTS[name])
        assert result_df.columns == [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    assert_rows(result_df, expected)
    return len(expected)


def load_vectors(data_dir, table):
    """Load a vector table and return its ids in ascending order with the corresponding matrix."""
    rows = fetch(data_dir, f"FROM {table} ORDER BY 1")
    return [id_ for id_, _ in rows], np.array([vector for _, vector in rows])


def hosts_by_family(data_dir):
    """Map each family in the detections to its set of host guids."""
    hosts = defaultdict(set)
    for guid, family in fetch(data_dir, f"WITH {shared_sql.CELLS} FROM cells"):
        hosts[family].add(guid)
    return hosts


def squared_distances(points, centers):
    """Return the pairwise squared Euclidean distances between points and centers."""
    return np.array([np.square(centers - point).sum(axis=1) for point in points])


def assert_kmeans_converged(points, labels, tolerance=1e-3):
    """Assert that each point is assigned to its nearest centroid, and return those squared distances."""
    _, labels = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = squared_distances(points, centroids)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (
        np.sqrt(assigned_distances) - np.sqrt(distances.min(axis=1))
    ).max() <= tolerance
    return assigned_distances


def total_sum_of_squares(points):
    """Return the sum of squared distances to the global mean."""
    return np.square(points - points.mean(axis=0)).sum()


def connected_components(edges):
    """Return the connected components of an edge list as a set of frozensets."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def get_file_mtimes(directory):
    """Return the modification time, in nanoseconds, of each file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_write_bytes(spark):
    """Return the session's cumulative shuffle bytes written, from the executor metrics."""
    sc = spark.sparkContext
    metrics = sc._jsc.sc().env().metricsSystem().getSourcesByName("executor").head()
    return metrics.METRIC_SHUFFLE_BYTES_WRITTEN().getCount()
