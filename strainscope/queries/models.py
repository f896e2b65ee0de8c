"""Queries for training factor models and for evaluating and applying a saved model."""

from pyspark.sql import DataFrame, SparkSession

from strainscope.config import Hyperparameters
from strainscope.operators import factorization, neighbors, recommend, scoring
from strainscope.operators.clusters import explode_members
from strainscope.operators.matrix import split_ratings
from strainscope.operators.prepare import filter_identified_detections
from strainscope.plans import stages
from strainscope.plans.saved import load_reported_clusters, load_saved_model
from strainscope.queries import shared_sql as sql
from strainscope.queries.common import rename_cluster_id_to_line_no, get_output_store
from strainscope.sources.dataset import Dataset

COUNT_SETTING = Hyperparameters(rank=20, reg_param=0.1)
IMPLICIT_SETTING = Hyperparameters(rank=20, reg_param=0.01)


def _get_test_ratings(data: Dataset) -> DataFrame:
    _, test = split_ratings(data.ratings)
    return scoring.binarize_ratings(test.select("host_id", "family_id"))


def score_test_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and squared error for each test cell that the saved model can score."""
    dataset = Dataset(spark, data_dir)
    return scoring.add_prediction_errors(
        _get_test_ratings(dataset), load_saved_model(dataset)
    )


SCORE_TEST_CELLS_SQL = f"""
WITH {sql.SCORED} SELECT host_id, family_id, 1::DOUBLE AS rating, prediction, sq_error FROM scored
"""


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's RMSE over all test cells and over only the scored cells."""
    dataset = Dataset(spark, data_dir)
    return scoring.rmse(_get_test_ratings(dataset), load_saved_model(dataset))


HOLDOUT_RMSE_SQL = f"""
WITH {sql.SCORED}
SELECT count(*) AS n_test, count(sq_error) AS n_scored, sqrt(sum(sq_error) / count(*)) AS rmse,
       sqrt(avg(sq_error)) AS rmse_scored
FROM ratings LEFT JOIN scored USING (host_id, family_id) WHERE is_test
"""


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten test cells with the largest squared error under the saved model."""
    return scoring.worst_predictions(score_test_cells(spark, data_dir).drop("rating"))


WORST_PREDICTIONS_SQL = f"""
WITH {sql.SCORED}
SELECT row_number() OVER (ORDER BY sq_error DESC, host_id, family_id)::INTEGER AS position, *
FROM scored QUALIFY position <= 10
"""


def factor_collapse_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the host or family factors collapsed to one point, which all-ones ratings can cause."""
    return scoring.check_factor_collapse(
        load_saved_model(Dataset(spark, data_dir)).by_side()
    )


FACTOR_COLLAPSE_CHECK_SQL = """
WITH vectors AS (
    SELECT 'host' AS side, features FROM host_factors
    UNION ALL SELECT 'family', features FROM family_factors
),
elements AS (
    SELECT side, generate_subscripts(features, 1) AS axis, unnest(features) AS x FROM vectors
),
means AS (
    SELECT side, list(x ORDER BY axis) AS mean
    FROM (SELECT side, axis, avg(x) AS x FROM elements GROUP BY ALL) GROUP BY side
)
SELECT side, count(*) AS n_vectors, count(DISTINCT features) AS n_distinct,
       sqrt(list_dot_product(mean, mean)) AS mean_length,
       sqrt(avg(list_distance(features, mean) ** 2)) AS spread, spread <= 0.000001 AS is_collapsed
FROM vectors JOIN means USING (side) GROUP BY side, mean
"""


def likely_next_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's top ten families per host, excluding those already detected on it."""
    dataset = Dataset(spark, data_dir)
    return recommend.likely_next_families(load_saved_model(dataset), dataset.ratings)


LIKELY_NEXT_FAMILIES_SQL = """
WITH scores AS (
    SELECT host_id, family_id, list_dot_product(h.features, f.features) AS score
    FROM host_factors h, family_factors f
)
SELECT host_id,
       row_number() OVER (PARTITION BY host_id ORDER BY score DESC, family_id)::INTEGER AS position,
       family_id, score
FROM scores ANTI JOIN ratings USING (host_id, family_id) QUALIFY position <= 10
"""


def hosts_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten unaffected hosts that the saved model scores highest for each reported cluster."""
    dataset = Dataset(spark, data_dir)
    members = explode_members(load_reported_clusters(dataset)).join(
        dataset.family_index, "family"
    )
    return rename_cluster_id_to_line_no(
        recommend.hosts_at_risk(members, load_saved_model(dataset), dataset.ratings)
    )


HOSTS_AT_RISK_SQL = f"""
WITH {sql.MEMBERS},
listed AS (SELECT line_no, family_id FROM members JOIN family_index ON family = member),
reached AS (SELECT line_no, host_id FROM listed JOIN ratings USING (family_id)),
vectors AS (
    SELECT line_no, list(features) AS vectors
    FROM listed JOIN family_factors USING (family_id) GROUP BY line_no
),
scores AS (
    SELECT line_no, host_id, list_avg([list_dot_product(features, v) FOR v IN vectors]) AS score
    FROM vectors, host_factors
)
SELECT line_no,
       row_number() OVER (PARTITION BY line_no ORDER BY score DESC, host_id)::INTEGER AS position,
       host_id, score
FROM scores ANTI JOIN reached USING (line_no, host_id) QUALIFY position <= 10
"""


def holdout_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's holdout hit rate and MRR, since low error doesn't imply good ranking."""
    dataset = Dataset(spark, data_dir)
    return recommend.compute_ranking_metrics(dataset.ratings, load_saved_model(dataset))


HOLDOUT_RANKING_QUALITY_SQL = f"""
WITH {sql.SCORED},
rivals AS (
    SELECT * FROM (
        SELECT host_id, family_id, list_dot_product(h.features, f.features) AS score
        FROM host_factors h, family_factors f
    ) ANTI JOIN (SELECT * FROM ratings WHERE NOT is_test) USING (host_id, family_id)
),
places AS (
    SELECT 1 + count(*) FILTER (score > prediction) AS place
    FROM scored JOIN rivals USING (host_id) GROUP BY host_id, scored.family_id
)
SELECT cutoff, count(place) AS n_cells, count(*) FILTER (place <= cutoff) AS n_hits,
       n_hits / nullif(n_cells, 0) AS hit_rate,
       coalesce(sum(1 / place) FILTER (place <= cutoff), 0) / nullif(n_cells, 0) AS mrr
FROM (VALUES (1), (10), (100)) cutoffs(cutoff) LEFT JOIN places ON true GROUP BY cutoff
"""


def fold_in_new_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factor vectors for cold-start hosts without refitting the saved model."""
    dataset = Dataset(spark, data_dir)
    cells = recommend.get_cold_start_cells(
        filter_identified_detections(dataset.detections),
        load_saved_model(dataset),
        dataset.host_index,
        dataset.family_index,
    )
    return recommend.fold_in_hosts(cells, dataset.family_factors)


def nearest_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each family's five nearest neighbors in the saved model, regardless of cluster assignment."""
    dataset = Dataset(spark, data_dir)
    return neighbors.nearest_families(dataset.family_factors, dataset.family_index)


NEAREST_FAMILIES_SQL = """
WITH named AS (SELECT * FROM family_factors JOIN family_index USING (family_id)),
closest AS (
    SELECT a.family,
           min({'distance': list_distance(a.features, b.features), 'name': b.family}, 5) AS best
    FROM named a JOIN named b ON a.family <> b.family GROUP BY a.family
)
SELECT family, generate_subscripts(best, 1)::INTEGER AS position, unnest(best).name AS neighbor,
       unnest(best).distance ** 2 AS sq_dist
FROM closest
"""


def tune_factor_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stage 2 grid search and return each candidate's RMSE and worst errors, flagging the best."""
    scores = factorization.tune_als(
        Dataset(spark, data_dir).ratings, score_training=True
    ).scores()
    return scores.select(
        "rank",
        "reg_param",
        "n_test",
        "n_scored",
        "rmse",
        "worst_errors",
        "train_rmse",
        "is_best",
    )


def _publish_model(
    spark: SparkSession, root: str | None, model: scoring.Factors
) -> DataFrame:
    with get_output_store(spark, root).commit() as txn:
        txn.write_all(stages.model_tables(model))
    return stages.read_model(txn).by_side()


def fit_count_factors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit ALS factors on the training set's detection counts instead of all-ones ratings."""
    train, _ = split_ratings(Dataset(spark, data_dir).ratings)
    return _publish_model(
        spark,
        root,
        factorization.fit_als(scoring.add_count_ratings(train), COUNT_SETTING),
    )


def fit_implicit_factors(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit implicit ALS, treating missing cells as low-confidence zeros to avoid collapse on all-ones ratings."""
    train, _ = split_ratings(Dataset(spark, data_dir).ratings)
    binary_ratings = scoring.binarize_ratings(train)
    return _publish_model(
        spark,
        root,
        factorization.fit_als(binary_ratings, IMPLICIT_SETTING, implicit=True),
    )
