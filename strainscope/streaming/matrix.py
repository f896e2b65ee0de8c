"""Streaming jobs that update the host-by-family matrix and score its new cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from strainscope.operators import matrix
from strainscope.operators.prepare import filter_identified_detections
from strainscope.operators.scoring import Factors, predict_ratings
from strainscope.plans.upkeep import append_index_entries
from strainscope.runtime import materialize, prefilter_by_keys
from strainscope.sources.store import Transaction
from strainscope.sources.tables import FAMILY_INDEX, HOST_INDEX, Table
from strainscope.streaming.runner import running_counts_by_key, start_batch_commits

LIVE_MATRIX = Table(
    "matrix",
    "guid string, family string, host_id bigint, family_id bigint, n_detections bigint",
    key=("guid", "family"),
)
NEW_CELLS = Table("new_cells", "guid string, family string, score double")


def start_matrix_upkeep(
    detections: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the host index, family index and encoded matrix. Assigned IDs never change.

    Running counts are kept in streaming state. Each batch writes only new index entries and changed
    cells, and all three tables are updated in one commit.
    """

    def upsert_matrix(out: Transaction, pair_counts: DataFrame, batch_id: int) -> None:
        append_index_entries(out, pair_counts)
        encoded = matrix.encode_pairs(
            pair_counts, out.read(HOST_INDEX), out.read(FAMILY_INDEX)
        )
        out.upsert(LIVE_MATRIX, encoded)

    return start_batch_commits(
        matrix.count_pairs(filter_identified_detections(detections)),
        root,
        upsert_matrix,
        interval,
    )


def start_cell_scoring(
    detections: DataFrame,
    root: str,
    model: Factors,
    known_cells: DataFrame,
    host_index: DataFrame,
    family_index: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each (guid, family) pair that is not in the saved matrix and append it once.

    A low score indicates an unexpected infection. The score is null if either factor vector is missing.
    """
    has_ids = isnotnull("host_id") & isnotnull("family_id")

    def append_scores(out: Transaction, pairs: DataFrame, batch_id: int) -> None:
        hosts = prefilter_by_keys(host_index, pairs, "guid")
        encoded = materialize(matrix.encode_pairs(pairs, hosts, family_index, "left"))
        # Pairs with a missing ID bypass the ID joins to avoid skew on the null key.
        cells = encoded.filter(has_ids)
        join_keys = ["host_id", "family_id"]
        new_cells = cells.join(
            prefilter_by_keys(known_cells, cells, *join_keys), join_keys, "left_anti"
        )
        factors = model._replace(hosts=prefilter_by_keys(model.hosts, cells, "host_id"))
        scored = predict_ratings(new_cells, factors, "left").withColumnRenamed(
            "prediction", "score"
        )
        out.append(
            NEW_CELLS,
            scored.unionByName(encoded.filter(~has_ids), allowMissingColumns=True),
        )

    def filter_new_pairs(batch: DataFrame) -> DataFrame:
        return batch.filter("is_new").select("guid", "family")

    pair_counts = running_counts_by_key(
        filter_identified_detections(detections), "guid", "family"
    )
    return start_batch_commits(
        pair_counts, root, append_scores, interval, condense=filter_new_pairs
    )
