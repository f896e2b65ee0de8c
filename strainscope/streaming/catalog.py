"""Registry of streaming jobs and their inputs, keyed by job name."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from strainscope.plans.saved import build_report_matcher, load_saved_model
from strainscope.sources.dataset import Dataset
from strainscope.sources.log_text import parse_log_lines, filter_valid_detections
from strainscope.streaming import clusters, episodes, families, ingest, matrix, refit


@dataclass(frozen=True)
class Job:
    """A streaming job's ``start_*`` function, its saved inputs, and whether it parses raw lines itself."""

    start: Callable[..., StreamingQuery]
    saved_inputs: Callable[[Dataset], list[Any]] | None = None
    reads_lines: bool = False

    def start_on(
        self,
        stream: DataFrame,
        root: str,
        data_dir: str | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the job on a stream with its expected schema, loading saved inputs from ``data_dir``."""
        if self.saved_inputs and not data_dir:
            raise ValueError(f"{self.start.__name__} needs a folder of saved tables")
        static_inputs = (
            self.saved_inputs(Dataset(stream.sparkSession, data_dir))
            if self.saved_inputs
            else []
        )
        return self.start(stream, root, *static_inputs, interval=interval)

    def start_on_lines(
        self,
        lines: DataFrame,
        root: str,
        data_dir: str | None = None,
        interval: str | None = None,
    ) -> list[StreamingQuery]:
        """Start the job on raw lines. If it expects detections, a second query quarantines invalid lines."""
        if self.reads_lines:
            return [self.start_on(lines, root, data_dir, interval)]
        query = self.start_on(
            filter_valid_detections(parse_log_lines(lines)), root, data_dir, interval
        )
        return [query, ingest.start_quarantine(lines, root, interval)]


JOBS = {
    "ingest": Job(ingest.start_log_ingest, reads_lines=True),
    "matrix": Job(matrix.start_matrix_upkeep),
    "scores": Job(
        matrix.start_cell_scoring,
        lambda dataset: [
            load_saved_model(dataset),
            dataset.ratings,
            dataset.host_index,
            dataset.family_index,
        ],
    ),
    "alerts": Job(
        clusters.start_cluster_alerts, lambda dataset: [build_report_matcher(dataset)]
    ),
    "targets": Job(
        clusters.start_target_watch,
        lambda dataset: [build_report_matcher(dataset)],
        reads_lines=True,
    ),
    "emergence": Job(
        families.start_emergence_watch, lambda dataset: [dataset.family_index]
    ),
    "activity": Job(families.start_daily_activity),
    "episodes": Job(episodes.start_episode_tracking),
    "refit": Job(refit.start_refits),
}
