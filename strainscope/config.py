"""Analysis configuration. The defaults define the standard run."""

from dataclasses import dataclass
from itertools import product
from typing import Literal, NamedTuple

# Labels for a missing country or industry, and the raw logs' placeholder for a missing industry.
UNKNOWN_COUNTRY = "XXX"
UNKNOWN_INDUSTRY = "Not specified"
MISSING_INDUSTRY_PLACEHOLDER = "-"

# Generic detection names that do not identify a specific family.
GENERIC_FAMILIES = ("TROJ_GEN", "TROJ_GE", "TROJ_GENERIC", "TROJ_SPNR", "Malware", "HI")

# Families seen on fewer hosts than this are rare: there is too little data to infer co-occurrence.
MIN_HOSTS = 3

SEED = 42

MatchRule = Literal["substring", "exact"]


@dataclass(frozen=True)
class SplitConfig:
    """Configuration for the train/test split of matrix cells."""

    test_share: float = 0.2
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 0 <= self.test_share < 1:
            raise ValueError(f"test_share must be in [0, 1), not {self.test_share}")


class Hyperparameters(NamedTuple):
    """One hyperparameter combination in the factorisation grid search."""

    rank: int
    reg_param: float
    max_iter: int = 15


@dataclass(frozen=True)
class FactorConfig:
    """Configuration for matrix factorisation.

    ``binary`` sets every rating to 1 instead of the cell's count. ``implicit`` treats missing cells as
    low-confidence zeros instead of unknowns. Without ``holdout``, the single grid point is fitted on all
    cells and model selection is skipped. Each of the ``parallel_fits`` caches its own copy of the matrix.
    """

    ranks: tuple[int, ...] = (10, 20)
    reg_params: tuple[float, ...] = (0.01, 0.1)
    max_iters: tuple[int, ...] = (15,)
    binary: bool = True
    implicit: bool = False
    holdout: bool = True
    seed: int = SEED
    parallel_fits: int = 4

    def __post_init__(self) -> None:
        if not self.grid:
            raise ValueError(
                "the grid needs a rank, a regularisation and an iteration count"
            )
        if not self.holdout and len(self.grid) > 1:
            raise ValueError("choosing among several settings needs held-out cells")

    @property
    def grid(self) -> list[Hyperparameters]:
        """All hyperparameter combinations in tie-breaking order: rank, regularisation, iterations."""
        return [
            Hyperparameters(*params)
            for params in product(self.ranks, self.reg_params, self.max_iters)
        ]


@dataclass(frozen=True)
class ClusterConfig:
    """Configuration for clustering family vectors and filtering the reported clusters.

    ``families_per_cluster`` lowers ``k`` on small datasets so that clusters have about that size.
    ``by_direction`` L2-normalises the vectors first, so that popularity does not affect distances.
    """

    k: int = 1600
    max_iter: int = 200
    families_per_cluster: int | None = None
    by_direction: bool = False
    generic_families: tuple[str, ...] = GENERIC_FAMILIES
    min_hosts: int = MIN_HOSTS
    min_size: int = 2
    seed: int = SEED


@dataclass(frozen=True)
class AnalysisConfig:
    """Configuration for all four stages. ``strict`` fails on an invalid log line instead of quarantining it."""

    split: SplitConfig = SplitConfig()
    factors: FactorConfig = FactorConfig()
    clusters: ClusterConfig = ClusterConfig()
    match: MatchRule = "substring"
    strict: bool = False


STANDARD_CONFIG = AnalysisConfig()

# For dense logs, where one shared vector fits all-ones ratings and the standard model collapses.
IMPLICIT_CONFIG = AnalysisConfig(
    factors=FactorConfig(ranks=(20,), reg_params=(0.01,), implicit=True, holdout=False),
    clusters=ClusterConfig(families_per_cluster=4, by_direction=True),
)
