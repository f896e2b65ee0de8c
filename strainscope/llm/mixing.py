"""Mix a corpus to target weights by allocating a token budget across domain, language and source.

Each node of the hierarchy splits its budget among its children by weight. If a child lacks the
capacity, the shortfall is redistributed to its siblings. Only when all siblings are exhausted does
it propagate up to the parent's siblings. Each leaf fills its quota from successive epochs, each a
new seeded permutation of its documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from strainscope.llm.rows import (
    nest_columns,
    add_running_total,
    text_or_empty,
    unnest_columns,
)
from strainscope.llm.session import workspace
from strainscope.llm.tokens import broadcast_tokenizer, token_count
from strainscope.runtime import materialize

WILDCARD = "*"
UNKNOWN = "unknown"

_DEPTHS = (1, 2, 3)
# Weights are scaled to integer millionths to keep budget arithmetic exact.
_WEIGHT_UNITS = 1_000_000


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget for a corpus mix.

    ``domains`` maps each domain to its sources; unlisted sources go to ``other_domain``. ``weights``
    maps (domain,), (domain, language) or (domain, language, source) to a node's weight relative to its
    siblings. ``WILDCARD`` matches any name, the first match applies, and the default weight is 1.
    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count.
    No document is used more than ``max_epochs`` times.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    other_domain: str = "other"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if any(
            weight < 0 or len(path) not in _DEPTHS
            for path, weight in self.weights.items()
        ):
            raise ValueError(
                "a weight needs a path of one to three names and can't be negative"
            )
        if self.max_epochs < 1 or self.corpus_share < 0 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "max_epochs must be positive, and the budget can't be negative"
            )


def _leaf_path(config: MixConfig) -> Column:
    language, source = (coalesce(name, lit(UNKNOWN)) for name in ("lang", "source"))
    domain_cases = [
        when(source.isin(list(sources)), domain)
        for domain, sources in config.domains.items()
    ]
    return array(coalesce(*domain_cases, lit(config.other_domain)), language, source)


def _node_weight(config: MixConfig, depth: int) -> Column:
    """Return the scaled weight of the node at ``depth`` in the ``path`` column."""
    weight_cases = []
    for pattern, weight in config.weights.items():
        if len(pattern) == depth:
            conditions = (
                col("path")[level] == name
                for level, name in enumerate(pattern)
                if name != WILDCARD
            )
            weight_cases.append(
                when(reduce(and_, conditions, lit(True)), round(weight * _WEIGHT_UNITS))
            )
    return coalesce(*weight_cases, lit(_WEIGHT_UNITS)).cast("decimal(18)")


def _allocate_sibling_quotas(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` among its children (path, parent, weight, capacity), returning (path, quota).

    Ordering by capacity / weight puts exhausted nodes first: those whose capacity does not exceed
    their share of the remaining budget. The others split the rest, rounded to preserve the total.
    """
    sibling_window = Window.partitionBy("parent")
    capacity = col("capacity")
    weight = col("weight")
    budget = col("budget")
    running_window = sibling_window.orderBy(capacity / weight, "path").rowsBetween(
        Window.unboundedPreceding, 0
    )
    remaining_budget = budget - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(sibling_window) - F.sum(weight).over(running_window) + weight
    )
    flagged_nodes = nodes.withColumn(
        "exhausted", capacity * remaining_weight <= remaining_budget * weight
    )

    is_exhausted = col("exhausted")
    active_weight = when(is_exhausted, 0).otherwise(weight)
    unallocated = budget - F.sum(when(is_exhausted, capacity).otherwise(0)).over(
        sibling_window
    )
    cum_weight = F.sum(active_weight).over(running_window)
    total_weight = F.sum(active_weight).over(sibling_window)
    end, start = (
        call_function("div", unallocated * w, total_weight)
        for w in (cum_weight, cum_weight - active_weight)
    )
    return flagged_nodes.select(
        "path", when(is_exhausted, capacity).otherwise(end - start).alias("quota")
    )


def allocate_budget(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Add a token ``quota`` to each leaf (path, supply), dropping leaves with a zero weight at any level.

    Quotas sum exactly to the budget, or to the total capacity under ``max_epochs`` if that is smaller.
    """
    budget = config.total_tokens
    if budget is None:
        budget = round(
            config.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    eligible_leaves = leaves.filter(
        least(*(_node_weight(config, depth) for depth in _DEPTHS)) > 0
    )
    quotas = None
    for depth in _DEPTHS:
        nodes = (
            eligible_leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg((F.sum("supply") * config.max_epochs).alias("capacity"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth - 1),
                    "weight": _node_weight(config, depth),
                }
            )
        )
        if quotas is None:
            nodes_with_budget = nodes.withColumn("budget", lit(budget).cast("long"))
        else:
            nodes_with_budget = nodes.join(quotas.toDF("parent", "budget"), "parent")
        quotas = _allocate_sibling_quotas(nodes_with_budget)
    return eligible_leaves.join(quotas, "path")


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    columns: Sequence[str] = ("*",),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Sample documents (doc_id, text, lang, source) to the target mix, one row per selected document and epoch.

    Returns the input's ``columns``, then ``domain``, ``epoch`` (zero-based), ``n_tokens`` (including one
    EOS token, as in packing) and ``n_budgeted``. Documents are never truncated, so a leaf's last one may
    exceed the quota; ``n_budgeted`` counts only the tokens within the quota and sums to it exactly.

    A null language or source maps to ``unknown``. Null or empty text counts as one token, and long text
    counts in full. Every row is treated as a document, even with a null or duplicate ID; rows with the
    same ID and text are adjacent in each permutation. Output columns replace input columns of the same
    name. Empty input or a zero budget produces empty output.
    """
    spark = docs.sparkSession
    n_tokens = token_count(col("text"), broadcast_tokenizer(spark, tokenizer_path)) + 1
    doc_hash = xxhash64("doc_id", text_or_empty())
    with workspace(spark) as retain:
        counted = retain(
            nest_columns(
                docs,
                columns,
                path=_leaf_path(config),
                identity=doc_hash,
                n_tokens=n_tokens,
            )
        )
        leaves = materialize(
            counted.groupBy("path").agg(F.sum("n_tokens").alias("supply"))
        )
        quotas = retain(allocate_budget(leaves, config).filter("quota > 0"))

    # Full epochs include every document, so only the final partial epoch needs ordering.
    with_quotas = counted.join(quotas, "path").withColumn(
        "last_epoch", expr("quota div supply")
    )
    with_sort_key = with_quotas.withColumn(
        "draw", xxhash64(lit(config.seed), "last_epoch", "identity")
    )
    with_offsets = add_running_total(
        with_sort_key, "path", "draw", col("n_tokens"), "tokens_before"
    )
    remaining_quota = col("quota") % col("supply") - col("tokens_before")
    n_budgeted = least(
        "n_tokens", when(col("epoch") == col("last_epoch"), remaining_quota)
    )
    sampled_docs = (
        with_offsets.withColumn(
            "epoch", explode(sequence(lit(0), col("last_epoch").cast("int")))
        )
        .withColumns({"domain": col("path")[0], "n_budgeted": n_budgeted})
        .filter("n_budgeted > 0")
    )
    return unnest_columns(sampled_docs, "domain", "epoch", "n_tokens", "n_budgeted")
