"""Mix sources to target weights using weighted fair queueing (Demers et al., 1989).

Each source queues its documents in a shuffled order, once per epoch. A document's virtual finish
time is its source's cumulative word count, including that document, divided by the source's target.
Sorting by finish time interleaves the queues so that every section of the mix has the target
proportions. The mix is cut off at the word budget.

Planning uses only DataFrame operations, with the text column dropped. Running sums are computed per
range partition, so neither a large source nor the global sort passes through a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wildgrid.llm.corpus import (
    WHITE_SPACE,
    document_key,
    literal_table,
    null_to_empty,
    pack_columns,
    unpack_columns,
)
from wildgrid.operators.balance import adaptive_skew_join, target_partition_count
from wildgrid.sources.scratch import materialise

SEED = 42

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for ``docs``.

    ``targets`` has one row per source. ``schedule`` has one row each time a document is sampled,
    with its ``epoch``, virtual ``finish`` time and inclusive cumulative word count (``mixed``).
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return ``size``, ``source_size``, ``target``, words ``taken`` and ``copies`` per row."""
        copy_counts = self.schedule.groupBy("document").agg(
            F.count("*").alias("copies")
        )
        return (
            adaptive_skew_join(self.sizes, self.targets, ["source"])
            .join(copy_counts, "document", "left")
            .fillna({"copies": 0})
            .withColumn("taken", F.col("size") * F.col("copies"))
            .withColumn(
                "doc_id", F.explode(F.array_repeat("document.doc_id", F.col("repeats")))
            )
            .select(
                "doc_id", "size", "source_size", "target", "taken", "source", "copies"
            )
        )

    def documents(self) -> DataFrame:
        """Return the input rows in mix order, once for each time they are sampled."""
        samples = self.schedule.select("document", "mixed")
        sampled_docs = pack_columns(self.docs, document_key("source")).join(
            samples, "document"
        )
        return unpack_columns(sampled_docs.orderBy("mixed"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float,
    max_epochs: int = 1,
    seed: int = SEED,
) -> MixPlan:
    """Allocate a budget of ``budget_share`` times the total word count across sources.

    ``weights`` is either a mapping from ``source`` to weight (0 if missing) or a list assigned
    round-robin to the sources in code point order, nulls last. Each document is sampled at most
    ``max_epochs`` times, and a source's shortfall is redistributed to the others by weight.
    Documents are never split: the mix stays within budget, and each source ends less than one of
    its documents away from its target. The result does not depend on row order or cluster size.

    Words are delimited by ASCII whitespace. Null and blank texts have none and are never sampled.
    A null source is treated as its own source. Duplicate rows (same id, text and source, including
    null ids) are all counted and sampled together. Ties in finish time are broken by source.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if min(weight_values, default=-1) < 0 or budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "A mix needs weights and a budget that are not negative, and an epoch."
        )

    word_count = F.regexp_count(
        null_to_empty("text"), F.lit(f"[^{WHITE_SPACE}]+")
    ).cast("long")
    sizes = materialise(
        docs.select(document_key("source"), "source", word_count.alias("size"))
        .groupBy("document", "source", "size")
        .agg(F.count("*").cast("int").alias("repeats"), F.sum("size").alias("words"))
    )
    sources = materialise(
        sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = _allocate_budget(
        materialise(_with_weights(sources, weights)), budget, max_epochs
    )
    return MixPlan(
        docs, sizes, targets, _build_schedule(sizes, targets, budget, max_epochs, seed)
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        schema = "source string, weight double"
        weight_lookup = literal_table(sources.sparkSession, weights.items(), schema)
        return adaptive_skew_join(sources, weight_lookup, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    ranked_sources = _with_running_sums(
        sources, [], [F.asc_nulls_last("source")], place=F.lit(1)
    )
    weight_array = F.lit([float(weight) for weight in weights])
    weight = weight_array[((F.col("place") - 1) % len(weights)).cast("int")]
    return ranked_sources.select(*sources.columns, weight.alias("weight"))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling: equal words per unit of weight, capped at capacity.

    Sources are sorted by descending capacity per unit of weight. For each row, assume all later
    sources are exhausted and compute the level that the remaining budget gives the others. The
    highest of these candidates is the actual level.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    active_sources = sources.filter(weight > 0)
    total_capacity = active_sources.agg(F.sum(capacity)).first()[0] or 0
    running_totals = _with_running_sums(
        active_sources,
        [],
        [(capacity / weight).desc(), "source"],
        open_supply=capacity,
        open_weight=weight,
    )
    remaining_budget = float(budget) - (total_capacity - F.col("open_supply"))
    level = (
        running_totals.agg(F.max(remaining_budget / F.col("open_weight"))).first()[0]
        or 0.0
    )
    return materialise(
        sources.withColumn("target", F.least(capacity.cast("double"), level * weight))
    )


def _build_schedule(
    sizes: DataFrame, targets: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    words = F.col("words")
    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch")
    doc_epochs = sizes.filter(words > 0).select("document", "source", "words", epochs)
    shuffled = doc_epochs.withColumn(
        "ticket", F.xxhash64(F.lit(seed), "epoch", "document")
    )
    queues = _with_running_sums(
        shuffled, ["source"], ["epoch", "ticket", "document"], served=words
    )

    # Stop sampling from a source once it has reached its target.
    eligible = adaptive_skew_join(queues, targets, ["source"]).filter(
        "served - words < target"
    )
    finish_time = (F.col("served") / F.col("target")).alias("finish")
    with_finish_times = materialise(
        eligible.select("document", "source", "epoch", "words", finish_time)
    )
    schedule = _with_running_sums(
        with_finish_times, [], ["finish", "source"], mixed=words
    )
    return schedule.filter(F.col("mixed") <= budget)


def _with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **value_cols: Column,
) -> DataFrame:
    """Add an inclusive running sum of each value column per ``keys``, ordered by ``order_by``."""
    # Range boundaries are sampled, so materialise the partition ids to keep them stable.
    partitioned = df.repartitionByRange(
        target_partition_count(df.sparkSession), *keys, *order_by
    )
    partition_key = F.struct(*keys, F.spark_partition_id().alias("range"))
    keyed = materialise(partitioned.withColumn("stretch", partition_key))

    # A key has at most one subtotal per partition, so this window is small even without keys.
    subtotals = keyed.groupBy("stretch").agg(
        *(F.sum(col).alias(name) for name, col in value_cols.items())
    )
    offset_window = Window.partitionBy(*(f"stretch.{key}" for key in keys)).orderBy(
        "stretch.range"
    )
    offsets = subtotals.withColumns(
        {name: F.sum(name).over(offset_window) - F.col(name) for name in value_cols}
    )
    local_window = (
        Window.partitionBy("stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.col(name) + F.sum(col).over(local_window)
        for name, col in value_cols.items()
    }
    return keyed.join(offsets, "stretch").withColumns(sums).drop("stretch")
