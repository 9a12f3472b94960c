"""Deterministic, exact-size random sampling without sorting the rows.

Each record gets a sample key (the ``ticket`` column), a hash of its content and the seed. A sample
of k records is the k smallest keys, so only the k-th key has to be found, which takes a few
histogram passes. The result is independent of row order, partitioning and task retries.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.functions.sql import assign
from wildgrid.operators.balance import repartition_for_parallelism
from wildgrid.sources.scratch import materialise

SEED = 42

SAMPLE_KEY_BITS = 63
HISTOGRAM_BITS = 10
# A histogram bin with at most this many keys is collected instead of being subdivided further.
MAX_COLLECTED_KEYS = 4096
# Maximum copies of one record that a single row represents when sample keys are assigned.
COPIES_PER_CHUNK = 65_536

# Maps each stratum's record count to its sample size.
Quotas = Callable[[Mapping[int, int]], Mapping[int, int]]


def divide_half_up(numerator: int, denominator: int) -> int:
    """Divide and round to the nearest integer, rounding halves up."""
    return (2 * numerator + denominator) // (2 * denominator)


def per_stratum_quotas(quota_fn: Callable[[int], int]) -> Quotas:
    """Return quotas that apply ``quota_fn`` to each stratum's size independently."""
    return lambda sizes: {stratum: quota_fn(size) for stratum, size in sizes.items()}


def proportional_quotas(sample_size_fn: Callable[[int], int]) -> Quotas:
    """Return quotas that allocate a sample to strata 0 and 1 in proportion to their sizes."""

    def allocate(sizes: Mapping[int, int]) -> Mapping[int, int]:
        total = sum(sizes.values())
        sample_size = min(sample_size_fn(total), total)
        stratum_1_quota = (
            divide_half_up(sample_size * sizes.get(1, 0), total) if total else 0
        )
        return {0: sample_size - stratum_1_quota, 1: stratum_1_quota}

    return allocate


ONE_FIFTH_QUOTAS = per_stratum_quotas(lambda size: divide_half_up(size, 5))


def ticket(key_cols: Sequence[str], seed: int = SEED) -> str:
    """Return SQL for a sample key: a uniform 63-bit hash of the seed and ``key_cols``."""
    # xxhash64 skips nulls, so without the null flags (a, NULL) and (NULL, a) would collide.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in key_cols)
    return f"shiftrightunsigned(xxhash64({seed}, {hash_args}), 1)"


COPY_SAMPLE_KEY = ticket(["lot", "copy"])


def sample_key_cutoff(keyed_rows: DataFrame, quotas: Quotas) -> str:
    """Return SQL for the largest sample key within the quota of each row's stratum, or -1 if none.

    ``keyed_rows`` must have the columns ``ticket`` and ``stratum``, a low-cardinality integer.
    """
    shift = SAMPLE_KEY_BITS - HISTOGRAM_BITS
    histograms = _histograms(keyed_rows, shift)
    sample_sizes = quotas(
        {stratum: sum(bins.values()) for stratum, bins in histograms.items()}
    )
    ranks = {stratum: quota for stratum, quota in sample_sizes.items() if quota > 0}
    if not ranks:
        return "-1"
    while True:
        prefixes = {}
        for stratum, rank in ranks.items():
            prefixes[stratum], ranks[stratum] = _bin_of_rank(histograms[stratum], rank)
        cases = " ".join(
            f"WHEN {stratum} THEN {prefix}L" for stratum, prefix in prefixes.items()
        )
        prefix_expr = f"CASE stratum {cases} ELSE -1 END"
        if shift == 0:
            return prefix_expr
        candidates = keyed_rows.filter(f"shiftright(ticket, {shift}) = {prefix_expr}")
        max_bin_size = max(
            histograms[stratum][prefix] for stratum, prefix in prefixes.items()
        )
        shift = (
            0 if max_bin_size <= MAX_COLLECTED_KEYS else max(shift - HISTOGRAM_BITS, 0)
        )
        histograms = _histograms(candidates, shift)


def _histograms(keyed_rows: DataFrame, shift: int) -> dict[int, dict[int, int]]:
    histograms = defaultdict(dict)
    bins = keyed_rows.groupBy("stratum", F.shiftright("ticket", shift)).count()
    for stratum, prefix, count in bins.collect():
        histograms[stratum][prefix] = count
    return histograms


def _bin_of_rank(histogram: Mapping[int, int], rank: int) -> tuple[int, int]:
    """Return the bin containing a 1-based rank, and the rank within that bin."""
    for prefix in sorted(histogram):
        if rank <= histogram[prefix]:
            return prefix, rank
        rank -= histogram[prefix]
    raise ValueError("A quota exceeds the size of its stratum.")


def split_into_chunks(
    record_counts: DataFrame, key_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Sum the ``copies`` of duplicate rows and split them into materialised chunks of bounded size.

    This distributes a heavily duplicated record across tasks. ``key_cols`` must uniquely
    determine the record's other columns.
    """
    columns = [name for name in record_counts.columns if name != "copies"]
    chunks = materialise(
        record_counts.groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
        .selectExpr(
            "*", f"explode(sequence(0, copies - 1, {COPIES_PER_CHUNK})) AS start"
        )
        .selectExpr(
            *columns,
            f"least(copies - start, {COPIES_PER_CHUNK}) AS copies",
            f"{ticket([*key_cols, 'start'], seed)} AS lot",
        )
    )
    is_full = F.col("copies") == COPIES_PER_CHUNK
    if chunks.filter(is_full).isEmpty():
        return chunks
    return chunks.filter(~is_full).union(
        repartition_for_parallelism(chunks.filter(is_full), "lot")
    )


def explode_with_sample_keys(chunks: DataFrame) -> DataFrame:
    """Explode chunks to one row per copy, each with its own sample key in ``ticket``."""
    return assign(
        assign(chunks, copy="explode_outer(sequence(1, copies))"),
        ticket=COPY_SAMPLE_KEY,
    )


def sample_copies(
    record_counts: DataFrame,
    key_cols: Sequence[str],
    stratum: Column,
    quotas: Quotas,
    seed: int = SEED,
) -> DataFrame:
    """Sample from rows that each represent ``copies`` records; ``drawn`` is the number sampled.

    The result has one row per chunk, as produced by ``split_into_chunks``.
    """
    chunks = split_into_chunks(record_counts, key_cols, seed).withColumn(
        "stratum", stratum
    )
    is_sampled = f"{COPY_SAMPLE_KEY} <= {sample_key_cutoff(explode_with_sample_keys(chunks), quotas)}"
    sampled_count = (
        f"bigint(size(filter(sequence(1, copies), copy -> {is_sampled}))) AS drawn"
    )
    return chunks.selectExpr(*record_counts.columns, sampled_count)


def sample_rows(
    df: DataFrame, stratum: Column, quotas: Quotas, seed: int = SEED
) -> DataFrame:
    """Add a ``drawn`` flag marking sampled rows; duplicates are sampled as separate records."""
    chunks = split_into_chunks(assign(df, copies="1"), df.columns, seed)
    keyed_rows = explode_with_sample_keys(chunks.withColumn("stratum", stratum))
    return keyed_rows.selectExpr(
        *df.columns, f"ticket <= {sample_key_cutoff(keyed_rows, quotas)} AS drawn"
    )


def sample_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    quota_fn: Callable[[int], int],
    seed: int = SEED,
) -> DataFrame:
    """Add a ``drawn`` sample flag without shuffling rows; ``key_cols`` must be a unique key."""
    keyed_rows = assign(df, ticket=ticket(key_cols, seed), stratum="0")
    cutoff = sample_key_cutoff(keyed_rows, per_stratum_quotas(quota_fn))
    return keyed_rows.selectExpr(*df.columns, f"ticket <= {cutoff} AS drawn")


def to_train_test_split(df: DataFrame) -> DataFrame:
    """Replace the ``drawn`` flag with a ``split`` column: 'test' if sampled, else 'train'."""
    return df.withColumn(
        "split", F.when(F.col("drawn"), "test").otherwise("train")
    ).drop("drawn")
