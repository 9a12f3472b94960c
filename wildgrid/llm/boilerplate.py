"""Remove boilerplate lines that appear across many sites.

Line frequency alone is a poor signal, since a single site may legitimately repeat its own text. A
line is boilerplate if it appears on many distinct sites. Sites are counted per line hash with
HyperLogLog sketches, which merge before the shuffle and stay small however common a line is. Exact
counts are computed only for lines whose estimate is too close to the threshold to be reliable.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.llm.corpus import WHITE_SPACE, document_key, pack_columns, unpack_columns
from wildgrid.operators.balance import adaptive_skew_join
from wildgrid.sources.scratch import materialise

MIN_SITES = 10
SKETCH_BITS = 9
# Trust an estimate if it is more than this many standard errors, plus one site, from the threshold.
STANDARD_ERRORS = 6
TRIM_CHARS = " \t\r\x0b\x0c"
# Minimum reprint length: longer than a menu entry or short notice, shorter than nearly any article.
REPRINT_CHARS = 200


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    spare_reprints: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from the ``text`` column.

    Returns every row, including duplicates and null ids, with a ``removed_lines`` count. Remaining
    lines keep their order and content. Lines are trimmed for comparison, and blank lines are never
    removed. Null text stays null, text that is entirely boilerplate becomes empty, and all rows
    with a null site count as one site.

    Every line of a widely reprinted article looks like boilerplate, so all its copies are emptied.
    ``spare_reprints`` prevents this: a text that would lose all its lines is left intact if it has
    at least ``REPRINT_CHARS`` characters and itself appears on ``min_sites`` sites, so document
    deduplication can keep one copy. A text also qualifies if its body meets these conditions. The
    body excludes template lines, which ``min_sites`` sites put around their own content.
    """
    lines = line_occurrences(docs, site_col)
    boilerplate = find_boilerplate_lines(lines, min_sites, sketch_bits).select(
        "line_hash"
    )
    removals = (
        adaptive_skew_join(lines, boilerplate, ["line_hash"], "left_semi")
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("position")).alias("cuts"))
    )
    if spare_reprints:
        reprints = _find_reprints(lines, boilerplate, min_sites)
        removals = adaptive_skew_join(removals, reprints, ["document"], "left")
    joined = adaptive_skew_join(
        pack_columns(docs, document_key()), removals, ["document"], "left"
    )
    text = F.col("row.text")
    if spare_reprints:
        is_long = F.length(_remove_lines(text, F.col("frame"))) >= REPRINT_CHARS
        joined = joined.withColumn(
            "cuts", F.when(F.isnull("frame") | ~is_long, F.col("cuts"))
        )
    cleaned_text = F.when(F.isnull("cuts"), text).otherwise(
        _remove_lines(text, F.col("cuts"))
    )
    removed_count = F.zeroifnull(F.array_size("cuts")).cast("long")
    return unpack_columns(joined, text=cleaned_text, removed_lines=removed_count)


def line_occurrences(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return ``document``, ``position``, ``site_hash`` and ``line_hash`` per non-blank line."""
    trimmed_line = F.btrim("line", F.lit(TRIM_CHARS))
    return materialise(
        docs.select(document_key(), F.xxhash64(site_col).alias("site_hash"), "text")
        .select("*", F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .filter(trimmed_line != "")
        .select(
            "document",
            "position",
            "site_hash",
            F.xxhash64(trimmed_line).alias("line_hash"),
        )
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Find the lines from ``line_occurrences`` that appear on at least ``min_sites`` sites.

    Returns ``line_hash``, the ``sites`` count and an ``is_exact`` flag for that count.
    """
    margin = 1 + min_sites * STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site_hash", sketch_bits))
    estimates = lines.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = materialise(estimates.filter(F.col("sites") >= min_sites - margin))

    is_confident = F.col("sites") > min_sites + margin
    exact_counts = (
        adaptive_skew_join(
            lines, candidates.filter(~is_confident), ["line_hash"], "left_semi"
        )
        .groupBy("line_hash")
        .agg(
            F.count_distinct("site_hash").alias("sites"), F.lit(True).alias("is_exact")
        )
        .filter(F.col("sites") >= min_sites)
    )
    approx_counts = candidates.filter(is_confident).withColumn("is_exact", F.lit(False))
    return materialise(approx_counts.unionByName(exact_counts))


def _find_reprints(
    lines: DataFrame, boilerplate: DataFrame, min_sites: int
) -> DataFrame:
    """Find all-boilerplate documents whose full text or body is on at least ``min_sites`` sites.

    Returns ``document`` and ``frame``, the positions of the lines outside the reprinted content.
    """
    flagged = boilerplate.withColumn("is_shared", F.lit(True))
    line = F.struct("position", "line_hash")
    docs = materialise(
        adaptive_skew_join(lines, flagged, ["line_hash"], "left")
        .groupBy("document", "site_hash")
        .agg(
            F.sort_array(F.collect_set(F.when(F.col("is_shared"), line))).alias(
                "shared"
            ),
            F.bool_or(F.isnull("is_shared")).alias("has_own"),
        )
        .filter(F.size("shared") > 0)
        .withColumn("whole", F.xxhash64("shared.line_hash"))
    )
    shared_lines = docs.select(
        "document", "site_hash", "has_own", "whole", F.inline("shared")
    )
    template_lines = _filter_by_min_sites(
        shared_lines.filter("has_own"), "line_hash", min_sites
    )
    body = F.sort_array(F.collect_list(F.when(F.isnull("sites"), line)))["line_hash"]
    frame = F.sort_array(
        F.collect_list(F.when(F.isnotnull("sites"), F.col("position")))
    )
    split_docs = materialise(
        adaptive_skew_join(shared_lines, template_lines, ["line_hash"], "left")
        .groupBy("document", "site_hash", "has_own", "whole")
        .agg(
            F.when(F.size(body) > 0, F.xxhash64(body)).alias("body"),
            frame.alias("frame"),
        )
    )

    candidates = split_docs.filter("NOT has_own")
    shared_texts = _filter_by_min_sites(candidates, "whole", min_sites)
    shared_bodies = _filter_by_min_sites(
        split_docs.filter("body IS NOT NULL"), "body", min_sites
    )
    full_matches = adaptive_skew_join(candidates, shared_texts, ["whole"], "left_semi")
    body_matches = adaptive_skew_join(candidates, shared_bodies, ["body"], "left_semi")
    matches = body_matches.unionByName(full_matches.withColumn("frame", F.array()))
    return matches.groupBy("document").agg(F.min("frame").alias("frame"))


def _filter_by_min_sites(df: DataFrame, key: str, min_sites: int) -> DataFrame:
    site_counts = df.groupBy(key).agg(F.count_distinct("site_hash").alias("sites"))
    return site_counts.filter(F.col("sites") >= min_sites)


def _remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at ``positions`` (sorted ascending) in time linear in the text length."""

    def build_mask_segment(position: Column, index: Column) -> Column:
        keep_count = position - F.coalesce(F.get(positions, index - 1) + 1, F.lit(0))
        return F.array_append(F.array_repeat(F.lit(False), keep_count), True)

    def null_if_removed(line: Column, is_removed: Column) -> Column:
        return F.when(is_removed, None).otherwise(line)

    removal_mask = F.flatten(F.transform(positions, build_mask_segment))
    return F.array_join(
        F.zip_with(F.split(text, "\n"), removal_mask, null_if_removed), "\n"
    )
