"""Exact and fuzzy matching of license names and notices using diagonal voting.

Word n-grams are hashed and joined to an index of their template positions. Each match votes for
its diagonal: the document position minus the template position. An exact notice puts all its votes
on one diagonal, while insertions and deletions shift later votes to a nearby one. Fuzzy candidates
with enough votes are verified by rereading the text and comparing it word by word.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from wildgrid.llm.batches import apply_in_batches, encode_utf8
from wildgrid.llm.corpus import ascii_lower, document_key, null_to_empty
from wildgrid.llm.license_texts import TEMPLATES, Template
from wildgrid.operators.balance import adaptive_skew_join
from wildgrid.sources.scratch import materialise
from wildgrid.sources.tables import create_small_table

# Matches ASCII letters, digits and all non-ASCII characters. Assumes A-Z are already lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MIN_SIMILARITY = 0.8
# Limits the size of the broadcast template index.
MAX_TEMPLATE_WORDS = 2_000_000
# Bucket width, in words, for the join that finds overlapping spans.
BUCKET_WORDS = 64
SPANS_SCHEMA = "array<struct<first_word bigint, last_word bigint, similarity double, template int>>"

Span = tuple[int, int, float]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = NGRAM_SIZE,
    max_drift: int | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the ``spans`` that match a template.

    Spans are sorted by position. Each has a zero-based ``first_word`` and ``last_word``, a
    ``template`` index, a ``label`` and a ``similarity``: the number of words shared in order with
    the template, divided by the size of their union. Only exact matches score 1. Among overlapping
    fuzzy matches of a template, the most similar is kept. Diagonals up to ``max_drift`` words apart
    are merged into one span; the default is the largest drift that ``min_similarity`` allows.

    Null and empty texts have no words or spans, and long texts are not truncated.
    Duplicate rows and rows with a null id each produce an output row.
    """
    template_words = [_split_words(template.text.encode()) for template in templates]
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"Templates need a word each and at most {MAX_TEMPLATE_WORDS} in all."
        )
    if not 0 < min_similarity <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1.")

    matches = materialise(
        _find_ngram_matches(docs, template_words, ngram_size, min_similarity)
    )
    diagonals = materialise(
        _count_diagonal_votes(matches.where("template IS NOT NULL"))
    )
    is_exact = F.col("votes") == F.col("grams")
    exact_spans = diagonals.where(is_exact).select(
        "document",
        F.col("diagonal").alias("first_word"),
        (F.col("diagonal") + F.col("length") - 1).alias("last_word"),
        F.lit(1.0).alias("similarity"),
        "template",
    )
    drift = F.col("slack") if max_drift is None else F.lit(max_drift)
    candidates = _merge_diagonals(diagonals.where(~is_exact), drift).where(
        "votes >= needed"
    )
    fuzzy_spans = _verify_candidates(docs, candidates, template_words, min_similarity)
    verified_spans = materialise(exact_spans.unionByName(fuzzy_spans).distinct())

    label = F.lit([template.label for template in templates])[F.col("template")]
    span = F.struct(
        "first_word", "last_word", "template", label.alias("label"), "similarity"
    )
    spans = (
        _suppress_overlapping_spans(verified_spans)
        .groupBy("document")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    word_counts = matches.groupBy("document", "serial").agg(
        F.max("n_words").cast("long").alias("n_words")
    )
    return adaptive_skew_join(word_counts, spans, ["document"], "left").select(
        "document.doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def _split_words(text: bytes) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower().decode(errors="replace"))


def _max_insertions(length: int, deletions: int, min_similarity: float) -> int:
    """Return the insertions allowed given ``deletions``; negative if too many words are deleted."""
    return int((length - deletions) / min_similarity + 1e-6) - length


def _ngram_filter_params(
    length: int, ngram_size: int, min_similarity: float
) -> tuple[int, int]:
    """Return the largest n-gram size that misses no qualifying span, and its minimum match count.

    A deletion breaks at most n of the n-grams, and an insertion at most n - 1.
    """
    edits = [
        (deletions, _max_insertions(length, deletions, min_similarity))
        for deletions in range(length)
    ]
    for size in range(min(length, ngram_size), 0, -1):
        max_lost = max(
            size * deletions + (size - 1) * insertions
            for deletions, insertions in edits
            if insertions >= 0
        )
        if (min_votes := length - size + 1 - max_lost) > 0:
            return size, min_votes
    raise ValueError("A gram needs at least one word.")


def _find_ngram_matches(
    docs: DataFrame,
    template_words: Sequence[list[str]],
    ngram_size: int,
    min_similarity: float,
) -> DataFrame:
    """Return the n-grams that match a template, keeping at least one row per document.

    Templates short enough that edits could break all their n-grams use a smaller n-gram size.
    """
    sizes, index_rows = [], []
    for template_id, words in enumerate(template_words):
        size, min_votes = _ngram_filter_params(len(words), ngram_size, min_similarity)
        ngram_count, max_insertions = len(words) - size + 1, _max_insertions(
            len(words), 0, min_similarity
        )
        sizes.append(size)
        index_rows += [
            (
                template_id,
                len(words),
                ngram_count,
                min_votes,
                max_insertions,
                pos,
                words[pos : pos + size],
            )
            for pos in range(ngram_count)
        ]
    schema = "template int, length int, grams int, needed int, slack int, place int, words array<string>"
    index = create_small_table(docs.sparkSession, index_rows, schema).withColumn(
        "key", F.xxhash64("words")
    )

    words = F.regexp_extract_all(
        ascii_lower(null_to_empty("text")), F.lit(WORD_PATTERN), 0
    )
    # Distinguishes duplicate rows. The id is nondeterministic, so it is materialised before use.
    row_id = F.monotonically_increasing_id().alias("serial")
    texts = docs.select(document_key(), row_id, words.alias("words"))
    texts = texts.withColumn("n_words", F.size("words"))
    shifted = (
        F.slice("words", n + 1, F.col("n_words")).alias(f"w{n}")
        for n in range(max(sizes))
    )
    ngrams = F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "gram")
    ngram_words = [F.col(f"gram.w{n}") for n in range(max(sizes))]
    # N-grams that extend past the end of the text get a null hash.
    hashes = (
        F.when(ngram_words[n - 1].isNotNull(), F.xxhash64(*ngram_words[:n]))
        for n in sorted(set(sizes))
    )
    words_match = F.slice(F.array(*ngram_words), 1, F.size("words")) == F.col("words")
    return (
        texts.select("document", "serial", "n_words", ngrams)
        .withColumn("hash", F.explode(F.array(*hashes)))
        .join(F.broadcast(index), (F.col("hash") == F.col("key")) & words_match, "left")
        .where("template IS NOT NULL OR coalesce(position, 0) = 0")
        .drop("hash", "key", "gram", "words")
    )


def _count_diagonal_votes(matches: DataFrame) -> DataFrame:
    diagonal = (F.col("position") - F.col("place")).cast("long").alias("diagonal")
    by_diagonal = matches.groupBy(
        "document", "template", "length", "grams", "needed", "slack", diagonal
    )
    return by_diagonal.agg(F.size(F.collect_set("position")).alias("votes"))


def _merge_diagonals(diagonals: DataFrame, drift: Column) -> DataFrame:
    """Merge nearby diagonals into candidate bands ``[low, high]``, padded by ``drift``."""
    window = Window.partitionBy("document", "template").orderBy("diagonal")
    diagonal = F.col("diagonal")
    is_within_drift = diagonal - F.lag(diagonal).over(window) <= drift
    low = F.min(diagonal - drift).alias("low")
    high = F.max(diagonal + drift).alias("high")
    return (
        diagonals.withColumn("opens", F.when(is_within_drift, 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(window))
        .groupBy("document", "template", "needed", "band")
        .agg(F.sum("votes").alias("votes"), low, high)
    )


def _verify_candidates(
    docs: DataFrame,
    bands: DataFrame,
    template_words: Sequence[list[str]],
    min_similarity: float,
) -> DataFrame:
    """Check candidate bands against the text and return the spans that meet ``min_similarity``."""
    arrow_type = to_arrow_type(DataType.fromDDL(SPANS_SCHEMA))

    def verify_batch(rows: pa.StructArray) -> pa.Array:
        template_ids = (
            rows.field("bands").flatten().field("template").unique().to_pylist()
        )
        position_masks = {
            template_id: _word_position_masks(template_words[template_id])
            for template_id in template_ids
        }
        results = []
        for row in rows.to_pylist():
            words, spans = _split_words(row["text"]), []
            for template_id, low, high in map(dict.values, row["bands"]):
                length = len(template_words[template_id])
                matches = _match_masks(
                    words, position_masks[template_id], length, low, high
                )
                best_spans = _select_best_spans(
                    _find_similar_spans(matches, length, min_similarity)
                )
                spans += [(*span, template_id) for span in best_spans]
            results.append(spans)
        return pa.array(results, arrow_type)

    band_list = F.collect_list(F.struct("template", "low", "high")).alias("bands")
    bands_by_doc = materialise(bands.groupBy("document").agg(band_list))
    texts = adaptive_skew_join(
        docs.select(document_key(), "text"), bands_by_doc, ["document"]
    )
    spans = apply_in_batches(
        verify_batch, F.struct(encode_utf8("text").alias("text"), "bands"), SPANS_SCHEMA
    )
    return texts.select("document", spans.alias("spans")).select(
        "document", F.inline("spans")
    )


def _word_position_masks(words: Sequence[str]) -> Mapping[str, int]:
    masks = defaultdict(int)
    for pos, word in enumerate(words):
        masks[word] |= 1 << pos
    return masks


def _match_masks(
    words: Sequence[str],
    position_masks: Mapping[str, int],
    length: int,
    low: int,
    high: int,
) -> dict[int, int]:
    """Map text positions to bitmasks of the matching template positions within a band."""
    matches = {}
    for pos in range(max(low, 0), min(high + length, len(words))):
        band_mask = (1 << min(pos - low + 1, length)) - (1 << max(pos - high, 0))
        if match_mask := position_masks.get(words[pos], 0) & band_mask:
            matches[pos] = match_mask
    return matches


def _find_similar_spans(
    matches: Mapping[int, int], length: int, min_similarity: float
) -> Iterator[Span]:
    """Find similar spans by bit-parallel longest common subsequence (Crochemore et al., 2001)."""
    full_mask = (1 << length) - 1
    max_length = length + _max_insertions(length, 0, min_similarity)
    for first in matches:
        unmatched = full_mask
        for last in range(first, first + max_length):
            matched = unmatched & matches.get(last, 0)
            unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
            lcs_length = length - unmatched.bit_count()
            union_size = length + last - first + 1 - lcs_length
            if union_size > max_length:
                break
            if lcs_length / union_size >= min_similarity:
                yield first, last, lcs_length / union_size


def _select_best_spans(spans: Iterable[Span]) -> Iterator[Span]:
    """Greedily select non-overlapping spans by highest similarity, then earliest position."""
    covered = set()
    for first, last, similarity in sorted(spans, key=lambda span: (-span[2], span)):
        if covered.isdisjoint(range(first, last + 1)):
            covered.update(range(first, last + 1))
            yield first, last, similarity


def _suppress_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Drop spans mostly covered by a higher-scoring span, since related notices have similar text.

    The covering span must contain the other's midpoint, so only spans in the midpoint's bucket are
    compared. A file with thousands of notices then costs no more than as many single-notice files.
    """
    buckets = f"sequence(first_word div {BUCKET_WORDS}, last_word div {BUCKET_WORDS})"
    bucketed_spans = spans.selectExpr(
        "struct(*) AS rival", f"explode({buckets}) AS stretch"
    )
    overlap = (
        "least(last_word, rival.last_word) - greatest(first_word, rival.first_word)"
    )
    join_condition = f"""
        rival.document = document AND stretch = (first_word + last_word) div {2 * BUCKET_WORDS}
        AND rival.similarity > similarity AND 2 * ({overlap}) > last_word - first_word"""
    return spans.join(bucketed_spans, F.expr(join_condition), "left_anti")
