"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks a text's character n-grams by descending frequency, with ties broken by code point.
N-grams are one to three characters long and come from lowercased words padded with a space on each
side. Each document is assigned the language with the smallest out-of-place distance.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wildgrid.llm.batches import apply_in_batches, iter_batches, encode_utf8
from wildgrid.llm.corpus import pack_columns, unpack_columns
from wildgrid.sources.scratch import materialise

UNDETERMINED = "und"
LANGUAGE_GRAMS = 1000
DOCUMENT_GRAMS = 300
# Below this score, most of a text's n-grams are missing from even the closest language profile.
MIN_SCORE = 0.3
# Hold out one in this many texts to estimate each language's score on unseen text.
FOLDS = 5
# Text in another language can reach about half the held-out score from shared letters alone.
SHARE_OF_USUAL_SCORE = 0.55
# Maximum size of the rank table (distinct n-grams times languages) sent to every task.
MAX_RANKS = 50_000_000
# Rank a language's n-grams in this many hash buckets first, so one task sees only the top of each.
HEATS = 256

LETTER = r"\p{L}"
WORD = r"[\p{L}\p{M}]+"
BLANK = ord(" ")
# Each n-gram is packed into one integer, 21 bits per code point, which preserves sort order.
SHIFTS = np.array([42, 21, 0])
WINDOW_CHARS = 1 << 16

NgramCounts = tuple[np.ndarray, np.ndarray]


def learn_profiles(docs: DataFrame, size: int = LANGUAGE_GRAMS) -> DataFrame:
    """Return each language's ``size`` most frequent n-grams as ``lang``, ``rank`` and ``gram``.

    N-grams are counted over the full ``text`` of every row with a ``lang``, including duplicates.
    A language gets no profile if all its texts are null or contain no words.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_mask = _word_character_mask()
        for chunk in (chunk for batch in batches for chunk in iter_batches(batch)):
            texts_by_lang = defaultdict(list)
            for lang, text in zip(chunk["lang"].to_pylist(), chunk["text"].to_pylist()):
                texts_by_lang[lang].append(text)
            for lang, texts in texts_by_lang.items():
                ngrams, counts = _count_ngrams(
                    b" ".join(texts).decode(errors="replace"), word_mask
                )
                langs = pa.repeat(lang, len(ngrams))
                yield pa.record_batch(
                    {"lang": langs, "gram": _decode_ngrams(ngrams), "count": counts}
                )

    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", encode_utf8("text").alias("text")
    )
    counts = labelled.mapInArrow(
        count_partition_ngrams, "lang string, gram string, count bigint"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    top_ngrams = totals.withColumn("heat", F.pmod(F.xxhash64("gram"), F.lit(HEATS)))
    for window in (Window.partitionBy("lang", "heat"), Window.partitionBy("lang")):
        rank = F.row_number().over(window.orderBy(F.desc("count"), "gram"))
        top_ngrams = top_ngrams.withColumn("place", rank).filter(F.col("place") <= size)
    return materialise(
        top_ngrams.select("lang", (F.col("place") - 1).alias("rank"), "gram")
    )


def identify_language(
    docs: DataFrame, profiles: DataFrame, document_grams: int = DOCUMENT_GRAMS
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based only on its full ``text``.

    Each of the text's top n-grams costs the difference between its document and language ranks, or
    the profile length if the language lacks it. The score is ``1 - cost / max_cost``, and ties go
    to the first language by name. Null texts and texts without letters get ``und`` with score 0, as
    do all texts if there are no profiles.
    """
    languages, vocabulary, ranks = _build_rank_table(profiles)
    penalty = max(int(ranks.max(initial=0)) + 1, document_grams)
    word_mask = _word_character_mask()

    def predict_language(text: str) -> dict:
        if not languages or not regex.search(LETTER, text):
            return {"lang": UNDETERMINED, "score": 0.0}
        ngrams, counts = _count_ngrams(text, word_mask)
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:document_grams]]
        ngram_ids = np.searchsorted(vocabulary, top_ngrams)
        lang_ranks = ranks[np.where(vocabulary[ngram_ids] == top_ngrams, ngram_ids, -1)]
        distances = np.abs(lang_ranks - np.arange(len(top_ngrams))[:, None])
        costs = np.where(lang_ranks < 0, penalty, distances).sum(axis=0)
        return {
            "lang": languages[costs.argmin()],
            "score": 1 - costs.min() / (penalty * len(top_ngrams)),
        }

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                predict_language(text.decode(errors="replace"))
                for text in texts.to_pylist()
            ]
        )

    prediction = apply_in_batches(
        predict_batch, encode_utf8("text"), "struct<lang string, score double>"
    )
    scored = pack_columns(docs, prediction.alias("guess"))
    return unpack_columns(
        scored, lang_pred=F.col("guess.lang"), score=F.col("guess.score")
    )


def learn_thresholds(docs: DataFrame, size: int = LANGUAGE_GRAMS) -> dict[str, float]:
    """Compute each language's score threshold as a fraction of its median held-out score.

    Unlike a low quantile, the median is robust to a few mislabelled texts and does not reject a
    fixed fraction of valid ones. Duplicate texts are held out together. A language gets no
    threshold unless at least one of its texts is held out and correctly identified.
    """
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(FOLDS)) == 0
    labelled = docs.filter(F.col("lang").isNotNull()).select("lang", "text")
    profiles = learn_profiles(labelled.filter(~is_held_out), size)
    scored = identify_language(labelled.filter(is_held_out), profiles).filter(
        "lang_pred = lang"
    )
    # Round to limit the number of distinct values the exact median has to track.
    threshold = SHARE_OF_USUAL_SCORE * F.median(F.round("score", 3))
    return dict(scored.groupBy("lang").agg(threshold).collect())


def filter_recognised_languages(
    docs: DataFrame,
    profiles: DataFrame,
    min_score: float = MIN_SCORE,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Run ``identify_language`` and keep the rows that match a learned language.

    The score must reach both ``min_score``, which excludes other scripts, and the predicted
    language's entry in ``thresholds``, which excludes other languages in the same script.

    Null texts and texts without letters are always dropped. If there are no profiles to score
    against, all other rows are kept.
    """
    scored = identify_language(docs.filter(F.col("text").rlike(LETTER)), profiles)
    threshold = F.lit(min_score)
    if thresholds:
        threshold_map = F.map_from_arrays(
            F.lit([*thresholds]), F.lit([*thresholds.values()])
        )
        threshold = F.greatest(
            threshold, F.try_element_at(threshold_map, F.col("lang_pred"))
        )
    return scored if profiles.isEmpty() else scored.filter(F.col("score") >= threshold)


def _build_rank_table(profiles: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the languages, sorted vocabulary and n-gram by language rank matrix (-1 if absent).

    A trailing sentinel entry represents all out-of-vocabulary n-grams.
    """
    if (
        profiles.agg(F.count_distinct("lang") * F.count_distinct("gram")).first()[0]
        > MAX_RANKS
    ):
        raise ValueError(
            "The profiles are too large to send to every task; learn shorter ones."
        )
    profile_table = profiles.select("lang", "gram", "rank").toArrow()
    languages, lang_ids = np.unique(
        profile_table["lang"].to_numpy(), return_inverse=True
    )
    code_points = (
        profile_table["gram"].to_numpy().astype("U3").view(np.uint32).reshape(-1, 3)
    )
    vocabulary, ngram_ids = np.unique(
        (code_points << SHIFTS).sum(axis=1), return_inverse=True
    )
    ranks = np.full((len(vocabulary) + 1, len(languages)), -1, np.int32)
    ranks[ngram_ids, lang_ids] = profile_table["rank"].to_numpy()
    return languages.tolist(), np.append(vocabulary, np.iinfo(np.int64).max), ranks


def _word_character_mask() -> np.ndarray:
    """Build a mask, indexed by code point, that is true for letters and combining marks."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    word_mask = np.zeros(len(code_points), bool)
    for match in regex.finditer(
        WORD, code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        word_mask[match.start() : match.end()] = True
    return word_mask


def _count_ngrams(text: str, word_mask: np.ndarray) -> NgramCounts:
    """Return the distinct n-grams of the full text in ascending order, with their counts."""
    padded = f" {text.lower()} "
    partial_counts = []
    for start in range(0, len(padded) - 1, WINDOW_CHARS):
        code_points = np.frombuffer(
            padded[start : start + WINDOW_CHARS + 2].encode("utf-32-le"), "<u4"
        )
        is_word_char = word_mask.take(code_points)
        code_points = np.where(is_word_char, code_points, np.int64(BLANK))
        idx = np.flatnonzero(is_word_char[1:-1])
        prev_chars = code_points[idx]
        chars = code_points[idx + 1]
        next_chars = code_points[idx + 2]
        unigrams = chars << 42
        bigrams = prev_chars << 42 | chars << 21
        word_end_bigrams = unigrams[next_chars == BLANK] | BLANK << 21
        ngrams = np.concatenate(
            [unigrams, bigrams, word_end_bigrams, bigrams | next_chars]
        )
        partial_counts.append(np.unique(ngrams, return_counts=True))
    return (
        partial_counts[0] if len(partial_counts) == 1 else _merge_counts(partial_counts)
    )


def _merge_counts(partial_counts: Iterable[NgramCounts]) -> NgramCounts:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _decode_ngrams(ngrams: np.ndarray) -> pa.Array:
    code_points = (ngrams[:, None] >> SHIFTS & (1 << 21) - 1).astype(np.uint32)
    return pa.array(code_points.view("U3").ravel().tolist(), pa.string())
