"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002).

All documents with the same fingerprint collapse into one graph node. ``pigeonring`` finds edges
between distinct fingerprints, which then form connected components. Neither step needs the text.
"""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wildgrid.llm.batches import apply_in_batches, encode_utf8
from wildgrid.llm.corpus import document_key, pack_columns, unpack_columns
from wildgrid.llm.pigeonring import find_spanning_edges
from wildgrid.operators.balance import adaptive_skew_join
from wildgrid.operators.components import connected_components
from wildgrid.sources.scratch import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Long texts are hashed in chunks of about 256 KiB, split on word boundaries.
CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit fingerprint of the full text by bitwise majority vote of its shingle hashes.

    The text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words``
    consecutive words is joined with spaces and hashed with XXH64, duplicates included. A shorter
    text forms a single shingle, and null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        votes = np.zeros((len(texts), 64), np.int64)
        for doc_votes, doc_text in zip(votes, texts.to_pylist()):
            for hashes in _shingle_hashes(doc_text, shingle_words):
                bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
                doc_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
        return pa.array(np.packbits(votes > 0).view(np.int64))

    return apply_in_batches(fingerprint_batch, encode_utf8(text), "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every input row.

    ``component_id`` is the smallest id in the row's connected component. Fingerprints are connected
    if their Hamming distance is at most ``max_distance``, with no false negatives. Null and blank
    texts share fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows
    with a null id still connect others, but ``component_id`` is null only if all its ids are null.
    """
    grouped = _with_representatives(docs, shingle_words, max_distance)
    component_id = F.col("leader.doc_id").alias("component_id")
    return grouped.select("document.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the ``near_duplicate_groups``."""
    grouped = _with_representatives(docs, shingle_words, max_distance)
    representatives = grouped.filter("document = leader").select("document")
    # Identical join key types on both sides let dropDuplicates reuse the join's shuffle.
    join_key = (
        document_key()
        .cast(representatives.schema["document"].dataType)
        .alias("document")
    )
    retained_docs = pack_columns(docs, join_key).join(
        representatives, "document", "left_semi"
    )
    return unpack_columns(retained_docs.dropDuplicates(["document"]))


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint`` and component representative (``leader``)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialise(docs.select(document_key(), fingerprint))
    edges = find_spanning_edges(fingerprints.select("fingerprint"), max_distance)
    roots = connected_components(edges).selectExpr(
        "node AS fingerprint", "other AS root"
    )
    members = adaptive_skew_join(fingerprints, roots, ["fingerprint"], "left")
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))

    min_doc = F.min_by("document", F.struct(F.isnull("document.doc_id"), "document"))
    return adaptive_skew_join(
        members, members.groupBy("root").agg(min_doc.alias("leader")), ["root"]
    )


def _shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    words, is_short = [], True
    for chunk in CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if (count := len(words) - size + 1) > 0:
            shingles = map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count
            )
            words, is_short = words[count:], False
    if words and is_short:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
