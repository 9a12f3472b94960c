"""Document fingerprints for identifying the paragraphs that changed between two versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011): each paragraph
is added to one cell in each of three subtables. Subtracting two tables cancels their shared
paragraphs, regardless of text length. The remaining entries are decoded by peeling.

A paragraph is a trimmed, non-blank line. A line over one kilobyte is assumed to have lost its line
breaks and each of its sentences counts as a paragraph; otherwise a one-word edit would mark the
whole line as changed. A paragraph's digest is its Spark ``xxhash64``, with the seed incremented for
each earlier occurrence in the text. Paragraph order is ignored. Null, empty and blank texts have no
paragraphs. All functions in this module operate row by row, without a shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wildgrid.llm.batches import apply_in_batches, lengths_to_offsets, encode_utf8

NUM_HASHES = 3
DEFAULT_CELLS = 24
SEED = 42
MAX_LINE_BYTES = 1024
SENTENCE_BREAK = re.compile(rb"(?<=[.!?])\s+")

# A cell holds three sums modulo 2**64. TALLY packs the paragraph count (low 32 bits) and byte count
# (high 32 bits). CHECK is a second hash that distinguishes a single digest from a sum of several.
TALLY, DIGEST, CHECK = range(3)
CELL_WORDS = 3

DIFF_SCHEMA = "likeness double, removed array<bigint>, added array<bigint>, cells int"


class _Entries(NamedTuple):
    """Paragraphs encoded as cell values, each with the index of its table."""

    table: np.ndarray
    words: np.ndarray


def fingerprint(text: Column | str, cells: int = DEFAULT_CELLS) -> Column:
    """Compute a text's binary fingerprint, 24 bytes per cell. Equal texts have equal fingerprints.

    Up to about ``cells / 2`` changed paragraphs can be recovered.
    """
    width = _subtable_width(cells)

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return _serialise_tables(
            _tables(_hash_paragraphs(texts), np.arange(len(texts)), width)
        )

    return apply_in_batches(fingerprint_batch, encode_utf8(text), "binary")


def compare_fingerprints(
    old: Column | str, new: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """Diff two stored fingerprints of size ``cells`` without the original texts.

    Returns a struct with the sorted digests of the ``removed`` and ``added`` paragraphs, and
    ``likeness``: the fraction of both texts' bytes in shared paragraphs, or 1 if neither text has
    paragraphs. The struct is null if a fingerprint is null or too small to decode the difference.
    """
    shape = (-1, NUM_HASHES, _subtable_width(cells), CELL_WORDS)
    empty_fingerprint = bytes(cells * CELL_WORDS * 8)

    def deserialise_tables(fingerprints: pa.Array) -> np.ndarray:
        values = fingerprints.fill_null(empty_fingerprint).to_pylist()
        if any(len(value) != len(empty_fingerprint) for value in values):
            raise ValueError(f"These are not fingerprints of {cells} cells.")
        return np.frombuffer(b"".join(values), "<i8").reshape(shape)

    def compare_batch(pairs: pa.StructArray) -> pa.Array:
        sides = pairs.flatten()
        diffs, is_decoded = _subtract(*map(deserialise_tables, sides))
        is_valid = is_decoded & np.all([side.is_valid() for side in sides], axis=0)
        return diffs.take(pa.array(np.arange(len(pairs)), mask=~is_valid))

    pair = F.named_struct(F.lit("old"), old, F.lit("new"), new)
    return apply_in_batches(compare_batch, pair, f"struct<{DIFF_SCHEMA}>")


def compare_versions(
    text: Column | str, *versions: Column | str, cells: int = DEFAULT_CELLS
) -> Column:
    """Fingerprint a text and one or more other versions, and diff each version against the text.

    Returns a struct with the text's ``fingerprint`` and a ``versions`` array. Each element has its
    own ``fingerprint`` and the fields from ``compare_fingerprints``. These are never null: if
    decoding fails, it is retried with tables twice as large, and ``cells`` reports the size that
    succeeded.
    """
    width = _subtable_width(cells)

    def compare_batch(rows: pa.StructArray) -> pa.Array:
        row_ids = np.arange(len(rows))
        base, *others = map(_hash_paragraphs, rows.flatten())
        comparisons = []
        for other in others:
            diffs = pa.RecordBatch.from_struct_array(
                _reconcile(base, other, row_ids, width)
            )
            fingerprints = _serialise_tables(_tables(other, row_ids, width))
            comparisons.append(
                diffs.append_column("fingerprint", fingerprints).to_struct_array()
            )
        row_order = (
            np.arange(len(others) * len(rows)).reshape(len(others), -1).T.ravel()
        )
        version_lists = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * len(others),
            pa.concat_arrays(comparisons).take(row_order),
        )
        base_fingerprints = _serialise_tables(_tables(base, row_ids, width))
        return pa.StructArray.from_arrays(
            [base_fingerprints, version_lists], ["fingerprint", "versions"]
        )

    texts = F.struct(
        *(
            encode_utf8(col).alias(f"text_{n}")
            for n, col in enumerate([text, *versions])
        )
    )
    version_schema = f"struct<{DIFF_SCHEMA}, fingerprint binary>"
    return apply_in_batches(
        compare_batch,
        texts,
        f"struct<fingerprint binary, versions array<{version_schema}>>",
    )


def _subtable_width(cells: int) -> int:
    if cells <= 0 or cells % NUM_HASHES:
        raise ValueError(
            f"The number of cells must be a positive multiple of {NUM_HASHES}."
        )
    return cells // NUM_HASHES


def _rehash(digests: np.ndarray, salt: int) -> np.ndarray:
    """Rehash digests with the SplitMix64 mixing function, giving an independent hash per salt."""
    mixed = digests.view(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return (mixed ^ mixed >> 31).view(np.int64)


def _split_paragraphs(text: bytes) -> Iterator[bytes]:
    for line in filter(None, map(bytes.strip, text.split(b"\n"))):
        yield from SENTENCE_BREAK.split(line) if len(line) > MAX_LINE_BYTES else [line]


def _hash_paragraphs(texts: pa.Array) -> _Entries:
    digests, sizes, counts = [], [], []
    for text in texts.to_pylist():
        occurrences, size_by_digest = Counter(), {}
        for paragraph in _split_paragraphs(text):
            size_by_digest[
                xxh64_intdigest(paragraph, SEED + occurrences[paragraph])
            ] = len(paragraph)
            occurrences[paragraph] += 1
        digests += size_by_digest
        sizes += size_by_digest.values()
        counts.append(len(size_by_digest))
    digests = np.array(digests, np.uint64).view(np.int64)
    words = np.column_stack(
        [np.array(sizes, np.int64) << 32 | 1, digests, _rehash(digests, NUM_HASHES)]
    )
    return _Entries(np.repeat(np.arange(len(texts)), counts), words)


def _update_tables(
    tables: np.ndarray, entries: _Entries, signs: np.ndarray | int
) -> None:
    width = tables.shape[2]
    values = (entries.words * signs).ravel()
    for subtable in range(NUM_HASHES):
        cell_ids = _rehash(entries.words[:, DIGEST], subtable) % width
        offsets = (
            (entries.table * NUM_HASHES + subtable) * width + cell_ids
        ) * CELL_WORDS
        np.add.at(
            tables.reshape(-1),
            (offsets[:, None] + np.arange(CELL_WORDS)).ravel(),
            values,
        )


def _tables(entries: _Entries, table_ids: np.ndarray, width: int) -> np.ndarray:
    """Build the tables for ``table_ids``, which must be sorted in ascending order."""
    tables = np.zeros((len(table_ids), NUM_HASHES, width, CELL_WORDS), "<i8")
    mask = np.isin(entries.table, table_ids)
    _update_tables(
        tables,
        _Entries(np.searchsorted(table_ids, entries.table[mask]), entries.words[mask]),
        1,
    )
    return tables


def _serialise_tables(tables: np.ndarray) -> pa.Array:
    return pa.array([table.tobytes() for table in tables], pa.binary())


def _peel(tables: np.ndarray) -> tuple[_Entries, np.ndarray]:
    """Repeatedly peel pure (single-entry) cells in place; return the entries and their signs."""
    peeled = []
    for _ in range(NUM_HASHES * tables.shape[2]):
        for subtable in range(NUM_HASHES):
            counts = tables[:, subtable, :, TALLY].astype(np.int32)
            table_ids, cell_ids = np.nonzero(np.abs(counts) == 1)
            signs = counts[table_ids, cell_ids, None]
            words = tables[table_ids, subtable, cell_ids] * signs
            is_pure = words[:, CHECK] == _rehash(words[:, DIGEST], NUM_HASHES)
            _update_tables(
                tables, _Entries(table_ids[is_pure], words[is_pure]), -signs[is_pure]
            )
            peeled.append((table_ids[is_pure], words[is_pure], signs[is_pure, 0]))
        if not any(len(table_ids) for table_ids, _, _ in peeled[-NUM_HASHES:]):
            break
    table_ids, words, signs = map(np.concatenate, zip(*peeled))
    order = np.lexsort([words[:, DIGEST], table_ids])
    return _Entries(table_ids[order], words[order]), signs[order]


def _subtract(old: np.ndarray, new: np.ndarray) -> tuple[pa.StructArray, np.ndarray]:
    """Return the diff for each pair of tables and whether it was fully decoded."""
    num_tables, residual = len(old), old - new
    (table_ids, words), signs = _peel(residual)

    def collect_digests(sign: int) -> pa.Array:
        lengths = np.bincount(table_ids[signs == sign], minlength=num_tables)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), words[signs == sign, DIGEST]
        )

    total_bytes = sum((side[:, 0, :, TALLY] >> 32).sum(axis=1) for side in (old, new))
    changed_bytes = np.bincount(table_ids, words[:, TALLY] >> 32, num_tables)
    fields = {
        "likeness": 1 - changed_bytes / np.maximum(total_bytes, 1),
        "removed": collect_digests(1),
        "added": collect_digests(-1),
        "cells": np.full(num_tables, NUM_HASHES * old.shape[2], np.int32),
    }
    return pa.record_batch(fields).to_struct_array(), ~residual[..., DIGEST:].any(
        axis=(1, 2, 3)
    )


def _reconcile(
    old: _Entries, new: _Entries, pending: np.ndarray, width: int
) -> pa.StructArray:
    """Compute the full diff for each pair of texts, doubling the table size until it decodes."""
    results, row_ids = [], []
    while len(pending):
        diffs, is_decoded = _subtract(
            _tables(old, pending, width), _tables(new, pending, width)
        )
        results.append(diffs.filter(is_decoded))
        row_ids.append(pending[is_decoded])
        pending, width = pending[~is_decoded], 2 * width
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(row_ids)))
