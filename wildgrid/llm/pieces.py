"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Each text is prefixed with a space and segmented with the Viterbi algorithm to maximise the sum of
piece log scores. The ``▁`` marker in a piece represents a space. Out-of-vocabulary characters
use byte fallback, as does a literal ``▁`` in the text. No normalisation is applied, so the
round trip is lossless. All functions here work row by row, without a shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wildgrid.llm.batches import (
    apply_in_batches,
    lengths_to_offsets,
    iter_batches,
    encode_utf8,
)
from wildgrid.llm.corpus import null_to_empty, pack_columns, unpack_columns
from wildgrid.llm.trie import NONE, Trie, build_trie, find_keys

SPACE_MARKER = "▁"
UNKNOWN_TOKEN_BYTES = " ⁇ ".encode()
# A byte-fallback character scores this much lower than the rarest piece.
FALLBACK_PENALTY = 10.0
CONTINUATION_BYTES = slice(0x80, 0xC0)
LATTICE_BYTES = 1 << 17
# Below this many chunks, a plain loop is faster than vectorised operations.
MIN_BATCH_CHUNKS = 8
# Limits the size of the vocabulary, which is sent to every task.
MAX_PIECES = 2_000_000


class Vocabulary(NamedTuple):
    """Lookup tables for encoding and decoding with a SentencePiece model.

    ``spellings`` and ``scores`` are indexed by piece id, with one extra entry for invalid ids.
    ``adjacent`` flags the byte pairs that occur consecutively in at least one piece.
    """

    spellings: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    adjacent: np.ndarray
    trie: Trie


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load a SentencePiece model with byte fallback. Executors do not need a copy of the file.

    Unigram log probabilities are used as is. BPE models store integer merge ranks instead, so log
    probabilities are derived from each piece's position in the file using Zipf's law. The resulting
    ids are valid for that model, but may differ from those its BPE merges would produce.
    """
    model = SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)) or len(ids) > MAX_PIECES:
        raise ValueError(
            f"{model_path} lacks byte pieces or has over {MAX_PIECES} pieces."
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    ]
    piece_to_id = {
        model.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode(): piece_id
        for piece_id in normal_ids
    }

    log_scores = np.array([model.get_score(piece_id) for piece_id in normal_ids])
    if np.array_equal(log_scores, log_scores.round()):
        zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
        log_scores = np.log(zipf_weights / zipf_weights.sum())
    scores = np.full(len(ids) + 1, -np.inf)
    scores[normal_ids] = log_scores
    scores[byte_ids] = log_scores.min() - FALLBACK_PENALTY
    scores[byte_ids[CONTINUATION_BYTES]] = 0

    id_to_piece = {piece_id: piece for piece, piece_id in piece_to_id.items()}
    id_to_piece |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
    id_to_piece |= dict.fromkeys([model.unk_id(), len(ids)], UNKNOWN_TOKEN_BYTES)
    pieces = pa.array(
        [id_to_piece.get(piece_id, b"") for piece_id in range(len(ids) + 1)]
    )
    adjacent = np.zeros((256, 256), bool)
    for pair in {pair for piece in piece_to_id for pair in zip(piece, piece[1:])}:
        adjacent[pair] = True
    return Vocabulary(
        pieces, scores, np.array(byte_ids, np.int32), adjacent, build_trie(piece_to_id)
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as piece ids. Null or empty text returns an empty array.

    Ties between segmentations are broken in favour of the longer final piece.
    """
    return apply_in_batches(
        lambda texts: _encode(texts, vocabulary), encode_utf8(text), "array<int>"
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text. A null or empty array returns an empty string.

    Control pieces are skipped. The unknown piece, null ids and out-of-vocabulary ids decode to
    `` ⁇ ``, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    id_lists = F.coalesce(token_ids, F.array())
    return apply_in_batches(lambda ids: _decode(ids, vocabulary), id_lists, "string")


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each row's ``text`` in a single pass.

    Adds ``token_ids``, ``n_tokens``, the ``decoded`` text and ``round_trip``, which is true if the
    decoded text equals the input. Null text is treated as empty, and duplicate rows are preserved.
    """

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, vocabulary)
        return pa.StructArray.from_arrays(
            [ids, _decode(ids, vocabulary)], ["ids", "text"]
        )

    tokenized = apply_in_batches(
        round_trip_batch, encode_utf8("text"), "struct<ids array<int>, text string>"
    )
    return unpack_columns(
        pack_columns(docs, tokenized.alias("coded")),
        token_ids=F.col("coded.ids"),
        n_tokens=F.size("coded.ids").cast("long"),
        decoded=F.col("coded.text"),
        round_trip=F.col("coded.text") == null_to_empty("row.text"),
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Split texts at boundaries that no piece can span, then segment each distinct chunk once."""
    prefixed = [b" " + text if text else b"" for text in texts.to_pylist()]
    text_offsets = lengths_to_offsets(np.array([len(text) for text in prefixed]))
    data = np.frombuffer(b"".join(prefixed), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.adjacent[data[:-1], data[1:]]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)

    buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(
        pa.large_binary(), len(chunk_offsets) - 1, buffers
    ).dictionary_encode()
    segmented = [
        _viterbi(batch, vocabulary)
        for batch in iter_batches(chunks.dictionary, LATTICE_BYTES)
    ]
    ids = (
        pa.chunked_array(segmented, pa.list_(pa.int32()))
        .combine_chunks()
        .take(chunks.indices)
    )
    first_chunks = np.searchsorted(chunk_offsets, text_offsets)
    return pa.ListArray.from_arrays(ids.offsets.take(first_chunks), ids.values)


def _viterbi(chunks: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return each chunk's best segmentation, vectorised across chunks one byte at a time."""
    chunk_offsets = lengths_to_offsets(pc.binary_length(chunks).to_numpy())
    data = np.frombuffer(b"".join(chunks.to_pylist()), np.uint8)
    single_byte_ids, *multi_byte_ids = find_keys(vocabulary.trie, data)
    # Row n holds the id of the (n + 1)-byte piece that ends at each position.
    lattice = np.array(
        [
            np.where(
                single_byte_ids == NONE, vocabulary.byte_ids[data], single_byte_ids
            ),
            *multi_byte_ids,
        ]
    )

    best_scores = np.zeros(len(data))
    backpointers = np.zeros(len(data), np.intp)
    starts = chunk_offsets[:-1]
    ends = chunk_offsets[1:]
    offset = 0
    while len(starts) >= MIN_BATCH_CHUNKS:
        pos = starts + offset
        rows = np.arange(min(offset, len(lattice) - 1), -1, -1)[:, None]
        prefix_scores = np.where(rows == offset, 0, best_scores.take(pos - rows - 1))
        totals = prefix_scores + vocabulary.scores.take(lattice[rows, pos])
        best_scores[pos], backpointers[pos] = (
            totals.max(axis=0),
            rows[totals.argmax(axis=0), 0],
        )
        offset += 1
        unfinished = starts + offset < ends
        starts = starts[unfinished]
        ends = ends[unfinished]
    for chunk in map(slice, starts, ends):
        _finish_viterbi_chunk(
            vocabulary.scores[lattice[:, chunk]],
            best_scores[chunk],
            backpointers[chunk],
            offset,
        )

    is_piece_end = np.zeros(len(data), bool)
    starts = chunk_offsets[:-1]
    pos = chunk_offsets[1:] - 1
    while len(pos):
        is_piece_end[pos] = True
        pos = pos - backpointers[pos] - 1
        starts, pos = starts[pos >= starts], pos[pos >= starts]
    pos = np.flatnonzero(is_piece_end)
    return pa.ListArray.from_arrays(
        np.searchsorted(pos, chunk_offsets), lattice[backpointers[pos], pos]
    )


def _finish_viterbi_chunk(
    scores: np.ndarray, best_scores: np.ndarray, backpointers: np.ndarray, offset: int
) -> None:
    """Finish the Viterbi forward pass in place for one long chunk, given its lattice scores."""
    rows = [
        (row, row_scores.copy().data)
        for row, row_scores in enumerate(scores)
        if row_scores.max() > -np.inf
    ]
    best_scores = best_scores.data
    backpointers = backpointers.data
    for pos in range(offset, len(best_scores)):
        max_score = -np.inf
        for row, row_scores in rows:
            if (
                row <= pos
                and (
                    total := row_scores[pos]
                    + (best_scores[pos - row - 1] if row < pos else 0)
                )
                >= max_score
            ):
                max_score, backpointers[pos] = total, row
        best_scores[pos] = max_score


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    unknown_id = len(vocabulary.spellings) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    pieces = vocabulary.spellings.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    pieces_by_text = pa.ListArray.from_arrays(
        lengths_to_offsets(id_lists.value_lengths().to_numpy()), pieces
    )
    texts = pc.binary_join(pieces_by_text, b"").to_pylist()
    return pa.array(
        [text.removeprefix(b" ").decode(errors="replace") for text in texts]
    )
