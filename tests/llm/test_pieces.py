"""Tests that encoding finds the optimal unigram segmentation and round-trips through decoding."""

import math
import os
import random
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.helpers import assert_extra_columns_preserved, documents
from wildgrid.llm import queries
from wildgrid.llm.pieces import decode, encode, load_vocabulary, tokenize
from wildgrid.llm.trie import NONE, build_trie, find_keys
from wildgrid.sources.tables import create_small_table

EDGE_CASE_TEXTS = [
    "a",
    " ",
    "  two  blanks ",
    "tab\tand\r\nbreak",
    "ﬁ 漢字𠜎 🦜",
    "<s><0x41>",
    "=" * 3000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


def encode_texts(spark, texts, vocabulary) -> list[list[int]]:
    encoded_df = documents(spark, enumerate(texts)).select(
        "doc_id", encode("text", vocabulary)
    )
    return [ids for _, ids in sorted(encoded_df.collect())]


def build_model_bytes(pieces: list[tuple[str, float, int]]) -> bytes:
    """Serialize (text, score, kind) tuples as a unigram model with no normalization.

    Byte fallback is enabled if any byte pieces are present.
    """

    def pack(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    piece_fields = (
        pack(
            1,
            pack(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )
        for text, score, kind in pieces
    )
    has_byte_pieces = any(kind == 6 for *_, kind in pieces)
    trainer_spec = pack(2, b"\x18\x01\x98\x02" + bytes([has_byte_pieces]))
    return (
        b"".join(piece_fields)
        + trainer_spec
        + pack(3, pack(1, b"identity") + b"\x18\x01\x20\x00")
    )


def test_trie_finds_all_keys_at_each_end_position():
    rng = random.Random(1)
    words = {bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 6))) for _ in range(400)}
    keys = {word: key_id for key_id, word in enumerate(words)}
    data = bytes(rng.choices(b"\x00ab\xffz", k=3000))
    actual = find_keys(build_trie(keys), np.frombuffer(data, np.uint8))
    assert len(actual) >= 6
    for length, row in enumerate(actual, 1):
        expected = [
            keys.get(data[i : i + length], NONE) for i in range(len(data) - length + 1)
        ]
        assert row.tolist() == [NONE] * (length - 1) + expected


def test_token_ids_match_sentencepiece_on_unigram_model(spark, tmp_path):
    rng = random.Random(2)
    words = {"".join(rng.choices("abcé▁", k=rng.randint(1, 5))) for _ in range(300)} - {
        "c"
    }
    pieces = [("<unk>", 0, 2), *((f"<0x{byte:02X}>", 0, 6) for byte in range(256))]
    # Multiples of 1/64 sum without rounding error, so both encoders see the same score ties.
    pieces += [(word, -rng.randint(128, 768) / 64, 1) for word in sorted(words)]
    (path := tmp_path / "unigram.model").write_bytes(build_model_bytes(pieces))
    texts = [
        "".join(rng.choices("aabbcé  x漢", k=rng.randrange(60))) for _ in range(300)
    ]
    texts += ["a" * 2001, "".join(rng.choices("abcé ", k=3000))]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert encode_texts(spark, texts, load_vocabulary(str(path))) == expected


def test_segmentation_maximizes_score(spark, vocabulary, stored_documents):
    scored_pieces = zip(vocabulary.spellings.to_pylist(), vocabulary.scores)
    scores = dict(sorted(scored_pieces, key=lambda piece: piece[1]))
    texts = [row["text"] for row in stored_documents[:20]] + EDGE_CASE_TEXTS
    for text, ids in zip(texts, encode_texts(spark, texts, vocabulary)):
        data, best = b" " + text.encode(), [0.0]
        for end in range(1, len(data) + 1):
            starts = range(max(end - 48, 0), end)
            best.append(
                max(best[i] + scores.get(data[i:end], -math.inf) for i in starts)
            )
        assert vocabulary.scores[ids].sum() == pytest.approx(best[-1], rel=1e-12)


def test_job_output_round_trips_with_both_decoders(spark, data_dir, stored_documents):
    model = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.MODEL_FILE)
    )
    texts = {row["doc_id"]: row["text"] for row in stored_documents}
    rows = queries.sentencepiece_tokens(spark, data_dir).collect()
    assert {row.doc_id: row.decoded for row in rows} == texts
    assert {row.doc_id: model.decode(row.token_ids) for row in rows} == texts
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
    bpe_token_count = sum(map(len, model.encode([*texts.values()])))
    assert sum(row.n_tokens for row in rows) == pytest.approx(bpe_token_count, rel=0.02)


def test_arbitrary_text_round_trips(spark, vocabulary):
    rng = random.Random(3)
    code_points = [
        *range(0x250),
        *range(0x2580, 0x2583),
        *range(0xE000, 0x110000, 4099),
    ]
    texts = [
        "".join(map(chr, rng.choices(code_points, k=rng.randrange(40))))
        for _ in range(300)
    ]
    docs = documents(
        spark, enumerate([*texts, *EDGE_CASE_TEXTS, "▁a ▁ b▁", " " * 300_000])
    )
    encoded = docs.withColumn("ids", encode("text", vocabulary))
    assert (
        encoded.withColumn("back", decode("ids", vocabulary))
        .filter("back != text")
        .count()
        == 0
    )


def test_decodes_null_special_and_invalid_ids(spark, vocabulary):
    a_id, invalid_utf8_id = (int(vocabulary.byte_ids[byte]) for byte in b"A\xff")
    id_lists = [
        None,
        [],
        [1, a_id, 2],
        [a_id, invalid_utf8_id],
        [a_id, 0],
        [a_id, None, -1, 10**6],
    ]
    ids_df = create_small_table(spark, enumerate(id_lists), "n int, ids array<int>")
    actual = [
        text
        for _, text in sorted(ids_df.select("n", decode("ids", vocabulary)).collect())
    ]
    assert actual == ["", "", "A", "A\ufffd", "A ⁇ ", "A ⁇  ⁇  ⁇ "]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, vocabulary):
    rows = tokenize(odd_docs, vocabulary).collect()
    assert_extra_columns_preserved(rows)
    assert len(rows) == 10 and all(row.round_trip for row in rows)
    assert {row.doc_id for row in rows if not row.token_ids} == {1, 2}
    assert tokenize(odd_docs.filter("doc_id = 1"), vocabulary).first().token_ids == []
    assert tokenize(no_docs, vocabulary).collect() == []


def test_rejects_model_without_byte_pieces(tmp_path):
    (path := tmp_path / "plain.model").write_bytes(
        build_model_bytes([("<unk>", 0, 2), ("a", -1.5, 1)])
    )
    with pytest.raises(ValueError, match="lacks byte pieces"):
        load_vocabulary(str(path))
