"""Test unigram encoding against exhaustive search and SentencePiece, and verify lossless round trips."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tidemark.llm.trie import DoubleArrayTrie
from tidemark.llm.unigram import UnigramModel, decode_documents, encode_documents


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(model_file=f"{tokenizer_dir}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return UnigramModel.from_file(f"{tokenizer_dir}/piece_bpe_32k.model")


def build_unigram_model_file(piece_scores: dict[str, float]) -> bytes:
    """Serialize a synthetic unigram model with byte fallback and no normalization as a protocol buffer."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    vocab = [
        encode_piece("<unk>", 0, 2),
        encode_piece("<s>", 0, 3),
        *(encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    vocab += [encode_piece(text, score, 1) for text, score in piece_scores.items()]
    return b"".join(
        [
            *vocab,
            encode_field(2, b"\x18\x01\x98\x02\x01"),
            encode_field(3, encode_field(1, b"identity") + b"\x20\x00"),
        ]
    )


def test_trie_finds_every_key_at_every_position():
    rng = random.Random(0)
    keys = {
        bytes(rng.choices([0, 1, 97, 255], k=rng.randrange(1, 7))) for _ in range(500)
    }
    values = {key: i for i, key in enumerate(keys)}
    content = bytes(rng.choices([0, 1, 97, 98, 255], k=400))
    limits = np.arange(400) // 50 * 50 + 50
    matches = DoubleArrayTrie.build(values).matches(
        np.frombuffer(content, np.uint8), np.arange(400), limits
    )
    spans = [
        (start, end)
        for start in range(400)
        for end in range(start + 1, limits[start] + 1)
    ]
    assert to_multiset(matches.T.tolist()) == to_multiset(
        (a, b, values[content[a:b]]) for a, b in spans if content[a:b] in values
    )


def test_prefers_best_path_over_greedy_match():
    model = UnigramModel.of(
        ["<unk>", "▁", "▁ab", "▁a", "bc", "c"], [0, -1, -1, -2, -2, -9], unknown_id=0
    )
    assert model.encode(pa.array(["abc", "ab?", "", None])).to_pylist() == [
        [3, 4],
        [2, 0],
        [],
        [],
    ]
    assert model.decode(pa.array([[2, 0], [3, None, 99], None])).to_pylist() == [
        "ab ⁇ ",
        "a ⁇  ⁇ ",
        "",
    ]


def test_segmentation_score_matches_exhaustive_search():
    rng = random.Random(2)
    piece_texts = [
        "▁",
        "a",
        "b",
        *(
            rng.choice("▁ab") + "".join(rng.choices("ab", k=rng.randrange(4)))
            for _ in range(25)
        ),
    ]
    scores = {piece: -rng.randrange(8, 80) / 8 for piece in piece_texts}
    vocab = ["<unk>", *scores]
    model = UnigramModel.of(vocab, [0, *scores.values()], unknown_id=0)

    def score_all_paths(text: str) -> list[float]:
        prefixes = [piece for piece in scores if text.startswith(piece)]
        return (
            [
                scores[piece] + suffix_score
                for piece in prefixes
                for suffix_score in score_all_paths(text[len(piece) :])
            ]
            if text
            else [0]
        )

    texts = ["".join(rng.choices("aabb ", k=rng.randrange(1, 13))) for _ in range(300)]
    for text, ids in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        escaped_text = f" {text}".replace(" ", "▁")
        pieces = [vocab[token_id] for token_id in ids]
        assert "".join(pieces) == escaped_text and sum(map(scores.get, pieces)) == max(
            score_all_paths(escaped_text)
        )


@pytest.mark.parametrize("inner", ["abé", "abé▁"], ids=["within words", "across words"])
def test_token_ids_match_sentencepiece_for_unigram_model(tmp_path, inner):
    rng = random.Random(1)
    piece_texts = [
        rng.choice("abé▁") + "".join(rng.choices(inner, k=rng.randrange(4)))
        for _ in range(120)
    ]
    scores = {
        piece: -rng.randrange(64, 640) / 64 for piece in ["▁", "日本", *piece_texts]
    }
    (tmp_path / "made-up.model").write_bytes(build_unigram_model_file(scores))
    path = str(tmp_path / "made-up.model")

    texts = [
        "".join(rng.choices("aabbé  日本\n😀", k=rng.randrange(40))) for _ in range(500)
    ]
    ids = UnigramModel.from_file(path).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)


def test_model_and_sentencepiece_decode_each_others_output(model, library):
    texts = [
        "Hello  world!\n",
        " <s>not a control</s>",
        "🦄 \x00 ᚠ",
        generate_text(random.Random(0), 500),
    ]
    model_ids = model.encode(pa.array(texts)).to_pylist()
    library_ids = library.encode(texts, add_bos=True, add_eos=True)
    assert (
        library.decode(model_ids)
        == model.decode(pa.array(library_ids)).to_pylist()
        == texts
    )
    assert library.id_to_piece(model_ids[0][:1]) == ["▁Hello"] and any(
        map(library.is_byte, model_ids[2])
    )
    assert len(model_ids[3]) <= 1.05 * len(library_ids[3])


def test_documents_round_trip(spark, model):
    rows = make_edge_case_documents() + [
        (1, "▁a marker▁ is no space"),
        (2, "a" * 20_000),
        (3, " " * 999),
        (4, "日本" * 50_000),
    ]
    encoded_df = encode_documents(documents(spark, rows), model, verify=True)
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) for row in encoded_df.collect()
    )
    assert to_multiset(decode_documents(encoded_df, model)) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
