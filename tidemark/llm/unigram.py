"""SentencePiece encoding and decoding with the unigram model (Kudo 2018).

A double-array trie finds all matching pieces at each position of a text, and the Viterbi algorithm selects the
segmentation with the highest total log score. Characters not covered by any piece use byte fallback.

The only normalisation is a prepended space. Pieces represent a space with the marker U+2581. A literal marker in
the input is encoded as bytes rather than treated as a space, so every text round-trips exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from tidemark.llm.arrays import (
    to_binary_array,
    to_list_array,
    unpack_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    segment_sums,
    text_bytes,
)
from tidemark.llm.runtime import make_text_udf
from tidemark.llm.trie import DoubleArrayTrie

# SentencePiece conventions: the word boundary marker, the unknown piece's text, and its penalty below the minimum score.
_WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_SURFACE = " ⁇ "
_UNKNOWN_PENALTY = 10.0

_SPACE = ord(" ")


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary indexed for encoding and decoding. Memory use is proportional to the vocabulary size."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    unknown_id: int
    byte_ids: np.ndarray | None
    pieces_span_words: bool

    @classmethod
    def from_file(cls, path: str) -> UnigramModel:
        """Load the vocabulary of a SentencePiece model. The library is used only to parse the file.

        Unigram scores are log probabilities. BPE scores are integer ranks, which are converted to log probabilities
        using Zipf's law. The resulting token ids are valid but differ from those that BPE merges would produce.
        """
        processor = SentencePieceProcessor(model_file=path)
        ids = list(range(len(processor)))
        control_ids = [
            i for i in ids if processor.is_control(i) or processor.is_unused(i)
        ]
        byte_ids = [i for i in ids if processor.is_byte(i)]
        normal_ids = np.setdiff1d(ids, [*control_ids, *byte_ids, processor.unk_id()])

        scores = np.array([processor.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            zipf_weights = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids[np.argsort(-scores[normal_ids], kind="stable")]] = np.log(
                zipf_weights / zipf_weights.sum()
            )
        return cls.of(
            processor.id_to_piece(ids),
            scores,
            processor.unk_id(),
            byte_ids,
            control_ids,
        )

    @classmethod
    def of(
        cls,
        pieces: Sequence[str],
        scores: Sequence[float],
        unknown_id: int,
        byte_ids: Sequence[int] = (),
        control_ids: Sequence[int] = (),
    ) -> UnigramModel:
        """Build a model. ``byte_ids`` maps bytes 0-255 to ids; if empty, uncovered characters map to ``unknown_id``."""
        special_surfaces = {unknown_id: _UNKNOWN_SURFACE.encode()} | dict.fromkeys(
            control_ids, b""
        )
        special_surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        surfaces = [
            special_surfaces.get(
                piece_id, piece.replace(_WORD_BOUNDARY_MARKER, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]
        surface_to_id = {
            surface: piece_id
            for piece_id, surface in enumerate(surfaces)
            if piece_id not in special_surfaces
        }

        scores = np.array(scores, np.float64)
        scores[unknown_id] = (
            scores[list(surface_to_id.values())].min() - _UNKNOWN_PENALTY
        )
        return cls(
            DoubleArrayTrie.build(surface_to_id),
            scores,
            pa.array(surfaces, pa.binary()),
            unknown_id,
            np.array(byte_ids, np.int32) if len(byte_ids) else None,
            any(b" " in surface.lstrip(b" ") for surface in surface_to_id),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids (none for null or empty text). Ties go to the longer final piece."""
        data, lengths = text_bytes(texts)
        data = np.insert(data, lengths_to_offsets(lengths)[:-1][lengths > 0], _SPACE)
        lengths = lengths + (lengths > 0)

        # If no piece crosses a word boundary, words are independent, so segment each distinct word only once.
        is_word_start = np.zeros(len(data), bool)
        if not self.pieces_span_words:
            is_word_start[1:] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_word_start[lengths_to_offsets(lengths)[:-1][lengths > 0]] = True
        words = to_binary_array(data, run_lengths(is_word_start)).dictionary_encode()

        ids, counts = self._segment(*text_bytes(words.dictionary))
        codes = words.indices.to_numpy()
        return to_list_array(
            ids[concat_ranges(lengths_to_offsets(counts)[codes], counts[codes])],
            segment_sums(counts[codes], segment_sums(is_word_start, lengths)),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids, stripping the space prepended by encoding. A null list gives an empty string.

        Control ids produce no output, null and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8
        is replaced with U+FFFD.
        """
        ids, counts = unpack_list_array(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(self.scores)), ids, self.unknown_id
        ).astype(np.int64)
        data, piece_lengths = text_bytes(self.surfaces.take(ids))
        raw_texts = to_binary_array(data, segment_sums(piece_lengths, counts)).to_numpy(
            zero_copy_only=False
        )
        return pa.array(
            [text.decode(errors="replace").removeprefix(" ") for text in raw_texts],
            pa.string(),
        )

    def _segment(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_char_start = data & 0xC0 != 0x80
        char_starts = np.flatnonzero(is_char_start)
        lattice = self.trie.matches(
            data, char_starts, np.repeat(np.cumsum(lengths), lengths)[char_starts]
        )

        char_ends = np.zeros(len(data), np.int64)
        char_ends[char_starts] = char_starts + run_lengths(is_char_start)
        is_char_start[lattice[0, lattice[1] == char_ends[lattice[0]]]] = False
        uncovered_starts = np.flatnonzero(is_char_start)
        fallback_edges = [
            uncovered_starts,
            char_ends[uncovered_starts],
            np.full(len(uncovered_starts), self.unknown_id),
        ]
        lattice = np.concatenate([lattice, fallback_edges], axis=1)
        starts, ends, piece_ids = lattice[
            :,
            find_viterbi_path(
                lattice[0], lattice[1], self.scores[lattice[2]], len(data)
            ),
        ]

        id_by_offset = np.full(len(data), -1, np.int32)
        id_by_offset[starts] = piece_ids
        if self.byte_ids is not None:
            is_unknown = piece_ids == self.unknown_id
            fallback_offsets = concat_ranges(
                starts[is_unknown], ends[is_unknown] - starts[is_unknown]
            )
            id_by_offset[fallback_offsets] = self.byte_ids[data[fallback_offsets]]
        return id_by_offset[id_by_offset >= 0], segment_sums(id_by_offset >= 0, lengths)


def find_viterbi_path(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, size: int
) -> np.ndarray:
    """Return the edge indices of the highest-scoring path from position 0 to ``size`` (Viterbi algorithm).

    Every path goes through the cut points (positions that no edge spans), so the segments between them are solved
    independently. Step k extends the best path to the k-th position of each segment, vectorised across segments.
    """
    spanning_counts = np.cumsum(
        np.bincount(starts + 1, minlength=size + 1)
        - np.bincount(ends, minlength=size + 1)
    )
    is_cut = spanning_counts == 0
    steps = starts - np.maximum.accumulate(np.arange(size + 1) * is_cut)[starts]
    order = np.argsort(
        steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
    )

    best_scores = np.full(size + 1, -np.inf)
    backpointers = np.zeros(size + 1, np.int64)
    for step, (lo, hi) in enumerate(
        pairwise(lengths_to_offsets(np.bincount(steps)).tolist())
    ):
        edges = order[lo:hi]
        targets = ends[edges]
        path_scores = scores[edges] + (best_scores[starts[edges]] if step else 0)
        is_better = path_scores > best_scores[targets]
        best_scores[targets[is_better]], backpointers[targets[is_better]] = (
            path_scores[is_better],
            edges[is_better],
        )

    on_path = np.zeros(len(starts), bool)
    positions = np.flatnonzero(is_cut)[1:]
    while len(positions):
        on_path[backpointers[positions]] = True
        positions = starts[backpointers[positions]]
        positions = positions[~is_cut[positions]]
    return np.flatnonzero(on_path)


def encode_documents(
    docs: DataFrame,
    model: UnigramModel,
    verify: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each document in full, returning its id, token ``ids`` and ``n_tokens``.

    With ``verify``, a ``round_trip`` column reports whether the ids decode back to the original text. Null text is
    treated as empty. Rows are encoded independently, so null or duplicate document ids are allowed. Other columns
    are ignored, and empty input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = broadcast_model.value.encode(texts)
        columns = {"ids": ids, "n_tokens": pc.list_value_length(ids).cast(pa.int64())}
        if verify:
            columns["round_trip"] = pc.equal(
                broadcast_model.value.decode(ids), texts.fill_null("")
            )
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    schema = "ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    encoded = make_text_udf(docs.sparkSession, encode_batch, schema)(text_col)
    return docs.select(col(id_col).alias("id"), encoded.alias("it")).select(
        col("id").alias(id_col), "it.*"
    )


def decode_documents(
    df: DataFrame, model: UnigramModel, id_col: str = "doc_id", ids_col: str = "ids"
) -> DataFrame:
    """Decode each row's token ids with ``UnigramModel.decode``, returning its id and ``text``."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    decode_udf = make_text_udf(
        df.sparkSession,
        lambda id_lists: broadcast_model.value.decode(id_lists),
        "string",
    )
    return df.select(id_col, decode_udf(ids_col).alias("text"))
