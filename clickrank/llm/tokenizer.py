"""Encode text to SentencePiece token ids and decode token ids back to text."""

import os
import re
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce
from sentencepiece import SentencePieceProcessor

from clickrank.llm.kernels import apply_kernel, chunks, broadcast_model, sanitize_text
from clickrank.llm.piece_model import PieceKind, Piece, PieceModel
from clickrank.llm.texts import (
    SPACE,
    lengths_to_offsets,
    to_code_points,
    split_bytes,
    flatten_bytes,
    pad_texts,
)
from clickrank.llm.viterbi import PieceLattice
from clickrank.plans.batches import nest, unnest
from clickrank.plans.frames import column
from clickrank.sources import folders

MODEL_DIR_ENV_VAR = "TOKENIZER_DIR"
MODEL_FILE = "piece_bpe_32k.model"

_WORD_BOUNDARY_MARKER = "▁"
_UNKNOWN_SURFACE = " ⁇ "
# Words are deduplicated per chunk before segmentation, so chunks are larger here than elsewhere.
_CHUNK_BYTES = 2**22
_PAIR_HASH_BITS = 22
_PAIR_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class PieceTokenizer:
    """Unigram or BPE tokenizer that produces the same ids as the SentencePiece library."""

    def __init__(self, model_proto: bytes) -> None:
        model = PieceModel.parse(model_proto)
        kinds = np.array([piece.kind for piece in model.pieces])
        normal_ids = np.flatnonzero(kinds == PieceKind.NORMAL)
        texts, scores, _ = zip(*(model.pieces[piece_id] for piece_id in normal_ids))
        if not set("".join(texts)) <= set(texts):
            raise ValueError("every character of a piece must be a piece itself")
        self._lattice = PieceLattice(texts, scores, model.is_bpe)
        [self._unknown] = np.flatnonzero(kinds == PieceKind.UNKNOWN)
        self._ids = np.append(normal_ids, self._unknown).astype(np.int32)
        self._is_control = kinds == PieceKind.CONTROL
        self._adds_prefix = model.adds_prefix
        skip_normalizer = not (model.maps_characters or model.squeezes_spaces)
        self._normalizer = (
            None if skip_normalizer else SentencePieceProcessor(model_proto=model_proto)
        )

        code_points, offsets = to_code_points(pa.array(texts))
        self._spanned = np.zeros(2**_PAIR_HASH_BITS, bool)
        self._spanned[
            np.delete(_hash_adjacent_pairs(code_points), offsets[1:-1] - 1)
        ] = True

        surfaces = [_piece_to_bytes(piece) for piece in model.pieces]
        self._byte_ids = {
            surfaces[i][0]: i for i in np.flatnonzero(kinds == PieceKind.BYTE).tolist()
        }
        prefix = (
            _WORD_BOUNDARY_MARKER if model.adds_prefix or model.squeezes_spaces else ""
        )
        unprefixed = [
            _piece_to_bytes(p._replace(text=p.text.removeprefix(prefix)))
            for p in model.pieces
        ]
        self._surfaces = pa.array(surfaces + unprefixed)

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Self:
        """Load a model from any filesystem, defaulting to :data:`MODEL_FILE` in ``$TOKENIZER_DIR``."""
        if not path and MODEL_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"give the path of a model file, or set {MODEL_DIR_ENV_VAR}"
            )
        path = path or folders.join(os.environ[MODEL_DIR_ENV_VAR], MODEL_FILE)
        return cls(
            folders.read_bytes(spark, f"file:{path}" if _is_local_file(path) else path)
        )

    def encode(
        self, docs: DataFrame, *, verify: bool = False, text_col: str = "text"
    ) -> DataFrame:
        """Add or replace the token ``ids`` column without a shuffle. Null or empty text yields no ids.

        Special tokens such as ``<s>`` are treated as plain text. Out-of-vocabulary characters use
        byte fallback if the model supports it. ``verify`` decodes the ids and adds ``round_trip``,
        which is false where the encoding is lossy, e.g. for a literal U+2581.
        """
        tokenizer_bc = broadcast_model(docs.sparkSession, self)

        def kernel(texts: pa.Array) -> list[pa.Array]:
            ids = tokenizer_bc.value.encode_chunk(texts)
            return (
                [ids, pc.equal(tokenizer_bc.value.decode_chunk(ids), texts)]
                if verify
                else [ids]
            )

        schema = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
        return apply_kernel(
            docs, kernel, schema, sanitize_text(text_col), chunk=_CHUNK_BYTES
        )

    def decode(self, df: DataFrame, *, ids_col: str = "ids") -> DataFrame:
        """Add or replace ``decoded``. Null lists decode as empty, and null or invalid ids as unknown."""
        tokenizer_bc = broadcast_model(df.sparkSession, self)
        ids = coalesce(column(ids_col), array())
        return apply_kernel(
            df,
            lambda ids: [tokenizer_bc.value.decode_chunk(ids)],
            "decoded string",
            ids,
        )

    def encode_chunk(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, word_counts = zip(
            *(self._words(texts[chunk]) for chunk in chunks(texts))
        )
        dict_encoded = pa.concat_arrays(words).dictionary_encode()
        ids, ids_per_word = unnest(
            self._word_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        offsets = lengths_to_offsets(ids_per_word)[
            lengths_to_offsets(np.concatenate(word_counts))
        ]
        if not self._byte_ids:
            ids, offsets = self._merge_unknowns(ids.to_numpy(), offsets)
        return nest(ids, np.diff(offsets))

    def decode_chunk(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, counts = unnest(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(counts)
        vocab_size = len(self._is_control)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, int(self._unknown))
        non_control_idx = np.append(np.flatnonzero(~self._is_control[ids]), len(ids))
        first_token_idx = non_control_idx[
            np.searchsorted(non_control_idx, offsets[:-1])
        ]
        ids[first_token_idx[first_token_idx < offsets[1:]]] += vocab_size
        joined = pc.binary_join(nest(self._surfaces.take(ids), counts), b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([_decode_utf8_lossy(data) for data in joined.to_pylist()])

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise texts and split them into UTF-32 words at character pairs that no piece contains."""
        if self._normalizer is not None:
            texts = pa.array(
                [self._normalizer.normalize(text) for text in texts.to_pylist()]
            )
        elif self._adds_prefix:
            texts = pc.if_else(pc.equal(texts, ""), "", pad_texts(texts, before=" "))
        code_points, offsets = to_code_points(texts)
        code_points = code_points + (code_points == SPACE) * np.uint32(
            ord(_WORD_BOUNDARY_MARKER) - SPACE
        )
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._spanned.take(_hash_adjacent_pairs(code_points))
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return split_bytes(code_points, word_offsets), np.diff(
            np.searchsorted(word_offsets, offsets)
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(words)
        code_points = np.frombuffer(data, np.uint32)
        offsets = offsets // 4
        oov_idx = np.flatnonzero(~self._lattice.has_characters(code_points))
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[offsets] = is_boundary[oov_idx] = is_boundary[oov_idx + 1] = True
        piece_at_end = self._lattice.segment(code_points, np.flatnonzero(is_boundary))
        ids = self._ids[piece_at_end]
        counts = (piece_at_end >= 0).astype(np.intp)
        if not self._byte_ids:
            return nest(
                pa.array(ids[piece_at_end >= 0]),
                np.diff(lengths_to_offsets(counts)[offsets]),
            )
        oov_bytes = [
            chr(code_point).encode() for code_point in code_points[oov_idx].tolist()
        ]
        counts[oov_idx] = [len(char_bytes) for char_bytes in oov_bytes]
        ids = np.repeat(ids, counts)
        ids[ids == self._unknown] = [
            self._byte_ids[byte] for byte in b"".join(oov_bytes)
        ]
        return nest(pa.array(ids), np.diff(lengths_to_offsets(counts)[offsets]))

    def _merge_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Collapse consecutive unknown ids within each text, for models without byte fallback."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._unknown) | (ids[:-1] != self._unknown)
        keep_mask[offsets] = True
        return pa.array(ids[keep_mask[:-1]]), lengths_to_offsets(keep_mask)[offsets]


def _is_local_file(path: str) -> bool:
    return os.path.isabs(path) and os.path.isfile(path)


def _hash_adjacent_pairs(code_points: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points. Collisions are harmless: they only skip a word split."""
    return (
        code_points[:-1] * _PAIR_HASH_MULTIPLIER + code_points[1:]
    ) * _PAIR_HASH_MULTIPLIER >> 32 - _PAIR_HASH_BITS


def _piece_to_bytes(piece: Piece) -> bytes:
    if piece.kind == PieceKind.BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    surface = {PieceKind.CONTROL: "", PieceKind.UNKNOWN: _UNKNOWN_SURFACE}.get(
        piece.kind, piece.text
    )
    return surface.replace(_WORD_BOUNDARY_MARKER, " ").encode()


def _decode_utf8_lossy(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
