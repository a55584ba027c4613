"""SentencePiece encoding and decoding for DataFrames.

The SentencePiece library is used only to apply a model's normalisation table, if it has one.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderloom.llm.blocks import annotate
from orderloom.llm.piece_lattice import NO_PIECE, PieceLattice
from orderloom.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from orderloom.llm.ragged import lengths_to_offsets
from orderloom.llm.words import (
    code_points,
    to_utf8_buffer,
    dictionary_encode,
    utf8_sizes,
)

# Each distinct word is tokenised once per block, so larger blocks reduce the total work.
_ENCODE_BATCH_BYTES = 8 << 20
_DECODE_BATCH_TOKENS = 1 << 20


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Encode ``text`` with a SentencePiece model, adding ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. It is false if the model drops spaces, normalises
    or lacks a character, or if the text contains U+2581, which SentencePiece treats as a space.

    Null and empty texts have no tokens. Long texts and words are not truncated. Rows are encoded independently, so
    duplicates get the same result. Existing output columns are overwritten, and empty input returns no rows.
    """
    encode_batch = partial(
        _encode_and_check_round_trip, _Encoder(model), _Decoder(model)
    )
    return annotate(
        documents,
        "token_ids array<int>, n_tokens long, round_trip boolean",
        encode_batch,
        (),
        _ENCODE_BATCH_BYTES,
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_text``, overwriting that column if it exists.

    A null array decodes to null. Control ids produce no text, and null or out-of-range ids map to the unknown piece.
    Byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    decoder = _Decoder(model)
    decoded_df = annotate(
        df,
        "decoded_text binary",
        lambda ids: [decoder(ids)],
        [F.col("token_ids")],
        _DECODE_BATCH_TOKENS,
    )
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_text").cast("string"))
    )


class _Encoder:
    def __init__(self, model: PieceModel):
        self._lattice = PieceLattice(model)
        self._normalizing_file = model.normalizing_file
        self._squeezes_spaces = model.squeezes_spaces
        self._leading = " " * model.adds_leading_space
        self._byte_ids = np.array(
            [token_id for _, token_id in sorted(model.ids(PieceType.BYTE).items())],
            np.int32,
        )
        self._inside_a_piece = np.zeros((256, 256), bool)
        self._inside_a_piece[:, 0x80:0xC0] = True
        for pair in {
            pair
            for piece in map(str.encode, model.ids(PieceType.NORMAL))
            for pair in zip(piece, piece[1:])
        }:
            self._inside_a_piece[pair] = True

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._words(self._normalized(texts))
        word_ids, vocabulary = dictionary_encode(words)
        word_tokens = self._encode_words(vocabulary).take(word_ids)
        ids = word_tokens.flatten().to_numpy()
        offsets = word_tokens.offsets.to_numpy()[text_offsets]
        if not len(self._byte_ids):
            is_repeated_unknown = (ids == self._lattice.unknown) & (
                np.roll(ids, 1) == self._lattice.unknown
            )
            is_repeated_unknown[offsets[offsets < len(ids)]] = False
            ids = ids[~is_repeated_unknown]
            offsets = lengths_to_offsets(~is_repeated_unknown)[offsets]
        return pa.ListArray.from_arrays(offsets, ids)

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._normalizing_file:
            normalized = SentencePieceProcessor(
                model_proto=self._normalizing_file
            ).normalize(texts.to_pylist())
            return pc.replace_substring(
                pa.array(normalized, texts.type), SPACE_MARK, " "
            )
        if self._squeezes_spaces:
            texts = pc.replace_substring_regex(pc.utf8_trim(texts, " "), "  +", " ")
            texts = pc.utf8_rtrim(texts, " " + SPACE_MARK)
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        return pc.if_else(
            pc.equal(texts, ""),
            texts,
            pc.binary_replace_slice(texts, 0, 0, self._leading),
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no piece can span. This does not rely on whitespace or change the encoding."""
        buffer, byte_offsets = to_utf8_buffer(texts)
        byte_values = np.frombuffer(buffer, np.uint8)
        is_boundary = np.ones(len(buffer) + 1, bool)
        is_boundary[1:-1] = ~self._inside_a_piece.ravel()[
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        ]
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(buffer)
        )
        return words, np.searchsorted(boundaries, byte_offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        codes, offsets = code_points(words)
        pieces = self._lattice.pieces_ending(codes, offsets)
        use_byte_fallback = (pieces == self._lattice.unknown) & (
            len(self._byte_ids) > 0
        )
        counts = np.where(use_byte_fallback, utf8_sizes(codes), pieces != NO_PIECE)
        ids = np.repeat(pieces, counts)
        fallback_bytes = codes[use_byte_fallback].tobytes().decode("utf-32-le").encode()
        ids[np.repeat(use_byte_fallback, counts)] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return pa.ListArray.from_arrays(lengths_to_offsets(counts)[offsets], ids)


class _Decoder:
    def __init__(self, model: PieceModel):
        self._unknown = model.kinds.index(PieceType.UNKNOWN)
        self._size = len(model.pieces)
        surfaces = model.surfaces()
        strip_leading_space = model.adds_leading_space or model.squeezes_spaces
        # The second half of the lookup table holds each piece's surface form at the start of a text.
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if strip_leading_space and piece_type == PieceType.NORMAL
                else surface
            )
            for surface, piece_type in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())
        self._starts_text = np.array(
            list(map(bool, initial_surfaces if model.squeezes_spaces else surfaces))
        )

    def __call__(self, token_ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ids = token_ids.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)

        positions, ends = offsets[:-1], offsets[1:]
        while (in_bounds := positions < ends).any():
            positions = positions[in_bounds]
            ends = ends[in_bounds]
            is_empty = ~self._starts_text[ids[positions]]
            ids[positions] += self._size
            positions = positions[is_empty] + 1
            ends = ends[is_empty]
        pieces = pa.LargeListArray.from_arrays(
            offsets, self._surfaces.take(ids), mask=token_ids.is_null()
        )
        return pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))


def _encode_and_check_round_trip(
    encoder: _Encoder, decoder: _Decoder, texts: pa.Array
) -> tuple[pa.Array, pa.Array, pa.Array]:
    token_ids = encoder(texts)
    return (
        token_ids,
        token_ids.value_lengths(),
        pc.equal(decoder(token_ids), texts.cast(pa.large_binary())),
    )
