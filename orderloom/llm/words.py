"""Tokenize a block of texts into words, represented as byte ranges in a shared buffer."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
)

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SPANS_TYPE = "array<struct<start: long, end: long>>"


def to_utf8_buffer(strings: pa.Array, terminator: str = "") -> tuple[bytes, np.ndarray]:
    """Return a UTF-8 buffer of ``strings``, each followed by ``terminator``, and their byte offsets."""
    terminated = pc.binary_join_element_wise(
        strings.cast(pa.large_string()),
        _large_string_scalar(""),
        _large_string_scalar(terminator),
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return (
        terminated.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def substrings(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges of ``data`` as strings. Ranges must be sorted and non-overlapping."""
    offsets = np.append(np.column_stack([starts, ends]).ravel(), len(data))
    with_gaps = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def concat_by_offsets(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the ``strings`` between each pair of consecutive ``offsets``."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, strings), _large_string_scalar("")
    )


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index and the dictionary of distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def code_points(
    strings: pa.Array, terminator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of ``strings``, each followed by ``terminator``, and the string offsets."""
    codes = np.frombuffer(
        to_utf8_buffer(strings, terminator)[0].decode().encode("utf-32-le"), np.int32
    )
    return codes, lengths_to_offsets(
        pc.utf8_length(strings).to_numpy() + len(terminator)
    )


def utf8_sizes(codes: np.ndarray) -> np.ndarray:
    return 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)


def from_code_points(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Decode ranges of ``codes`` as strings. Ranges must be sorted and non-overlapping."""
    byte_offsets = lengths_to_offsets(utf8_sizes(codes))
    return substrings(
        codes.astype(np.int32).tobytes().decode("utf-32-le").encode(),
        byte_offsets[starts],
        byte_offsets[ends],
    )


def _large_string_scalar(text: str) -> pa.Scalar:
    return pa.scalar(text, pa.large_string())


@dataclass(frozen=True)
class Words:
    """Tokenized texts backed by a single UTF-8 buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at ``text_offsets[t]`` and ends with a newline.
    """

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split ``texts`` into words on ``separators``, which must be ASCII and include the newline character."""
        data, text_offsets = to_utf8_buffer(texts, "\n")
        is_word_byte = np.frombuffer(
            data.translate(bytes(code not in separators for code in range(256))), bool
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return cls(data, text_offsets, boundaries[0::2].copy(), boundaries[1::2].copy())

    @property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        return lengths_to_parent_indices(self.counts)

    def strings(self) -> pa.Array:
        return substrings(self.data, self.starts, self.ends)

    def cut(
        self, span_starts: np.ndarray, lengths: np.ndarray | int
    ) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Remove word spans, which may be overlapping and unsorted.

        For each text, returns the removed word count, the merged spans (word positions, end exclusive) and the
        remaining text. Content outside the spans is unchanged.
        """
        offsets = self.offsets
        num_texts = len(self.text_offsets) - 1
        order = np.argsort(span_starts)
        running_max_end = np.maximum.accumulate((span_starts + lengths)[order])
        span_starts = span_starts[order]
        text_indices = np.searchsorted(offsets, span_starts, side="right") - 1

        is_new_span = np.ones(len(span_starts), bool)
        is_new_span[1:] = (span_starts[1:] > running_max_end[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        start = span_starts[is_new_span]
        end = running_max_end[np.roll(is_new_span, -1)]
        text_indices = text_indices[is_new_span]
        spans = pa.StructArray.from_arrays(
            [start - offsets[text_indices], end - offsets[text_indices]],
            ["start", "end"],
        )

        retained_starts = np.sort(
            np.concatenate([self.text_offsets[:-1], self.ends[end - 1]])
        )
        retained_ends = np.sort(
            np.concatenate([self.starts[start], self.text_offsets[1:] - 1])
        )
        remaining = concat_by_offsets(
            substrings(self.data, retained_starts, retained_ends),
            np.searchsorted(retained_starts, self.text_offsets),
        )
        return (
            np.bincount(text_indices, end - start, num_texts).astype(np.int64),
            to_list_array(spans, text_indices, num_texts),
            remaining,
        )
