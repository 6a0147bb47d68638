"""NumPy helpers for processing Arrow batches on executors."""

from codecs import iterdecode
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = " \t\n\v\f\r"

# Approximate chunk size for processing very long texts.
TEXT_CHUNK_BYTES = 2**18

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_batch(
    batch: pa.RecordBatch, max_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices within both limits. An oversized row gets its own slice."""
    if len(batch) > 1 and (len(batch) > max_rows or batch.nbytes > max_bytes):
        midpoint = len(batch) // 2
        yield from slice_batch(batch[:midpoint], max_bytes, max_rows)
        yield from slice_batch(batch[midpoint:], max_bytes, max_rows)
    elif len(batch):
        yield batch


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split a single text at character boundaries, yielding one array per non-empty chunk.

    An array of multiple texts is yielded unchanged, since ``slice_batch`` only groups short texts.
    """
    if len(texts) > 1:
        yield texts
        return
    data = memoryview(as_binary(texts)[0].as_buffer())
    byte_chunks = (
        data[offset : offset + chunk_bytes]
        for offset in range(0, len(data), chunk_bytes)
    )
    for chunk in iterdecode(byte_chunks, "utf-8", errors="replace"):
        yield pa.array([chunk])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_binary(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_to_bytes(
    texts: pa.Array, prefix: bytes = b"", suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``prefix`` and ``suffix``; return the concatenated bytes and offsets."""
    prefix_scalar, suffix_scalar, separator = (
        pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
    )
    joined = pc.binary_join_element_wise(
        prefix_scalar, as_binary(texts), suffix_scalar, separator
    )
    _, offsets, data = joined.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(joined) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def classify_characters(
    texts: pa.Array, classify: Callable[[str], int], padding: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class and text index of every character in the padded texts.

    ``classify`` is called once per distinct character.
    """
    padded = [
        padding + text.decode(errors="replace") + padding
        for text in as_binary(texts).to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    classes = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(classes)
    classes[distinct_code_points] = [
        classify(chr(code_point)) for code_point in distinct_code_points.tolist()
    ]
    return classes[code_points], np.repeat(
        np.arange(len(padded)), [len(text) for text in padded]
    )


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of texts split into words on ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``text_starts[t]``, is
    followed by one space, and contains the words from ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes | None = None) -> Self:
        """Tokenize the texts, first mapping their bytes through ``translation_table`` if given."""
        data, text_starts = flatten_to_bytes(texts, suffix=b" ")
        if translation_table:
            data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def passage(self, start: int, end: int) -> bytes:
        """Return the bytes of the words in ``[start, end)``, including whitespace between them."""
        return self.data[self.starts[start] : self.ends[end - 1]].tobytes()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            num_bytes = np.minimum(ends - starts, 8).astype(np.uint64)
            return mix64(blocks[starts] << (64 - 8 * num_bytes)) + num_bytes

        hashes = hash_blocks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        word_idx, block_idx = enumerate_runs(
            (self.ends[long_words] - self.starts[long_words] - 1) // 8
        )
        word_idx = long_words[word_idx]
        block_idx = block_idx + 1
        tail_hashes = hash_blocks(
            self.starts[word_idx] + 8 * block_idx, self.ends[word_idx]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(tail_hashes + block_idx.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(hashes)
