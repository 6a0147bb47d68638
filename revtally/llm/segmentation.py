"""SentencePiece encoding and decoding, with sampled segmentations for subword regularization."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from revtally.llm.arrays import (
    as_binary,
    enumerate_runs,
    counts_to_offsets,
    make_struct_array,
)
from revtally.llm.frames import (
    make_batched_udf,
    quoted_col,
    text_of,
    with_struct_fields,
)
from revtally.llm.gumbel_search import sample_paths
from revtally.llm.lattice import Lattice
from revtally.llm.vocabularies import PieceVocabulary

_ENCODING_SCHEMA = (
    "segmentations array<struct<piece_ids: array<int>, log_prob: double, log_inclusion: double>>, "
    "round_trip boolean"
)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    key_col: str = "doc_id",
    text_col: str = "text",
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add ``segmentations`` of each full text, sampled without replacement, and ``round_trip``.

    A segmentation's probability is proportional to the product of its piece probabilities raised to
    the power ``alpha``. Each sample has ``piece_ids``, ``log_prob`` and ``log_inclusion``; weighting
    samples by ``exp(log_prob - log_inclusion)`` gives unbiased estimates over all segmentations.
    Samples are distinct and in draw order. A text with fewer than ``samples`` segmentations returns
    all of them, and a null or empty text returns a single empty segmentation.

    Texts are not normalized, and out-of-vocabulary characters use byte fallback. ``round_trip`` is
    true if every sample decodes to the original text. Sampling is deterministic given ``seed`` and
    the row's key and text, so duplicate rows get identical results. Null is a valid key.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("at least one sample is needed, and alpha can't be negative")
    encode = make_batched_udf(
        partial(_encode_batch, vocabulary, samples, alpha), _ENCODING_SCHEMA
    )
    row_seed = xxhash64(lit(seed), quoted_col(key_col).cast("string"))
    return with_struct_fields(docs, encode(text_of(text_col), row_seed))


def decode_pieces(piece_ids: Column, vocabulary: PieceVocabulary) -> Column:
    """Decode an array of piece ids to text. A null array decodes to null.

    Control pieces decode to an empty string, null or out-of-range ids map to the unknown piece, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(vocabulary.spellings)), ids, vocabulary.unknown_id
        )
        offsets = counts_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = [
            text.decode(errors="replace") for text in _spell(vocabulary, ids, offsets)
        ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    return make_batched_udf(decode, "string")(piece_ids)


def _spell(
    vocabulary: PieceVocabulary, ids: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    _, piece_offsets, data = vocabulary.spellings.take(ids).buffers()
    bounds = np.frombuffer(piece_offsets, np.int64, len(ids) + 1)[offsets].tolist()
    texts = (data[start:end].to_pybytes() for start, end in zip(bounds, bounds[1:]))
    return [text.removeprefix(vocabulary.prefix) for text in texts]


def _encode_batch(
    vocabulary: PieceVocabulary,
    samples: int,
    alpha: float,
    texts: pa.Array,
    seeds: pa.Array,
) -> pa.Array:
    lattice = Lattice(texts, vocabulary, alpha)
    samples_by_text = sample_paths(
        lattice, seeds.to_numpy().view(np.uint64).tolist(), samples
    )
    counts = np.array([len(text_samples) for text_samples in samples_by_text])
    paths, log_probs, log_inclusions = zip(
        *(sample for text_samples in samples_by_text for sample in text_samples)
    )
    ids = lattice.piece.take(np.concatenate(paths))
    offsets = counts_to_offsets(list(map(len, paths)))
    decoded = pa.array(_spell(vocabulary, ids, offsets), pa.large_binary())
    matches_input = pc.equal(decoded, as_binary(texts).take(enumerate_runs(counts)[0]))
    segmentations = make_struct_array(
        piece_ids=pa.ListArray.from_arrays(offsets, ids),
        log_prob=np.array(log_probs),
        log_inclusion=np.array(log_inclusions),
    )
    return make_struct_array(
        segmentations=pa.ListArray.from_arrays(
            counts_to_offsets(counts), segmentations
        ),
        round_trip=np.logical_and.reduceat(
            np.asarray(matches_input), counts_to_offsets(counts)[:-1]
        ),
    )
