"""Loaders for public tokenizer vocabularies, which are read once and serialized with the tasks."""

import base64
import os
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
from sentencepiece import SentencePieceProcessor

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization regex that byte-level BPE rank files expect to be applied before merging.
_BPE_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class PieceTrie:
    """A double-array trie over the bytes of each piece.

    Byte ``b`` transitions from state ``s`` to ``base[s] + b`` if that state's ``parent`` is ``s``.
    State 0 is the root, and ``piece`` holds the id of the piece ending at each state, or -1.
    """

    base: np.ndarray
    parent: np.ndarray
    piece: np.ndarray

    @classmethod
    def of(cls, piece_ids: dict[bytes, int]) -> Self:
        """Build a trie from a mapping of piece bytes to ids."""
        transitions = defaultdict(set)
        for token in piece_ids:
            for length, byte in enumerate(token):
                transitions[token[:length]].add(byte)
        size = (
            sum(
                max(next_bytes) - min(next_bytes) + 1
                for next_bytes in transitions.values()
            )
            + 2 * 256
        )
        base = np.zeros(size, int)
        parent = np.full(size, -1)
        piece = np.full(size, -1, np.int32)
        states, next_free = {b"": 0}, 256
        for prefix, next_bytes in sorted(transitions.items()):
            base[states[prefix]] = offset = next_free - min(next_bytes)
            next_free = offset + max(next_bytes) + 1
            for byte in next_bytes:
                states[prefix + bytes([byte])] = offset + byte
                parent[offset + byte] = states[prefix]
        piece[[states[token] for token in piece_ids]] = list(piece_ids.values())
        return cls(base, parent, piece)


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece model as arrays of piece bytes and log-probabilities, indexed by piece id."""

    spellings: pa.LargeBinaryArray
    log_probs: np.ndarray
    trie: PieceTrie
    byte_ids: np.ndarray
    unknown_id: int
    prefix: bytes

    @classmethod
    def load(cls, model_file: str | None = None) -> Self:
        """Load a model, which must have byte fallback and no pieces that cross word boundaries.

        A unigram model's scores are log-probabilities. A BPE model has only merge ranks, so its
        piece probabilities are derived from those ranks using Zipf's law.
        """
        model = SentencePieceProcessor(
            model_proto=_read_tokenizer_file(model_file, "piece_bpe_32k.model")
        )
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        piece_bytes = [b""] * len(model)
        normal_pieces = {}
        for byte, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        piece_bytes[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for piece_id in range(len(model)):
            if not (
                piece_bytes[piece_id]
                or model.is_control(piece_id)
                or model.is_unused(piece_id)
            ):
                piece_bytes[piece_id] = (
                    model.id_to_piece(piece_id).replace("▁", " ").encode()
                )
                normal_pieces[piece_bytes[piece_id]] = piece_id
        if model.unk_id() in byte_ids or any(
            b" " in piece.lstrip(b" ") for piece in normal_pieces
        ):
            raise ValueError("the model must have byte fallback and split at spaces")

        log_probs = np.array(model.get_score(list(range(len(model)))))
        if (log_probs == np.rint(log_probs)).all():
            zipf = 1 / np.arange(1, len(normal_pieces) + 1)
            log_probs[:] = np.log(zipf[-1] / zipf.sum())
            log_probs[list(normal_pieces.values())] = np.log(zipf / zipf.sum())
        prefix = b" " if model.normalize("a").startswith("▁") else b""
        piece_array = pa.array(piece_bytes, pa.large_binary())
        return cls(
            piece_array,
            log_probs,
            PieceTrie.of(normal_pieces),
            byte_ids,
            model.unk_id(),
            prefix,
        )


def load_byte_bpe(rank_file: str | None = None) -> tiktoken.Encoding:
    """Load a byte-level BPE tokenizer, without special tokens, from base64 token and rank lines."""
    lines = map(
        bytes.split,
        _read_tokenizer_file(rank_file, "byte_bpe_50k.tiktoken").splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=_BPE_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    if not path and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise FileNotFoundError(
            f"name a file, or set {TOKENIZER_DIR_ENV_VAR} to find {default_name}"
        )
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()
