"""Segmentation lattice for tokenizing a batch of texts with a subword vocabulary."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from revtally.llm.arrays import (
    GOLDEN_GAMMA,
    enumerate_runs,
    flatten_to_bytes,
    mix64,
    counts_to_offsets,
)
from revtally.llm.vocabularies import PieceVocabulary

# Longer runs without a space are split into several words at character boundaries.
MAX_WORD_BYTES = 512

# Safe as a sentinel: this byte never occurs in valid UTF-8, so no piece contains it.
_END_OF_WORD = b"\xff"

# The multiplier and increment of Knuth's 64-bit linear congruential generator.
_LCG_PARAMS = np.uint64(6364136223846793005), np.uint64(1442695040888963407)


class Lattice:
    """A DAG of segmentations, where a path has probability ``exp(alpha * sum(log_probs)) / Z``.

    Pieces never cross word boundaries, so a text's lattice is the concatenation of its words'
    lattices. Each distinct word is built once, and traversal is vectorized across all words.

    A node is a byte position in a distinct word. Nodes are ordered by distance to the end of the
    word, so terminal nodes come first. ``piece`` and ``log_prob`` are indexed by edge and hold its
    piece id and its log transition probability, marginalized over all possible continuations.
    """

    def __init__(self, texts: pa.Array, vocabulary: PieceVocabulary, alpha: float):
        words, self._first_word = _split_words(texts, vocabulary.prefix)
        data, offsets = flatten_to_bytes(words.dictionary, suffix=_END_OF_WORD)
        dist_to_end = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(
            len(data)
        )
        node_to_pos = np.argsort(dist_to_end.astype(np.uint16), kind="stable")
        pos_to_node = np.empty(len(data), np.int32)
        pos_to_node[node_to_pos] = np.arange(len(data))
        self._ends = len(words.dictionary)
        self._entry = pos_to_node[offsets[:-1]][words.indices.to_numpy()]
        self._add_edges(vocabulary, data, node_to_pos, pos_to_node)
        self._weigh_edges(
            alpha * vocabulary.log_probs, counts_to_offsets(np.bincount(dist_to_end))
        )

    def siblings(self, edge: int) -> list[int]:
        """Return the other outgoing edges of this edge's source node."""
        node = self._first_edge.searchsorted(edge, "right")
        start, end = self._first_edge[node - 1 : node + 1].tolist()
        return [other for other in range(start, end) if other != edge]

    def complete(
        self, rows: Sequence[int], prefixes: Sequence[np.ndarray], seeds: Sequence[int]
    ) -> list[np.ndarray]:
        """Sample the remainder of each row's path, given a prefix of edges."""
        words_done = [
            np.count_nonzero(self._target[prefix[:-1]] < self._ends)
            for prefix in prefixes
        ]
        first_word = self._first_word[0][rows] + words_done
        word_counts = self._first_word[1][rows] - first_word
        path_idx, word_idx = enumerate_runs(word_counts)
        nodes = self._entry[first_word[path_idx] + word_idx]
        word_offsets = counts_to_offsets(word_counts)
        for start, prefix in zip(word_offsets, prefixes):
            if len(prefix):
                nodes[start] = self._target[prefix[-1]]
        rng_states = mix64(
            np.array(seeds, np.uint64)[path_idx]
            + word_idx.astype(np.uint64) * GOLDEN_GAMMA
        )
        edges, edge_offsets = self._walk(nodes, rng_states)
        return np.split(edges, edge_offsets[word_offsets[1:-1]])

    def _add_edges(
        self,
        vocabulary: PieceVocabulary,
        data: np.ndarray,
        node_to_pos: np.ndarray,
        pos_to_node: np.ndarray,
    ) -> None:
        """Build edges by searching the trie from all nodes at once, with byte fallback on no match."""
        trie, edge_batches = vocabulary.trie, []
        degree = np.zeros(len(data), np.int16)
        node = np.arange(len(data))
        pos = node_to_pos
        state = np.zeros(len(data), int)
        while len(node):
            next_state = trie.base.take(state) + data.take(pos)
            active = np.flatnonzero(trie.parent.take(next_state) == state)
            node = node.take(active)
            pos = pos.take(active) + 1
            state = next_state.take(active)
            piece = trie.piece.take(state)
            matched = np.flatnonzero(piece >= 0)
            source = node.take(matched)
            degree[source] = rank = degree.take(source) + 1
            edge_batches.append(
                (source, rank, piece.take(matched), pos_to_node.take(pos.take(matched)))
            )
        unmatched = np.flatnonzero(degree[self._ends :] == 0) + self._ends
        degree[unmatched] = 1
        edge_batches.append(
            (
                unmatched,
                1,
                vocabulary.byte_ids[data[node_to_pos[unmatched]]],
                pos_to_node[node_to_pos[unmatched] + 1],
            )
        )

        # Store each node's longest piece first, since it is the most likely to be sampled.
        self._first_edge = counts_to_offsets(degree)
        self.piece, self._target = np.empty((2, self._first_edge[-1]), np.int32)
        for source, rank, piece, target in edge_batches:
            edge = self._first_edge[1:].take(source) - rank
            self.piece[edge], self._target[edge] = piece, target

    def _weigh_edges(self, weights: np.ndarray, level_offsets: np.ndarray) -> None:
        """Compute transition probabilities with the backward algorithm, starting at terminal nodes."""
        self.log_prob = weights.take(self.piece)
        log_beta = np.zeros(len(self._first_edge) - 1)
        for start, end in zip(level_offsets[1:-1], level_offsets[2:], strict=True):
            bounds = self._first_edge[start : end + 1]
            edges = slice(bounds[0], bounds[-1])
            edge_scores = self.log_prob[edges] + log_beta.take(self._target[edges])
            log_beta[start:end] = np.logaddexp.reduceat(
                edge_scores, bounds[:-1] - bounds[0]
            )
            self.log_prob[edges] = edge_scores - np.repeat(
                log_beta[start:end], np.diff(bounds)
            )
        # Each node's last edge absorbs floating-point error, so a draw always selects an edge.
        self._share = np.exp(self.log_prob)
        self._share[self._first_edge[self._ends + 1 :] - 1] = np.inf

    def _walk(
        self, nodes: np.ndarray, rng_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to the end of its word. Return the ordered edges and offsets."""
        steps = []
        lengths = np.zeros(len(nodes), np.int16)
        words = np.arange(len(nodes))
        while len(active := np.flatnonzero(nodes >= self._ends)):
            words = words.take(active)
            rng_states = rng_states.take(active) * _LCG_PARAMS[0] + _LCG_PARAMS[1]
            edges = self._first_edge.take(nodes.take(active))
            draws = (rng_states >> 11) * 2.0**-53 - self._share.take(edges)
            pending = np.flatnonzero(draws >= 0)
            while len(pending):
                edges[pending] += 1
                draws[pending] -= self._share.take(edges[pending])
                pending = pending[draws[pending] >= 0]
            steps.append((words, edges))
            lengths[words] = len(steps)
            nodes = self._target.take(edges)
        offsets = counts_to_offsets(lengths)
        path = np.empty(offsets[-1], int)
        for step, (words, edges) in enumerate(steps):
            path[offsets.take(words) + step] = edges
        return path, offsets


def _split_words(
    texts: pa.Array, prefix: bytes
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words, including their leading spaces, and each text's range of word indices."""
    data, offsets = flatten_to_bytes(texts, prefix=prefix)
    is_space = data == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)

    word_idx, chunk_idx = enumerate_runs((np.diff(word_offsets) - 1) // MAX_WORD_BYTES)
    split_offsets = word_offsets[word_idx] + (chunk_idx + 1) * MAX_WORD_BYTES
    for _ in range(3):
        split_offsets -= data[split_offsets] & 0xC0 == 0x80
    word_offsets = np.insert(word_offsets, word_idx + 1, split_offsets)

    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    bounds = np.searchsorted(word_offsets, offsets)
    ends = np.where(np.diff(offsets) > len(prefix), bounds[1:], bounds[:-1])
    return words.dictionary_encode(), np.stack([bounds[:-1], ends])
