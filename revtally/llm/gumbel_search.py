"""Sample lattice paths without replacement using A* search on Gumbel-perturbed scores.

Adding Gumbel noise to every path's log-probability and taking the top k samples k distinct paths.
The noise is sampled top-down: a set of paths has the priority of its best member. When the set is
split, one subset inherits that priority and the others draw theirs from a Gumbel distribution
truncated at it. The lattice provides exact prefix probabilities, so the search finds paths in
priority order without exploring dead ends. See Maddison, Tarlow and Minka, "A* Sampling" (2014),
and Kool, van Hoof and Welling, "Stochastic Beams and Where to Find Them" (2019).
"""

import math
from heapq import heappop, heappush
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np

from revtally.llm.lattice import Lattice


class SampledPath(NamedTuple):
    """A sampled path with its log-probability and log inclusion probability."""

    edges: np.ndarray
    log_prob: float
    log_inclusion: float


def sample_paths(
    lattice: Lattice, seeds: list[int], num_samples: int
) -> list[list[SampledPath]]:
    """Sample paths for every text in the lattice, in lockstep so path completion is batched."""
    searches = [_SearchState(lattice, seed) for seed in seeds]
    for _ in range(num_samples):
        active_rows = [row for row, search in enumerate(searches) if search.has_more()]
        if not active_rows:
            break
        prefixes, suffix_seeds = zip(
            *(searches[row].best_prefix() for row in active_rows), strict=True
        )
        for row, prefix, suffix in zip(
            active_rows, prefixes, lattice.complete(active_rows, prefixes, suffix_seeds)
        ):
            searches[row].accept(prefix, suffix)
    return [search.samples() for search in searches]


class _AlternativePaths(NamedTuple):
    """All other paths that share at least their first ``depth`` edges with a sampled path.

    ``log_rest[i]`` is the log-probability of the sampled path's suffix starting at edge ``i``.
    """

    path: np.ndarray
    log_rest: np.ndarray
    depth: int

    def log_prefix(self) -> float:
        return self.log_rest.item(0) - self.log_rest.item(self.depth)

    def log_prob(self) -> float:
        diverge_prob = -math.expm1(self.log_rest.item(self.depth))
        return (
            self.log_prefix() + math.log(diverge_prob)
            if diverge_prob > 0
            else -math.inf
        )


class _SearchState:
    """The A* search state for one text.

    Each priority queue entry is either a prefix, representing all paths that start with it, or an
    ``_AlternativePaths``.
    """

    def __init__(self, lattice: Lattice, seed: int):
        self._lattice = lattice
        self._random = Random(seed)
        self._order = count()
        self._agenda: list[tuple[float, int, np.ndarray | _AlternativePaths]] = []
        self._found: list[tuple[np.ndarray, float]] = []
        self._priority = math.inf
        self._push(np.zeros(0, int), self._perturb(0.0))

    def has_more(self) -> bool:
        return bool(self._agenda)

    def best_prefix(self) -> tuple[np.ndarray, int]:
        """Pop the prefix of the next path and return it with a seed for sampling its suffix.

        Past the prefix, A* would always follow the child that inherits the priority, which is
        equivalent to ordinary sampling.
        """
        while True:
            neg_priority, _, entry = heappop(self._agenda)
            self._priority = -neg_priority
            if not isinstance(entry, _AlternativePaths):
                return entry, self._random.getrandbits(64)
            self._expand(entry)

    def accept(self, prefix: np.ndarray, suffix: np.ndarray) -> None:
        path = np.concatenate([prefix, suffix])
        suffix_log_probs = np.zeros(len(path) + 1)
        suffix_log_probs[:-1] = self._lattice.log_prob.take(path)[::-1].cumsum()[::-1]
        self._found.append((path, suffix_log_probs.item(0)))
        alternatives = _AlternativePaths(path, suffix_log_probs, len(prefix))
        self._push(alternatives, self._perturb(alternatives.log_prob()))

    def samples(self) -> list[SampledPath]:
        """Return the sampled paths with their log inclusion probabilities.

        A path is included when its perturbed score exceeds the highest priority left in the queue.
        """
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            SampledPath(path, score, _log_gumbel_survival(score - threshold))
            for path, score in self._found
        ]

    def _expand(self, alternatives: _AlternativePaths) -> None:
        """Split into one subset per sibling of the current edge, plus paths that diverge later."""
        path, _, depth = alternatives
        siblings = self._lattice.siblings(path.item(depth))
        remaining = alternatives._replace(depth=depth + 1)
        subsets = [remaining, *(np.append(path[:depth], edge) for edge in siblings)]
        log_probs = [remaining.log_prob()]
        log_probs += [
            alternatives.log_prefix() + self._lattice.log_prob.item(edge)
            for edge in siblings
        ]
        best_idx = max(range(len(subsets)), key=lambda i: log_probs[i] + self._gumbel())
        for i, log_prob in enumerate(log_probs):
            self._push(
                subsets[i], self._priority if i == best_idx else self._perturb(log_prob)
            )

    def _push(self, entry: np.ndarray | _AlternativePaths, priority: float) -> None:
        if priority > -math.inf:
            heappush(self._agenda, (-priority, next(self._order), entry))

    def _gumbel(self) -> float:
        return -math.log(-math.log((self._random.getrandbits(52) + 0.5) * 2.0**-52))

    def _perturb(self, log_prob: float) -> float:
        """Sample a Gumbel with location ``log_prob``, truncated above at the current priority."""
        low, high = sorted((log_prob + self._gumbel(), self._priority))
        return low - math.log1p(math.exp(low - high))


def _log_gumbel_survival(margin: float) -> float:
    """Compute ``log(1 - exp(-exp(margin)))``, approximated by ``margin`` when very negative."""
    return margin if margin < -40 else math.log(-math.expm1(-math.exp(min(margin, 40))))
