"""Word-level Relative Lempel-Ziv (RLZ) parsing of a passage against one reference block.

See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv Compression of Genomes" (2010).
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import cached_property
from itertools import count, repeat
from os.path import commonprefix

from revtally.llm.arrays import merge_spans

_LITERAL = "\0"


class ReferenceBlock:
    """A sorted suffix index over a block, with each distinct word encoded as one character."""

    def __init__(self, text: bytes):
        words = text.split()
        self._symbols = dict(zip(dict.fromkeys(words), map(chr, count(1))))
        self._spelt = self._spell(words)

    @cached_property
    def _suffixes(self) -> list[str]:
        return sorted(self._spelt[start:] for start in range(len(self._spelt)))

    def duplicate_spans(self, passage: bytes, min_words: int) -> list[tuple[int, int]]:
        """Return the passage's word spans covered by ``min_words``-grams that occur in the block.

        Any factor of at least ``min_words`` words is a match. The greedy parse can split a match
        across factors, so n-grams that cross a factor boundary are looked up as well.
        """
        spans, offset = [], 0
        # Words missing from the block are literals, which no factor or matching n-gram can cross.
        for segment in self._spell(passage.split()).split(_LITERAL):
            if len(segment) >= min_words:
                matches = self._matches(segment, min_words)
                spans += [(offset + start, offset + end) for start, end in matches]
            offset += len(segment) + 1
        return merge_spans(spans)

    def _spell(self, words: list[bytes]) -> str:
        return "".join(map(self._symbols.get, words, repeat(_LITERAL)))

    def _matches(self, segment: str, min_words: int) -> Iterator[tuple[int, int]]:
        last_ngram_start = len(segment) - min_words
        for start, end in self._factors(segment):
            if end - start >= min_words:
                yield start, end
            for ngram_start in range(
                max(start, end - min_words) + 1, min(end, last_ngram_start + 1)
            ):
                if self._holds(segment[ngram_start : ngram_start + min_words]):
                    yield ngram_start, ngram_start + min_words

    def _factors(self, segment: str) -> Iterator[tuple[int, int]]:
        """Factorize greedily by repeatedly taking the longest prefix that occurs in the block."""
        start = 0
        while remainder := segment[start:]:
            # Fast path: most segments are a single factor, which avoids sorting the suffixes.
            length = (
                len(remainder)
                if remainder in self._spelt
                else self._longest_prefix(remainder)
            )
            yield start, start + length
            start += length

    def _longest_prefix(self, query: str) -> int:
        index = bisect_left(self._suffixes, query)
        neighbors = self._suffixes[max(index - 1, 0) : index + 1]
        return max(len(commonprefix([query, suffix])) for suffix in neighbors)

    def _holds(self, ngram: str) -> bool:
        index = bisect_left(self._suffixes, ngram)
        return index < len(self._suffixes) and self._suffixes[index].startswith(ngram)
