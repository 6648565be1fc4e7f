"""Match keyword rules against a batch of texts in a single pass, regardless of the number of rules."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each batch is searched as one concatenated string. Keywords are lowercase, so no match can span this separator.
_TEXT_SEPARATOR = "A"
_MAX_MATCHES_IN_MEMORY = 1 << 18


class KeywordAutomaton(NamedTuple):
    """An Aho-Corasick automaton over the lowercase keywords of ``rules``, which are ordered highest priority first.

    Rules are identified by their rank in that order. For each keyword's accepting state, ``ranks`` lists its rules and
    ``best`` holds the top one for debits and for credits, so classifying a text is O(text length + number of matches).
    """

    rules: pa.StructArray
    keywords: ahocorasick.Automaton
    ranks: pa.ListArray
    best: np.ndarray

    @classmethod
    def of(cls, rules: pa.StructArray) -> "KeywordAutomaton":
        """Build the automaton from ``rules``. Time and memory scale with the total keyword length."""
        requires_credit = rules.field("requires_credit").to_pylist()
        ranks_by_keyword = defaultdict(list)
        for rank, keyword in enumerate(rules.field("keyword").to_pylist()):
            ranks_by_keyword[keyword].append(rank)
        automaton = ahocorasick.Automaton()
        best_ranks = np.empty((len(ranks_by_keyword), 2), np.int32)
        for state, (keyword, ranks) in enumerate(ranks_by_keyword.items()):
            automaton.add_word(keyword, state)
            best_ranks[state] = (
                next((rank for rank in ranks if not requires_credit[rank]), len(rules)),
                ranks[0],
            )
        automaton.make_automaton()
        return cls(
            rules,
            automaton,
            pa.array(list(ranks_by_keyword.values()), pa.list_(pa.int32())),
            best_ranks,
        )

    def _hits(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and accepting states of all keyword matches, in chunks of bounded size."""
        if not len(self.rules):
            return
        end_offsets = np.cumsum(pc.utf8_length(texts).to_numpy() + len(_TEXT_SEPARATOR))
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string())),
            _TEXT_SEPARATOR,
        )
        match_iter = self.keywords.iter(joined[0].as_py())
        while len(
            chunk := np.fromiter(
                chain.from_iterable(islice(match_iter, _MAX_MATCHES_IN_MEMORY)),
                np.int64,
            )
        ):
            yield np.searchsorted(end_offsets, chunk[0::2], "right"), chunk[1::2]

    def winners(self, texts: pa.Array, is_credit: np.ndarray) -> np.ndarray:
        """Return the rank of each text's highest-priority matching rule, or the number of rules if none matches."""
        best_ranks = np.full(len(texts), len(self.rules), np.int32)
        for text_idx, state in self._hits(texts):
            np.minimum.at(
                best_ranks, text_idx, self.best[state, is_credit[text_idx].astype(int)]
            )
        return best_ranks

    def matches(self, texts: pa.Array, is_credit: np.ndarray) -> pa.ListArray:
        """Return all matching rules for each text, highest priority first."""
        pairs = np.zeros(0, np.int64)
        requires_credit = np.asarray(self.rules.field("requires_credit"))
        for text_idx, state in self._hits(texts):
            ranks = self.ranks.take(state)
            text_idx = text_idx[pc.list_parent_indices(ranks).to_numpy()]
            rank = ranks.flatten().to_numpy()
            pairs = np.union1d(
                pairs,
                (text_idx << 32 | rank)[is_credit[text_idx] | ~requires_credit[rank]],
            )
        offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), self.rules.take(pairs.astype(np.int32))
        )
