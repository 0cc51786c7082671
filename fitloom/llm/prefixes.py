"""Prefix signatures of token combinations, for an exact Jaccard similarity join (Wang et al., 2016).

Tokens are sorted from rare to frequent and bucketed into frequency classes. A rare token is a
signature by itself; in class `k`, signatures are combinations of `k` tokens. A candidate with no
common signature can still share `k - 1` tokens of a class, so the prefix is extended until it must
be missing more tokens than the threshold allows. Similar sets therefore always share a signature.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from fitloom.llm.shingles import CountedSet

PROFILE_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("size", pa.int64()),
        ("signatures", pa.list_(pa.int64())),
        ("max_partners", pa.list_(pa.int64())),
        ("holders", pa.list_(pa.int64())),
        ("weights", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for prefix filtering.

    Tokens with a document frequency up to `class_limits[0]` are indexed individually, those up to
    `class_limits[1]` in pairs, and so on.
    """

    threshold: Fraction
    class_limits: Sequence[int]

    def profile(self, doc: CountedSet) -> dict:
        """Build a document's input row for the similarity join, matching `PROFILE_SCHEMA`.

        For each signature, `max_partners` is the size of the largest set that could still meet the threshold
        if that were their first common signature. Tokens that occur in the same documents are interchangeable,
        so they are grouped by the fingerprint of that document set (`holders`), with their count in `weights`.
        This compresses a shared passage to one entry while preserving every intersection size.
        """
        size = len(doc.tokens)
        shared = np.flatnonzero(doc.frequencies > 1)
        shared = shared[
            np.lexsort(
                (doc.tokens[shared], doc.holders[shared], doc.frequencies[shared])
            )
        ]
        classes = 1 + np.searchsorted(self.class_limits, doc.frequencies[shared])
        sorted_tokens = list(
            zip(
                doc.tokens[shared].tolist(),
                classes.tolist(),
                doc.holders[shared].tolist(),
            )
        )

        min_missing = {}
        for n_groups in self._group_counts(size):
            for signature, n_missing in self._signatures(sorted_tokens, size, n_groups):
                min_missing[signature] = min(
                    n_missing, min_missing.get(signature, n_missing)
                )
        overlaps = size - np.fromiter(min_missing.values(), np.int64, len(min_missing))
        numerator, denominator = self.threshold.as_integer_ratio()
        fingerprints, weights = np.unique(doc.holders[shared], return_counts=True)
        return {
            "doc_id": doc.doc_id,
            "size": size,
            "signatures": np.fromiter(min_missing, np.int64, len(min_missing)),
            "max_partners": overlaps * (numerator + denominator) // numerator - size,
            "holders": fingerprints,
            "weights": weights,
        }

    def _signatures(
        self, shared: list[tuple[int, int, int]], size: int, n_groups: int
    ) -> Iterator[tuple[int, int]]:
        """Yield each prefix signature with the number of tokens a candidate must lack if it shares no earlier one.

        Each class is hashed into `n_groups` groups and tokens are combined only within a group, which
        keeps the number of signatures proportional to the set size.
        """
        n_missing = size - len(shared)
        max_missing = size - math.ceil(self.threshold * size)
        seen = defaultdict(list)
        for token, k, fingerprint in shared:
            if n_missing > max_missing:
                return
            k, previous = (
                (k, seen[k, token % n_groups]) if n_groups and k > 1 else (1, [])
            )
            for others in combinations(previous, k - 1):
                yield (fingerprint + sum(others)) % 2**63, n_missing
            n_missing += len(previous) >= k - 1
            previous.append(fingerprint)

    def _group_counts(self, size: int) -> set[int]:
        """Return the group counts for all candidate sizes up to `size`, as a pair matches on the smaller set's count."""
        min_groups = self._groups(math.ceil(self.threshold * size))
        max_groups = self._groups(size)
        return {min_groups} | {
            2**power
            for power in range(min_groups.bit_length(), max_groups.bit_length())
        }

    def _groups(self, size: int) -> int:
        """Return a power-of-two group count whose extended prefix fits in the set, or 0 if no combinations fit."""
        extension_per_group = sum(range(len(self.class_limits) + 1))
        max_groups = math.ceil(self.threshold * size) // max(1, 2 * extension_per_group)
        return 1 << max_groups.bit_length() >> 1
