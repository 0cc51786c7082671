"""Batched decoding of the most probable state sequences of a hidden Markov model (Viterbi, 1967)."""

from __future__ import annotations

from itertools import batched

import numpy as np

from fitloom.solvers.sparse_rows import SparseRows

# Approximate limit on the number of scores held in memory, regardless of sequence length or state count.
_MAX_CELLS = 2**20


class TransitionModel:
    """Transition probabilities among `num_states` states, with add-one (Laplace) smoothing.

    `previous`, `state` and `counts` list the observed transitions, with -1 as the start state. Only those
    cost time and memory, because all unseen transitions from a given state are equally likely.
    """

    def __init__(
        self,
        num_states: int,
        previous: np.ndarray,
        state: np.ndarray,
        counts: np.ndarray,
    ):
        totals = np.bincount(previous + 1, counts, num_states + 1) + num_states
        is_initial = previous < 0
        self.num_states = num_states
        self._opening = np.log(
            (np.bincount(state[is_initial], counts[is_initial], num_states) + 1)
            / totals[0]
        )
        self._unseen = -np.log(totals[1:])

        # Give every state a sentinel predecessor that represents the best source for an unseen transition.
        targets = np.r_[state[~is_initial], np.arange(num_states)]
        sources = np.r_[previous[~is_initial], np.full(num_states, num_states)]
        order = np.argsort(targets)
        log_counts = np.log1p(np.r_[counts[~is_initial], np.zeros(num_states)])
        self._entries = SparseRows(
            np.r_[0, np.cumsum(np.bincount(targets))], sources[order], log_counts[order]
        )

    def best_paths(
        self,
        offsets: np.ndarray,
        emission_base: np.ndarray,
        emission_deltas: SparseRows,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the decoded state of each observation and the log-probability of each sequence's best path.

        Sequence `i` spans observations `offsets[i]:offsets[i + 1]` and must not be empty. An observation's emission
        log-probability in each state is `emission_base` plus its row of `emission_deltas`.
        """
        lengths = np.diff(offsets)
        states = np.zeros(offsets[-1], np.intp)
        log_probs = np.zeros(len(lengths))
        for batch in map(
            np.array,
            batched(
                np.argsort(-lengths), max(1, _MAX_CELLS // len(self._entries.values))
            ),
        ):
            log_probs[batch] = self._decode(
                offsets[batch], lengths[batch], emission_base, emission_deltas, states
            )
        return states, log_probs

    def _decode(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        emission_base: np.ndarray,
        emission_deltas: SparseRows,
        states: np.ndarray,
    ) -> np.ndarray:
        """Decode sequences sorted by descending length into `states` and return their path log-probabilities.

        Scores are held for one chunk of steps at a time and recomputed from checkpoints during backtracking.
        """

        def compute_scores(
            steps: np.ndarray, prev_scores: np.ndarray | None
        ) -> list[np.ndarray]:
            is_active = steps[:, None] < lengths
            emissions = emission_base + emission_deltas.dense(
                (steps[:, None] + starts)[is_active], self.num_states
            )
            step_scores = np.split(emissions, np.cumsum(is_active.sum(axis=1))[:-1])
            for scores in step_scores:
                scores += (
                    self._opening
                    if prev_scores is None
                    else self._best_arrivals(prev_scores[: len(scores)])
                )
                prev_scores = scores
            return step_scores

        chunk_size = max(1, _MAX_CELLS // (len(starts) * self.num_states))
        chunks = np.split(
            np.arange(lengths[0]), range(chunk_size, lengths[0], chunk_size)
        )
        checkpoints = [None]
        for steps in chunks[:-1]:
            checkpoints.append(compute_scores(steps, checkpoints[-1])[-1].copy())

        log_probs = np.zeros(len(starts))
        best_states = np.zeros(0, np.intp)
        for steps, prev_scores in zip(reversed(chunks), reversed(checkpoints)):
            for step, scores in zip(
                reversed(steps), reversed(compute_scores(steps, prev_scores))
            ):
                log_probs[len(best_states) : len(scores)] = scores[
                    len(best_states) :
                ].max(axis=1)
                scores[: len(best_states)] += (
                    self._unseen
                    + self._entries.dense(best_states, self.num_states + 1)[:, :-1]
                )
                states[starts[: len(scores)] + step] = best_states = scores.argmax(
                    axis=1
                )
        return log_probs

    def _best_arrivals(self, scores: np.ndarray) -> np.ndarray:
        source_scores = scores + self._unseen
        source_scores = np.column_stack([source_scores, source_scores.max(axis=1)])
        offsets, sources, log_counts = self._entries
        return np.maximum.reduceat(
            source_scores.take(sources, axis=1) + log_counts, offsets[:-1], axis=1
        )
