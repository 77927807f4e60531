"""The scaled forward-backward algorithm for a hidden Markov model (Rabiner 1989), applied to one block of texts.

The recursions are vectorized across all texts in a block, one token position at a time. Long texts are split into
segments so that they don't become stragglers. The product of each segment's step matrices gives the exact state
distributions at the segment boundaries, after which the segments are processed together as independent sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_TOKENS_PER_SEGMENT = 1024
# Tokens whose forward probabilities are in memory at once. Smaller batches don't amortize NumPy's per-call overhead.
_TOKENS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class ExpectedCounts:
    """Expected counts of initial states, state transitions and symbol emissions per state."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


@dataclass(frozen=True)
class _Segments:
    """Consecutive segments of the texts, stored as ranges into their concatenated symbols."""

    symbols: np.ndarray
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray

    @classmethod
    def cut(
        cls, symbols: np.ndarray, lengths: np.ndarray, segment_size: int
    ) -> _Segments:
        counts = -(-lengths // segment_size)
        text_idx = np.repeat(np.arange(len(lengths)), counts)
        offset = (
            np.arange(len(text_idx)) - (np.cumsum(counts) - counts)[text_idx]
        ) * segment_size
        start = (np.cumsum(lengths) - lengths)[text_idx] + offset
        return cls(
            symbols,
            text_idx,
            start,
            np.minimum(lengths[text_idx] - offset, segment_size),
        )

    @property
    def continued(self) -> np.ndarray:
        """Whether each segment is followed by another segment of the same text."""
        return np.append(self.text[1:] == self.text[:-1], False)

    def groups(
        self, indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield the given segments in bounded batches, longest first, with the active segments' symbols per step."""
        indices = indices[np.argsort(-self.length[indices], kind="stable")]
        split_points = (
            np.flatnonzero(
                np.diff(np.cumsum(self.length[indices]) // _TOKENS_PER_BATCH)
            )
            + 1
        )
        for batch in np.split(indices, split_points) if len(indices) else []:
            start, length = self.start[batch], self.length[batch]
            active_counts = np.searchsorted(-length, -np.arange(length[0])).tolist()
            yield batch, [
                self.symbols[start[:count] + step]
                for step, count in enumerate(active_counts)
            ]


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM with initial, transition (one row per source state) and emission (one column per state) probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray
    piece_tokens: int = _TOKENS_PER_SEGMENT

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log of each text's probability, summed over all state paths. Texts must be non-empty."""
        segments = _Segments.cut(symbols, lengths, self.piece_tokens)
        priors, _ = self._at_cuts(segments)
        log_probs = np.zeros(len(segments.text))
        for batch, steps in segments.groups(np.arange(len(log_probs))):
            total = np.zeros(len(batch))
            for _, _, scale in self._forward(priors[batch], steps):
                total[: len(scale)] += np.log(scale)
            log_probs[batch] = total
        return np.bincount(segments.text, log_probs)

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> ExpectedCounts:
        """Compute the expected counts for these texts with the forward-backward algorithm."""
        counts = ExpectedCounts(
            *[
                np.zeros(param.shape)
                for param in (self.start, self.transition, self.emission)
            ]
        )
        segments = _Segments.cut(symbols, lengths, self.piece_tokens)
        priors, backward_messages = self._at_cuts(segments)
        is_last = ~segments.continued
        is_first = ~np.roll(segments.continued, 1)
        for batch, steps in segments.groups(np.arange(len(is_last))):
            predicted = priors[batch]
            messages = backward_messages[batch]
            ends_text = is_last[batch]
            forward = list(self._forward(predicted, steps))
            messages /= (predicted * messages).sum(axis=1, keepdims=True)
            pair_weights = np.zeros_like(self.transition)
            prev_active = 0
            for state_probs, emission_probs, scale in reversed(forward):
                num_active = len(scale)
                # No transition follows a text's last token, so subtract the one counted for it.
                pair_weights += state_probs.T @ messages[:num_active]
                if num_active > prev_active:
                    pair_weights -= (
                        ends_text[prev_active:num_active] @ state_probs[prev_active:]
                    )[:, None]
                backward = messages[:num_active] @ self.transition.T
                prev_active = num_active
                state_probs *= backward
                np.multiply(
                    backward, emission_probs / scale[:, None], out=messages[:num_active]
                )
            counts.start[:] += is_first[batch] @ forward[0][0]
            counts.transition[:] += pair_weights * self.transition
            flat_indices = np.concatenate(steps).astype(np.int64)[:, None] * len(
                self.start
            ) + np.arange(len(self.start))
            posteriors = np.concatenate([state_probs for state_probs, _, _ in forward])
            np.add.at(
                counts.emission.reshape(-1), flat_indices.ravel(), posteriors.ravel()
            )
        return counts

    def _forward(
        self, predicted: np.ndarray, steps: list[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's state distributions, emission probabilities and scales. Updates ``predicted`` in place."""
        ones = np.ones(len(self.start))
        for symbols in steps:
            emission_probs = self.emission.take(symbols, axis=0)
            state_probs = predicted[: len(symbols)] * emission_probs
            scale = state_probs @ ones
            state_probs /= scale[:, None]
            np.matmul(state_probs, self.transition, out=predicted[: len(symbols)])
            yield state_probs, emission_probs, scale

    def _at_cuts(self, segments: _Segments) -> tuple[np.ndarray, np.ndarray]:
        """Return the boundary conditions of each segment.

        These are the distribution of its first state given all earlier tokens, and the backward message: the relative
        likelihood of all later tokens given each possible state just after the segment.
        """
        num_states = len(self.start)
        boundaries = np.flatnonzero(segments.continued)
        products = {}
        for batch, steps in segments.groups(np.union1d(boundaries, boundaries + 1)):
            product = np.tile(np.eye(num_states)[:, :, None], len(batch))
            for symbols in steps:
                active = product[:, :, : len(symbols)]
                scaled_emissions = np.ascontiguousarray(
                    self.emission.take(symbols, axis=0).T
                ) / active[0].sum(axis=0)
                np.matmul(self.transition.T, active * scaled_emissions, out=active)
            products.update(
                zip(batch.tolist(), product.transpose(2, 0, 1), strict=True)
            )
        priors = np.tile(self.start, (len(segments.text), 1))
        backward_messages = np.ones((len(segments.text), num_states))
        for segment in boundaries.tolist():
            next_prior = priors[segment] @ products[segment]
            priors[segment + 1] = next_prior / next_prior.sum()
        for segment in reversed(boundaries.tolist()):
            message = products[segment + 1] @ backward_messages[segment + 1]
            backward_messages[segment] = message / message.sum()
        return priors, backward_messages
