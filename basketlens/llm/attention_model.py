"""A small causal self-attention model over subword ids, trained and run in numpy."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

PAD = 0  # input row of places before the start of a text
_MOST = np.float32(60)  # scores are held within plus and minus this, so that no sum runs over
_AT_ONCE = 256  # windows, so that their numbers stay in the processor's cache
_PART = 1 << 15  # parameters that a gradient step changes at once, for the same reason


def windows(inputs: np.ndarray, targets: np.ndarray, starts: np.ndarray, context: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over texts that lie one behind the other from ``starts`` on.

    Each window has ``context`` earlier places of its text (padded at the front), which are
    only looked at, and the next ``step`` places, each of which is in one window only. Returns
    the inputs of each window and the targets, -1 behind the end of a text.
    """
    lengths = np.diff(np.append(starts, len(inputs)))
    count = -(-lengths // step)
    first = np.repeat(starts, count) + step * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
    at = first[:, None] + np.arange(-context, step)
    inside = (at >= np.repeat(starts, count)[:, None]) & (at < np.repeat(starts + lengths, count)[:, None])
    at = np.where(inside, at, 0)
    return np.where(inside, inputs[at], PAD), np.where(inside, targets[at], -1)[:, context:]


@dataclass
class AttentionModel:
    """One layer of causal self-attention, a hidden layer, and a softmax over classes of ids.

    ``asks``, ``keys``, ``values`` and ``own`` have a row for each input; ``distance`` is added
    to the attention that a place pays to the one so many places before it. The chance of an
    id is the chance of its class times the id's share of the class.

    The chance of a class is that of its group times its chance among the group's classes, so a
    place costs two short softmaxes and not one over all classes. Groups are runs of about as
    many classes as there are groups. ``out`` and ``bias`` have a column for each group, then
    one for each class.
    """

    asks: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    own: np.ndarray
    distance: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    context: int
    step: int
    size: int

    @classmethod
    def new(cls, inputs: int, classes: int, width: int = 8, hidden: int = 32, context: int = 16, step: int = 16, seed: int = 5) -> AttentionModel:
        rng = np.random.default_rng(seed)
        size = math.isqrt(classes - 1) + 1
        groups = np.zeros((hidden, -(-classes // size)), np.float32)

        def table(rows: int, columns: int, spread: float) -> np.ndarray:
            return rng.normal(0, spread, (rows, columns)).astype(np.float32)

        return cls(
            table(inputs, width, 0.3), table(inputs, width, 0.3), table(inputs, hidden, 0.1), table(inputs, hidden, 0.3),
            np.linspace(0, -2, context + step).astype(np.float32), np.hstack([groups, table(hidden, classes, 0.1)]),
            np.zeros(groups.shape[1] + classes, np.float32),
            context, step, size,
        )

    def _tensors(self) -> list[np.ndarray]:
        return [self.asks, self.keys, self.values, self.own, self.distance, self.out, self.bias]

    def parameters(self) -> np.ndarray:
        """All parameters, one behind the other."""
        return np.concatenate([p.ravel() for p in self._tensors()])

    def with_parameters(self, values: np.ndarray) -> AttentionModel:
        """A model of the same shape with copies of these ``parameters``."""
        tensors = self._tensors()
        parts = np.split(values, np.cumsum([p.size for p in tensors])[:-1])
        return AttentionModel(*[v.reshape(p.shape).copy() for v, p in zip(parts, tensors)], self.context, self.step, self.size)

    def _tables(self) -> tuple[np.ndarray, ...]:
        """The parameters side by side, by who reads them. A last column of ones sums up the
        attention, and carries the bias; places before the text have none."""
        back = self._back()
        nearness = np.where(back >= 0, np.exp(np.clip(self.distance, -_MOST / 4, _MOST / 4))[np.maximum(back, 0)], np.float32(0))
        ones = np.ones((len(self.values), 1), np.float32)
        seen = np.hstack([self.keys, self.values, ones])
        seen[PAD] = 0
        return nearness, seen, np.hstack([self.asks, self.own, ones]), np.vstack([self.out, self.bias])

    def _back(self) -> np.ndarray:
        return np.arange(self.context, self.context + self.step)[:, None] - np.arange(self.context + self.step)

    def _hidden(self, inputs: np.ndarray, tables: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
        """The hidden layer, and what it was made of: the rows of the places seen and asked, the
        attention between them, and the sums of the attention and of what it brought."""
        nearness, seen, asked, _ = tables
        width = self.asks.shape[1]
        seen, asked = seen.take(inputs, axis=0), asked.take(inputs[:, self.context :], axis=0)
        weights = asked[..., :width] @ seen[..., :width].transpose(0, 2, 1)
        _powers(weights)
        weights *= nearness
        brought = weights @ seen[..., width:]
        total = np.maximum(brought[..., -1:], np.float32(1e-30))
        brought /= total
        brought[..., -1] = 0
        hidden = brought + asked[..., width:]
        np.maximum(hidden, 0, out=hidden)
        return hidden.reshape(-1, hidden.shape[2]), seen, asked, weights, total, brought

    def _by_group(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[slice, slice]]]:
        """The places that have a target, ordered by its group, their targets, and for each group
        its places and its columns of ``out``."""
        real = np.flatnonzero(targets >= 0)
        group = (targets[real] // self.size).astype(np.min_scalar_type(len(self.bias)))
        places = real[np.argsort(group, kind="stable")]
        groups = len(self.bias) - self._classes()
        ends = np.cumsum(np.bincount(group, minlength=groups)).tolist()
        columns = [slice(groups + at, min(groups + at + self.size, len(self.bias))) for at in range(0, self._classes(), self.size)]
        return places, targets[places], [(slice(low, high), c) for low, high, c in zip([0, *ends], ends, columns) if high > low]

    def _classes(self) -> int:
        """The number of classes: each group of ``size`` has one more column."""
        return len(self.bias) - -(-len(self.bias) // (self.size + 1))

    def _choices(self, hidden: np.ndarray, wanted: np.ndarray, parts: list[tuple[slice, slice]], out: np.ndarray) -> tuple[np.ndarray, list]:
        """Log chances of the ``wanted`` classes and, for the groups and for the classes within
        a group, the powers of all scores, their sums and which one is wanted."""
        within = np.full((len(wanted), self.size), -_MOST)
        for rows, columns in parts:
            within[rows, : columns.stop - columns.start] = hidden[rows] @ out[:, columns]
        steps, found = [], np.zeros(len(wanted), np.float32)
        for scores, one in ((hidden @ out[:, : len(self.bias) - self._classes()], wanted // self.size), (within, wanted % self.size)):
            at = np.arange(0, scores.size, scores.shape[1]) + one
            _powers(scores)
            total = scores @ np.ones(scores.shape[1], np.float32)
            found += np.log(scores.ravel()[at] / total)
            steps.append((scores, total, at))
        return found, steps

    def log_chances(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural logarithms of the chances of the target classes; 0 where there is none."""
        tables = self._tables()
        found = np.zeros(targets.shape, np.float64)
        for at in range(0, len(inputs), _AT_ONCE):
            hidden, *_ = self._hidden(inputs[at : at + _AT_ONCE], tables)
            places, wanted, parts = self._by_group(targets[at : at + _AT_ONCE].ravel())
            found[at : at + _AT_ONCE].reshape(-1)[places] = self._choices(hidden.take(places, axis=0), wanted, parts, tables[-1])[0]
        return found

    def _slopes(self, inputs: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """How the mean log chance of the targets changes with each parameter."""
        tables, count = self._tables(), max(np.count_nonzero(targets >= 0), 1)
        parts = [self._slopes_of(inputs[at : at + _AT_ONCE], targets[at : at + _AT_ONCE], tables, count) for at in range(0, len(inputs), _AT_ONCE)]
        return [sum(slopes[1:], slopes[0]) for slopes in zip(*parts)]

    def _slopes_of(self, inputs: np.ndarray, targets: np.ndarray, tables: tuple[np.ndarray, ...], count: int) -> list[np.ndarray]:
        """The share of these windows in the slopes of ``count`` targets."""
        out, width, rows = tables[-1], self.asks.shape[1], len(self.own)
        hidden, seen, asked, weights, total, brought = self._hidden(inputs, tables)
        places, wanted, parts = self._by_group(targets.ravel())
        chosen = hidden.take(places, axis=0)
        _, steps = self._choices(chosen, wanted, parts, out)
        for scores, sums, at in steps:
            scores *= (np.float32(-1 / count) / sums)[:, None]
            scores.ravel()[at] += np.float32(1 / count)
        (of_groups, *_), (within, *_) = steps
        groups = of_groups.shape[1]
        d_out = np.zeros_like(out)
        d_out[:, :groups] = chosen.T @ of_groups
        d_chosen = of_groups @ out[:, :groups].T
        for part, columns in parts:
            slopes = within[part, : columns.stop - columns.start]
            d_out[:, columns] = chosen[part].T @ slopes
            d_chosen[part] += slopes @ out[:, columns].T
        d_chosen *= chosen > 0
        d_hidden = np.zeros_like(hidden)
        d_hidden[places] = d_chosen
        d_hidden = d_hidden.reshape(brought.shape)
        # More attention to one place takes some from the others: the last column has their part.
        d_brought = d_hidden.copy()
        d_brought[..., -1] = -np.einsum("bsh,bsh->bs", d_hidden, brought)
        d_brought /= total
        d_weights = d_brought @ seen[..., width:].transpose(0, 2, 1)
        d_weights *= weights
        back = self._back()
        d_distance = np.bincount(np.maximum(back, 0).ravel(), np.where(back >= 0, d_weights.sum(axis=0), 0).ravel(), len(self.distance))
        d_asked = np.concatenate([d_weights @ seen[..., :width], d_hidden[..., :-1]], axis=2)
        d_seen = np.concatenate([d_weights.transpose(0, 2, 1) @ asked[..., :width], weights.transpose(0, 2, 1) @ d_brought[..., :-1]], axis=2)
        d_asked, d_seen = _gathered(inputs[:, self.context :], d_asked, rows), _gathered(inputs, d_seen, rows)
        d_seen[PAD] = 0
        return [d_asked[:, :width], d_seen[:, :width], d_seen[:, width:], d_asked[:, width:], d_distance.astype(np.float32), d_out[:-1], d_out[-1]]

    def train(self, inputs: np.ndarray, targets: np.ndarray, passes: int = 4, batch: int = 128, rate: float = 0.01, least_steps: int = 300, seed: int = 5) -> None:
        """Gradient steps with running means of the slopes and their squares. A small number of
        windows is passed more often, for ``least_steps`` steps."""
        rng, turn = np.random.default_rng(seed), 0
        passes = max(passes, -(-least_steps // -(-len(inputs) // batch)))
        parameters = self._tensors()
        means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        last = max(1, passes * -(-len(inputs) // batch))
        for _ in range(passes):
            order = rng.permutation(len(inputs))
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                turn += 1
                pace = rate * (1 - turn / (last + 1)) * np.sqrt(1 - 0.99**turn) / (1 - 0.9**turn)
                for tensors in zip(parameters, self._slopes(inputs[chosen], targets[chosen]), means, squares):
                    flat = [t.reshape(-1) for t in tensors]
                    for part in range(0, flat[0].size, _PART):
                        p, slope, mean, square = (t[part : part + _PART] for t in flat)
                        mean += 0.1 * (slope - mean)
                        square += 0.01 * (slope * slope - square)
                        p += np.float32(pace) * mean / (np.sqrt(square) + np.float32(1e-8))


def _powers(scores: np.ndarray) -> None:
    """Replace the ``scores`` by their exponentials."""
    np.clip(scores, -_MOST, _MOST, out=scores)
    np.exp(scores, out=scores)


def _gathered(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The ``values`` summed up by their row."""
    rows, values = rows.ravel().astype(np.min_scalar_type(size)), values.reshape(rows.size, -1)
    order = np.argsort(rows, kind="stable")
    first = np.flatnonzero(np.diff(rows[order].astype(np.int64), prepend=-1))
    total = np.zeros((size, values.shape[1]), np.float32)
    total[rows[order[first]]] = np.add.reduceat(values[order], first, axis=0)
    return total
