"""A small convolutional network over bytes that tells good texts from bad ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

WIDTH = 4
FILTERS = 16
HIDDEN = 16
CHUNK = 256
HOP = CHUNK - WIDTH + 1  # chunks overlap so far that every run of WIDTH bytes lies whole in one of them
CHUNKS_AT_ONCE = 32
REPEAT = 0xFF  # no byte of UTF-8 text, so free to mark repeats
RUN, REACH = 16, 40


def repeats_marked(text: bytes) -> np.ndarray:
    """The bytes of a text, with REPEAT for each that ends RUN bytes also found at most REACH bytes earlier.

    So the filters, a few bytes wide, can see that a text says the same word or phrase over and over.
    """
    codes = np.frombuffer(text, np.uint8)
    marked = codes.copy()
    for back in range(2, min(REACH, len(codes) - RUN) + 1):
        same = codes[back:] == codes[:-back]
        width = 1
        while width < RUN:  # doubles how many equal bytes in a row each position stands for
            same = same[width:] & same[:-width]
            width *= 2
        marked[len(codes) - len(same):][same] = REPEAT
    return marked


def chunks_of(text: bytes) -> np.ndarray:
    """A text, its repeats marked, as rows of CHUNK bytes, zero at the end; an empty text is one row of zeros."""
    count = 1 + max(0, len(text) - CHUNK + HOP - 1) // HOP
    padded = np.zeros((count - 1) * HOP + CHUNK, np.uint8)
    padded[:len(text)] = repeats_marked(text)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::HOP]


@dataclass
class ByteNet:
    """Filters over byte runs, the strongest response of each in a chunk, a hidden layer, and a logit for the chunk.

    A text is as good as its worst chunk: its probability of being good comes from the lowest logit.
    """

    seed: int = 0
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        if not self.weights:
            rng = np.random.default_rng(self.seed)
            self.weights = {
                "filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
                "hidden": rng.normal(0, 0.3, (FILTERS, HIDDEN)).astype(np.float32),
                "shift": np.zeros(HIDDEN, np.float32),
                "out": rng.normal(0, 0.3, HIDDEN).astype(np.float32),
                "bias": np.ones(1, np.float32),
            }
            self.weights["filters"][:, 0] = 0  # padding

    def _forward(self, chunks: np.ndarray):
        filters = self.weights["filters"]
        response = filters[0][chunks[:, :HOP]]
        for j in range(1, WIDTH):
            response += filters[j][chunks[:, j:j + HOP]]
        at = response.argmax(axis=1)
        pooled = np.take_along_axis(response, at[:, None, :], axis=1)[:, 0]
        hidden = np.tanh(pooled @ self.weights["hidden"] + self.weights["shift"])
        return at, pooled, hidden, hidden @ self.weights["out"] + self.weights["bias"]

    def _pair_filters(self) -> list[np.ndarray]:
        """The filters as responses to byte pairs: half as many look-ups as for single bytes."""
        filters = self.weights["filters"]
        return [(filters[j][:, None] + filters[j + 1][None]).reshape(1 << 16, FILTERS) for j in range(0, WIDTH, 2)]

    def logits(self, chunks: np.ndarray, pair_filters: Sequence[np.ndarray] | None = None) -> np.ndarray:
        """One logit per chunk."""
        pair_filters = pair_filters or self._pair_filters()
        logits = []
        for start in range(0, len(chunks), CHUNKS_AT_ONCE):
            part = chunks[start:start + CHUNKS_AT_ONCE].astype(np.intp)
            pairs = part[:, :-1] << 8 | part[:, 1:]
            response = pair_filters[0].take(pairs[:, :HOP], axis=0)
            for j, responses in enumerate(pair_filters[1:], 1):
                response += responses.take(pairs[:, 2 * j:2 * j + HOP], axis=0)
            hidden = np.tanh(response.max(axis=1) @ self.weights["hidden"] + self.weights["shift"])
            logits.append(hidden @ self.weights["out"] + self.weights["bias"])
        return np.concatenate(logits)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability of being good for every text, from all of its bytes."""
        worst, rows, owners, pair_filters = np.full(len(texts), np.inf), [], [], self._pair_filters()

        def settle():
            if rows:
                np.minimum.at(worst, np.concatenate(owners), self.logits(np.concatenate(rows), pair_filters))
                rows.clear()
                owners.clear()

        for i, text in enumerate(texts):
            own = chunks_of(text)
            for start in range(0, len(own), CHUNKS_AT_ONCE):
                rows.append(own[start:start + CHUNKS_AT_ONCE])
                owners.append(np.full(len(rows[-1]), i))
                if sum(map(len, rows)) >= CHUNKS_AT_ONCE:
                    settle()
        settle()
        return 1 / (1 + np.exp(-np.clip(worst, -30, 30)))

    def train(self, texts: Sequence[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.01) -> ByteNet:
        """Fit to texts, given as chunk rows, and their labels (1: good), with Adam on the logistic loss."""
        rng = np.random.default_rng(self.seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), batch):
                own = order[start:start + batch]
                step += 1
                grads = self._gradients([texts[i] for i in own], labels[own])
                for k, g in grads.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    fitted = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
                    self.weights[k] -= rate * (1 - epoch / epochs) * fitted
                self.weights["filters"][:, 0] = 0
        return self

    def _gradients(self, texts: Sequence[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        chunks = np.concatenate(texts)
        logits = self.logits(chunks)
        starts = np.cumsum([0, *map(len, texts)])
        worst = np.array([a + logits[a:b].argmin() for a, b in zip(starts, starts[1:])])
        chunks = chunks[worst]
        at, pooled, hidden, logit = self._forward(chunks)
        error = ((1 / (1 + np.exp(-logit)) - labels) / len(labels)).astype(np.float32)
        into_hidden = error[:, None] * self.weights["out"] * (1 - hidden ** 2)
        into_pooled = into_hidden @ self.weights["hidden"].T
        filters = np.zeros_like(self.weights["filters"])
        for j in range(WIDTH):
            np.add.at(filters[j], (np.take_along_axis(chunks, at + j, axis=1), np.arange(FILTERS)), into_pooled)
        return {"filters": filters, "hidden": pooled.T @ into_hidden, "shift": into_hidden.sum(axis=0),
                "out": hidden.T @ error, "bias": error.sum(keepdims=True)}
