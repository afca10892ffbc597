"""Multinomial logistic regression on hashed character n-grams.

Features are n-gram shares of a text times the n-gram's inverse document
frequency in the training texts. Training follows the regularised leader
(FTRL-proximal) with an elastic net, so most weights stay exactly zero. The
logits are then divided by one temperature that fits held-back training texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Characters handled at once; longer texts are summed block by block.
BLOCK = 1 << 20


def _grams(texts: list[str], orders: tuple[int, ...], buckets: int):
    """For each order: the text number and the bucket of every n-gram."""
    joined = "".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
    for n in orders:
        if len(codes) < n:
            continue
        count = len(codes) - n + 1
        h = np.full(count, n * 0x9E3779B1 & 0xFFFFFFFF, np.uint32)
        for k in range(n):
            h = (h ^ codes[k : k + count]) * np.uint32(0x01000193)
            h ^= h >> np.uint32(15)
        inside = owner[:count] == owner[n - 1 :]
        yield owner[:count][inside], (h[inside] % np.uint32(buckets)).astype(np.int64)


@dataclass
class TextClassifier:
    classes: list[str]
    orders: tuple[int, ...]
    weights: np.ndarray  # buckets x classes, idf and temperature included
    bias: np.ndarray

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Texts x classes."""
        logits = np.zeros((len(texts), len(self.classes)))
        sizes = np.zeros(len(texts))
        for rows, part in _in_blocks(texts, max(self.orders)):
            for owner, bucket in _grams(part, self.orders, len(self.weights)):
                rows_of = rows[owner]
                sizes += np.bincount(rows_of, minlength=len(texts))
                for c in range(len(self.classes)):
                    logits[:, c] += np.bincount(rows_of, self.weights[:, c][bucket], len(texts))
        return _softmax(logits / np.maximum(sizes, 1)[:, None] + self.bias)


def _in_blocks(texts: list[str], overlap: int):
    """Groups of texts, and pieces of long ones, of about ``BLOCK`` characters."""
    rows, part, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(len(text), 1), BLOCK):
            piece = text[at : at + BLOCK + (overlap - 1)]
            rows.append(i)
            part.append(piece)
            size += len(piece)
            if size >= BLOCK:
                yield np.array(rows), part
                rows, part, size = [], [], 0
    if rows:
        yield np.array(rows), part


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(
    texts: list[str], labels: list[str], orders: tuple[int, ...], buckets: int = 1 << 15,
    l1: float = 1e-3, l2: float = 1e-3, rate: float = 0.5, epochs: int = 5, batch: int = 16,
) -> TextClassifier:
    """Learn from labelled texts; a fifth of them only sets the temperature.
    Without labels every text gets the class "und"; one class is certain."""
    classes = sorted(set(labels)) or ["und"]
    k = len(classes)
    if k == 1:
        return TextClassifier(classes, orders, np.zeros((buckets, 1)), np.zeros(1))
    counts = []
    for text in texts:
        row = np.zeros(buckets, np.float32)
        for _, part in _in_blocks([text], max(orders)):
            for _, bucket in _grams(part, orders, buckets):
                row += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(row)
        counts.append((used, row[used] / max(row.sum(), 1)))
    frequency = np.bincount(np.concatenate([u for u, _ in counts]), minlength=buckets)
    idf = np.log((1 + len(texts)) / (1 + frequency)) + 1
    scale = 20.0
    rows = [(u, s * idf[u] * scale) for u, s in counts]
    target = np.searchsorted(classes, labels)
    order = np.random.default_rng(0).permutation(len(rows))
    check, train = order[: len(order) // 5], order[len(order) // 5 :]

    z, n = np.zeros((buckets + 1, k)), np.zeros((buckets + 1, k))  # the last row is the bias

    def current(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(epochs):
        for start in range(0, len(train), batch):
            some = train[start : start + batch]
            at = np.unique(np.concatenate([*(rows[i][0] for i in some), [buckets]]))
            x = np.zeros((len(some), len(at)))
            for j, i in enumerate(some):
                x[j, np.searchsorted(at, rows[i][0])] = rows[i][1]
            x[:, -1] = 1
            w = current(at)
            error = _softmax(x @ w)
            error[np.arange(len(some)), target[some]] -= 1
            g = x.T @ error / len(some)
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    w = current(slice(None))
    if len(check):
        logits = np.array([rows[i][1] @ w[rows[i][0]] + w[-1] for i in check])
        loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(check)), target[check]] + 1e-12).mean()
        temperature = min(np.geomspace(0.1, 10, 41), key=loss)
    else:
        temperature = 1.0
    return TextClassifier(classes, orders, w[:-1] * idf[:, None] * scale / temperature, w[-1] / temperature)
