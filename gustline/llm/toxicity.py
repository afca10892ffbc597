"""Toxicity by a subsequence string-kernel support vector machine.

Two words are alike as far as they share subsequences of ``ORDER`` characters;
a subsequence may skip characters, each skip making it count less. So an
insult stays recognisable with characters inserted or left out. Letters set
apart one by one ("i d i o t") are joined to a word first.

Training sees only labels of whole texts: a toxic text has some toxic word, a
clean text has none. A linear support vector machine on Nyström features (the
kernel against landmark words) is refitted while the highest words of each
toxic text serve as its toxic ones. A text's margin is that of its highest
word; a logistic curve turns margins into scores.

The fitted machine is linear in the subsequences, so scoring adds up one weight
per subsequence of a word instead of comparing it with every landmark.

Edge cases: a null or empty text has no word and the lowest margin. Without
labels of both kinds every score is the share of toxic labels (0 without any).
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.llm.batches import add_columns
from gustline.llm.sampling import bounded_sample

#: Characters in a subsequence, and the most it may span.
ORDER, SPAN = 3, 6
#: Weight of every character that a subsequence spans.
DECAY = 0.7
#: Characters are folded to so many codes; 0 is the gap between words, 1 a word's edge.
CODES = 64
#: Longer words are cut into overlapping parts of this length.
LONGEST = 32

#: Offsets of the second and third character with the weight of the span.
PATTERNS = [(a, b, DECAY ** (b + 1)) for b in range(2, SPAN) for a in range(1, b)]

WORD = re.compile(r"[^\W_]+(?:[^\w\s]+[^\W_]+)*")
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_][\W_]{1,3}){2,}[^\W_](?![^\W_])")


def words_of(text: str | None) -> set[str]:
    """Distinct words of a text, lower-cased."""
    if not text:
        return set()
    text = text.lower()
    found = set(WORD.findall(text))
    found.update("".join(c for c in m if c.isalnum()) for m in SPACED.findall(text))
    if max(map(len, found), default=0) > LONGEST:
        for w in [w for w in found if len(w) > LONGEST]:
            found.discard(w)
            found.update(w[i : i + LONGEST] for i in range(0, len(w), LONGEST // 2))
    return found


def _subsequences(words: list[str]):
    """For each pattern: the word number and code of every subsequence, with
    the pattern's weight. Words carry an edge mark at both ends."""
    points = np.frombuffer("".join(f"\x01{w}\x01" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(points == 1, 1, 2 + points % (CODES - 2)).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)) + 2)
    for a, b, weight in PATTERNS:
        if len(codes) > b:
            inside = np.flatnonzero(owner[:-b] == owner[b:])
            yield owner[inside], (codes[inside] * CODES + codes[inside + a]) * CODES + codes[inside + b], weight


def _norm(words: list[str]) -> np.ndarray:
    """A word's kernel norm if all its subsequences differ; depends on length only."""
    size = np.fromiter(map(len, words), np.int64, len(words)) + 2
    return np.sqrt(sum(np.maximum(size - b, 0) * w * w for _, b, w in PATTERNS) + 1e-9)


@dataclass
class Machine:
    weights: np.ndarray  # one per subsequence
    bias: float
    slope: float = 0.0
    offset: float = 0.0

    def margins(self, words: list[str]) -> np.ndarray:
        total = np.zeros(len(words))
        for owner, code, weight in _subsequences(words):
            total += np.bincount(owner, self.weights[code], len(words)) * weight
        return total / _norm(words) + self.bias

    def of_texts(self, texts: list[set[str]]) -> np.ndarray:
        """The highest margin of each text's words (-3 at least)."""
        distinct = list(set().union(*texts)) if texts else []
        margin = dict(zip(distinct, self.margins(distinct).tolist(), strict=True)) if distinct else {}
        return np.array([max(map(margin.__getitem__, t), default=-3.0) for t in texts]).clip(-3, 3)

    def scores(self, texts: list[set[str]]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * self.of_texts(texts) + self.offset)))


def _kernel_map(landmarks: list[str]):
    """Per subsequence of the landmarks its weight in each, normalised."""
    parts = list(_subsequences(landmarks))
    used = np.unique(np.concatenate([c for _, c, _ in parts]))
    table = np.full(CODES**3, len(used), np.int32)
    table[used] = np.arange(len(used))
    phi = np.zeros((len(used) + 1, len(landmarks)))
    for owner, code, weight in parts:
        np.add.at(phi, (table[code], owner), weight)
    phi[-1] = 0
    return table, used, phi / _norm(landmarks)


def _kernel(words: list[str], table: np.ndarray, phi: np.ndarray) -> np.ndarray:
    """Words x landmarks."""
    out = np.zeros((len(words), phi.shape[1]))
    for at in range(0, len(words), 250):
        some = words[at : at + 250]
        shares = np.zeros((len(some), len(phi)), np.float32)
        for owner, code, weight in _subsequences(some):
            shares += weight * np.bincount(owner * len(phi) + table[code], minlength=shares.size).reshape(shares.shape)
        out[at : at + 250] = shares @ phi / _norm(some)[:, None]
    return out


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Linear SVM with squared hinge loss, both classes weighing the same."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    keep = np.full(x1.shape[1], 1e-4 / cost)
    w = np.zeros(x1.shape[1])
    for _ in range(steps // 10):  # Newton steps on the points inside the margin
        active = y * (x1 @ w) < 1
        xa, sa = x1[active], share[active]
        new = np.linalg.solve(xa.T * sa @ xa + np.diag(keep), xa.T @ (sa * y[active]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], float(w[-1])


def fit(texts: list[str], toxic: list[int], landmarks: int = 200, rounds: int = 4) -> Machine:
    """Learn from texts (sentences or documents) labelled 1 or 0."""
    one: dict[str, str] = {}  # texts share their words' strings
    sets, y = [{one.setdefault(w, w) for w in words_of(t)} for t in texts], np.array(toxic, bool)
    flat = Machine(np.zeros(CODES**3), 0.0)
    if y.all() or not y.any():
        share = float(y.mean()) if len(y) else 0.0
        flat.offset = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        return flat

    # Parts of words that toxic texts have and clean texts lack point to the first toxic words.
    parts = lambda w: {p[i : i + n] for p in (f"^{w}$",) for n in (4, 5) for i in range(len(p) - n + 1)}
    toxic_parts: Counter[str] = Counter()
    for s in (s for s, t in zip(sets, y, strict=True) if t):
        toxic_parts.update(set().union(*map(parts, s)))
    n1, n0 = int(y.sum()), int((~y).sum())
    toxic_parts = Counter({p: c for p, c in toxic_parts.items() if c > max(1, n1 // 200)})
    clean_parts: Counter[str] = Counter()
    for s in (s for s, t in zip(sets, y, strict=True) if not t):
        clean_parts.update({p for w in s for p in parts(w) if p in toxic_parts})
    worth = {p: c / n1 * np.log((c + 0.5) / n1 / ((clean_parts[p] + 0.5) / n0)) for p, c in toxic_parts.items()}
    rate = lambda w: max((worth.get(p, 0.0) for p in parts(w)), default=0.0)
    distinct = list(set().union(*sets))
    value = dict(zip(distinct, map(rate, distinct), strict=True))
    guess = lambda s: sorted(s, key=lambda w: (-value[w], w))[:2]

    clean_words = Counter(w for s, t in zip(sets, y, strict=True) if not t for w in s)
    toxic_words = Counter(w for s, t in zip(sets, y, strict=True) if t for w in s)
    # A word that clean texts use about as often can't be what makes a text toxic.
    telling = {w for w, c in toxic_words.items() if clean_words[w] / n0 < 0.1 * c / n1}
    positives = Counter(w for s, t in zip(sets, y, strict=True) if t for w in guess(s & telling) if value[w] > 0)
    near = sorted(clean_words, key=lambda w: (-value[w], w))[: landmarks // 4]
    common = [w for w, _ in clean_words.most_common(landmarks // 4)]
    chosen = list(dict.fromkeys([w for w, _ in positives.most_common(landmarks // 2)] + near + common))
    table, used, phi = _kernel_map(chosen)
    values, vectors = np.linalg.eigh(phi.T @ phi)
    large = values > 1e-6 * values.max()
    whiten = vectors[:, large] / np.sqrt(values[large])

    negatives = set(near) | set(common) | set(sorted(clean_words)[:: max(1, len(clean_words) // 4000)])
    machine = flat
    for _ in range(rounds):
        frequent = [w for w, _ in positives.most_common(landmarks) if len(w) > 4]
        gapped = {w[:i] + c + w[i:] for k, w in enumerate(frequent) for i, c in ((2 + k % (len(w) - 3), ".x-*"[k % 4]),)}
        pos, neg = sorted(set(positives) | gapped), sorted(negatives - set(positives))
        x = _kernel(pos + neg, table, phi) @ whiten
        w, bias = _fit_svm(x, np.r_[np.ones(len(pos)), -np.ones(len(neg))])
        weights = np.zeros(CODES**3)
        weights[used] = phi[:-1] @ (whiten @ w)
        machine = Machine(weights, bias)
        margin = dict(zip(distinct, machine.margins(distinct).tolist(), strict=True))
        best = [max(s & telling if t else s, key=lambda v: (margin[v], v), default=None) for s, t in zip(sets, y, strict=True)]
        positives = Counter(b for b, t in zip(best, y, strict=True) if t and b is not None and margin[b] > -0.5)
        negatives |= {b for b, t in zip(best, y, strict=True) if not t and b is not None}
        if not positives:
            break

    # A logistic curve over the margins of whole texts.
    m = np.c_[machine.of_texts(sets), np.ones(len(sets))]
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-m @ curve))
        step = np.linalg.solve(m.T * (p * (1 - p) + 1e-6) @ m + 1e-3 * np.eye(2), m.T @ (p - y) + 1e-3 * curve)
        curve -= step.clip(-2, 2)
    machine.slope, machine.offset = float(max(curve[0], 0)), float(curve[1])
    return machine


def train(docs: DataFrame, labels: DataFrame, sample: int = 3000, longest: int = 20_000) -> Machine:
    """Fit on at most ``sample`` documents, half of either label as far as
    there are, each at most ``longest`` characters long. ``labels`` has doc_id
    and toxic (1 or 0); a document labelled both ways counts as toxic."""
    marked = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [bounded_sample(marked.where(F.col("toxic") == label), sample // 2) for label in (0, 1)]
    texts = docs.where(F.length("text") <= longest).select("doc_id", "text")
    # `sample` rows at most are broadcast.
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", "toxic").distinct().limit(sample).collect()
    rows.sort()
    return fit([r.text for r in rows], [r.toxic for r in rows])


def score(docs: DataFrame, machine: Machine, score: str = "score", predicted: str = "predicted") -> DataFrame:
    """Add every document's score and verdict (1 from a score of 0.5)."""
    def values(batch: pa.RecordBatch) -> list[pa.Array]:
        chance = machine.scores([words_of(t) for t in batch.column("text").to_pylist()])
        return [pa.array(chance, pa.float64()), pa.array((chance >= 0.5).astype(np.int32))]

    return add_columns(docs, {score: T.DoubleType(), predicted: T.IntegerType()}, values)
