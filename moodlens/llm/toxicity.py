"""Toxicity scores from a bidirectional gated recurrent network with attention.

The network reads windows of words.  A word enters as the sum of learned vectors
for the word itself and for its character n-grams, so unseen forms of a known
stem are recognised.  Two gated recurrent layers read the window in both
directions; attention pools their states into one score per window.  Training is
plain numpy on a bounded sample of labelled texts; scoring reads every window of
every text.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, zip_longest
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlens.session import ship_package, written

WINDOW = 64
STRIDE = 48
BUCKETS = 1 << 15
GRAMS = (3, 5)
WIDTH = 16
HIDDEN = 8
# Labelled texts of each class to train on at most, and characters of all of them.
SAMPLE = 2000
SAMPLE_CHARS = 20_000_000
# Texts of more characters join the sample last, the shortest first, where room is left.
LONG_CHARS = 200_000
# Words remembered by a worker at most.
MEMORY_WORDS = 50_000
# New words whose vectors are worked out at once.
WORDS_AT_ONCE = 5_000
# Words of the texts, and windows, that are read together: enough to keep numpy busy.
GROUP_WORDS = 32_000
WINDOWS_AT_ONCE = 512


def word_buckets(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of each word: the word itself and its character n-grams, as table rows.

    Returns rows of ``len(GRAMS) + 1`` buckets, several per word, and where each
    word's rows start.  ``BUCKETS`` stands for no input.
    """
    points = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.cumsum(sizes) - sizes
    left = np.repeat(starts + sizes, sizes) - np.arange(len(points))
    out = np.full((len(points), len(GRAMS) + 1), BUCKETS, np.int64)
    mixed = np.zeros(len(points), np.uint64)
    for n in range(1, max(GRAMS) + 1):
        mixed[: len(points) - n + 1] = mixed[: len(points) - n + 1] * np.uint64(0x100000001B3) + points[n - 1 :]
        if n in GRAMS:
            bucket = (mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(BUCKETS)
            out[:, GRAMS.index(n)] = np.where(left >= n, bucket.astype(np.int64), BUCKETS)
    out[starts, -1] = [zlib.crc32(w.encode("utf-8", "replace")) % BUCKETS for w in words]
    return out, starts


def word_vectors(table: np.ndarray, buckets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of each word's inputs over the root of their number, and that root."""
    width = buckets.shape[1]
    root = np.sqrt(np.add.reduceat((buckets < BUCKETS).sum(axis=1), starts)).astype(np.float32)[:, None]
    return np.add.reduceat(table[buckets.ravel()], starts * width, axis=0) / root, root


def text_words(text: str | None) -> list[str]:
    """Lower-case words without the punctuation around them."""
    return [w.strip(".,;:!?\"'()[]{}*#$%&|<>-_") for w in (text or "").lower().split()]


def window_starts(n: int) -> range:
    """Starts of the overlapping windows that cover ``n`` words; one window for a short text."""
    return range(0, max(1, n - (WINDOW - STRIDE)), STRIDE)


class Network(NamedTuple):
    """Weights; each direction has its own ``(inputs, states, bias)`` for reset, update and candidate."""

    table: np.ndarray
    inputs: np.ndarray  # direction, WIDTH, 3 * HIDDEN
    states: np.ndarray  # direction, HIDDEN, 3 * HIDDEN
    bias: np.ndarray  # direction, 3 * HIDDEN
    look: np.ndarray  # attention, 2 * HIDDEN
    out: np.ndarray  # 2 * HIDDEN + 1
    head: np.ndarray  # document score from its windows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(x: np.ndarray, mask: np.ndarray, states: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one gated recurrent layer; ``x`` holds each step's input part of the gates."""
    steps, rows, _ = x.shape
    h = np.zeros((rows, HIDDEN), np.float32)
    out = np.empty((steps, rows, HIDDEN), np.float32)
    for t in range(steps):
        s = h @ states
        gates = _sigmoid(x[t, :, : 2 * HIDDEN] + s[:, : 2 * HIDDEN])
        r, z = gates[:, :HIDDEN], gates[:, HIDDEN:]
        c = np.tanh(x[t, :, 2 * HIDDEN :] + r * s[:, 2 * HIDDEN :])
        new = h + (mask[t] * z) * (c - h)
        if keep is not None:
            keep.append((h, r, z, c, s[:, 2 * HIDDEN :]))
        out[t] = h = new
    return out


def _pool(net: Network, both: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention weights, pooled states and logits of windows."""
    weight = np.exp(np.clip(both @ net.look, -20, 20)) * mask[:, :, 0]
    weight /= weight.sum(axis=0) + 1e-9
    pooled = np.einsum("tb,tbh->bh", weight, both)
    return weight, pooled, pooled @ net.out[:-1] + net.out[-1]


def window_logits(net: Network, gates: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Logits of windows given as rows of word numbers, -1 after the end.

    ``gates[direction]`` holds the input part of the gates for every word.
    """
    ids = windows.T
    mask = (ids >= 0).astype(np.float32)[:, :, None]
    ahead = _read(gates[0][ids], mask, net.states[0])
    back = _read(gates[1][ids[::-1]], mask[::-1], net.states[1])[::-1]
    return _pool(net, np.concatenate([ahead, back], axis=2), mask)[2]


def _layer_gradients(x: np.ndarray, mask: np.ndarray, states: np.ndarray, keep: list, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Back through time: gradients of the gate inputs and of ``states``."""
    dx, dstates = np.zeros_like(x), np.zeros_like(states)
    dh = np.zeros_like(grad[0])
    for t in range(len(x) - 1, -1, -1):
        h, r, z, c, s = keep[t]
        dh = dh + grad[t]
        m = mask[t]
        dc = dh * m * z * (1 - c * c)
        dz = dh * m * (c - h) * z * (1 - z)
        dr = dc * s * r * (1 - r)
        dx[t] = np.concatenate([dr, dz, dc], axis=1)
        ds = np.concatenate([dr, dz, dc * r], axis=1)
        dstates += h.T @ ds
        dh = dh * (1 - m * z) + ds @ states.T
    return dx, dstates


def _add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``table`` that ``at`` names, repeats included."""
    order = np.argsort(at, kind="stable")
    at = at[order]
    heads = np.flatnonzero(np.append(True, at[1:] != at[:-1])[: len(at)])
    if len(heads):
        table[at[heads]] += np.add.reduceat(rows[order], heads, axis=0)


def gradients(net: Network, words: Sequence[str], windows: np.ndarray, labels: np.ndarray) -> tuple[float, Network]:
    """Mean log loss of the windows and its gradient; windows hold numbers of ``words``."""
    buckets, starts = word_buckets(words)
    vectors, root = word_vectors(net.table, buckets, starts)
    ids = windows.T
    mask = (ids >= 0).astype(np.float32)[:, :, None]
    orders = (slice(None), slice(None, None, -1))
    keeps, xs, outs = ([], []), [], []
    for d, order in enumerate(orders):
        xs.append((vectors @ net.inputs[d] + net.bias[d])[ids[order]])
        outs.append(_read(xs[d], mask[order], net.states[d], keeps[d])[order])
    both = np.concatenate(outs, axis=2)
    weight, pooled, logits = _pool(net, both, mask)
    loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
    dlogit = (_sigmoid(logits) - labels) / len(labels)
    dpooled = dlogit[:, None] * net.out[:-1]
    dweight = np.einsum("tbh,bh->tb", both, dpooled)
    dlook = weight * (dweight - (weight * dweight).sum(axis=0))
    dboth = weight[:, :, None] * dpooled + dlook[:, :, None] * net.look
    dvectors = np.zeros_like(vectors)
    dinputs, dstates, dbias = (np.zeros_like(a) for a in (net.inputs, net.states, net.bias))
    for d, order in enumerate(orders):
        part = dboth[order][:, :, d * HIDDEN : (d + 1) * HIDDEN]
        dx, dstates[d] = _layer_gradients(xs[d], mask[order], net.states[d], keeps[d], part)
        at = ids[order].ravel()
        gates = np.zeros((len(words), 3 * HIDDEN), np.float32)
        _add_rows(gates, at[at >= 0], dx.reshape(-1, 3 * HIDDEN)[at >= 0])
        dinputs[d], dbias[d] = vectors.T @ gates, gates.sum(axis=0)
        dvectors += gates @ net.inputs[d].T
    dtable = np.zeros_like(net.table)
    rows = np.repeat(dvectors / root, np.diff(starts, append=len(buckets)), axis=0)
    for column in buckets.T:
        _add_rows(dtable, column, rows)
    dtable[BUCKETS] = 0
    dout = np.append(pooled.T @ dlogit, dlogit.sum())
    return loss, Network(dtable, dinputs, dstates, dbias, np.einsum("tb,tbh->h", dlook, both), dout, np.zeros_like(net.head))


def _numbered(texts: Iterable[list[str]]) -> tuple[list[str], list[np.ndarray]]:
    """Distinct words, and each text as their numbers."""
    at: dict[str, int] = {}
    rows = [np.array([at.setdefault(w, len(at)) for w in words], np.int64) for words in texts]
    return list(at), rows


def _windows(row: np.ndarray) -> np.ndarray:
    """All windows of a text's word numbers, the last one filled up with -1."""
    starts = window_starts(len(row))
    padded = np.full(starts[-1] + WINDOW, -1, np.int64)
    padded[: len(row)] = row
    return padded[np.array(starts)[:, None] + np.arange(WINDOW)]


def starting_network(rng: np.random.Generator) -> Network:
    """An untrained network; its head gives every text one half."""

    def start(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5 if len(shape) > 1 else 0.1, shape).astype(np.float32)

    table = rng.normal(0, 0.3, (BUCKETS + 1, WIDTH)).astype(np.float32)
    table[BUCKETS] = 0
    return Network(
        table, start(2, WIDTH, 3 * HIDDEN), start(2, HIDDEN, 3 * HIDDEN), np.zeros((2, 3 * HIDDEN), np.float32),
        start(2 * HIDDEN), np.append(start(2 * HIDDEN), 0).astype(np.float32), np.zeros(4),
    )


def train(texts: Sequence[str | None], labels: Sequence[int], share: float = 0.5, epochs: int = 20, batch: int = 128, seed: int = 7) -> Network:
    """Fit the network on windows that carry their text's label, then the document head.

    Each epoch draws one window per text.  The head is a logistic regression on
    what ``document_features`` makes of all window scores of a text, so single
    windows without a clue, or with a harmless one, are weighed properly.
    """
    rng = np.random.default_rng(seed)
    vocabulary, rows = _numbered(text_words(t) for t in texts)
    y = np.array(labels, np.float32)

    net = starting_network(rng)
    mean, spread = ([np.zeros_like(a) for a in net[:-1]] for _ in range(2))
    cut = [_windows(r) for r in rows]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(rows))
        for part in range(0, len(order), batch):
            own = order[part : part + batch]
            windows = np.stack([cut[i][rng.integers(len(cut[i]))] for i in own])
            used, numbers = np.unique(windows[windows >= 0], return_inverse=True)
            if not len(used):
                continue
            windows[windows >= 0] = numbers
            _, grads = gradients(net, [vocabulary[w] for w in used], windows, y[own])
            step += 1
            rate = 0.01 * (1 - epoch / epochs) + 0.001
            for a, g, m, v in zip(net[:-1], grads[:-1], mean, spread, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                a -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    scorer = Scorer(net)
    x = np.stack([document_features(logits) for logits in scorer.text_logits(texts)])
    return net._replace(head=_logistic(x, y, share))


def document_features(logits: np.ndarray) -> np.ndarray:
    """Highest and mean window score, and the share of windows above one half."""
    clipped = np.clip(logits, -8, 8)
    return np.array([clipped.max(), clipped.mean(), (logits > 0).mean(), 1.0])


def _logistic(x: np.ndarray, y: np.ndarray, share: float, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression by Newton steps; ``share`` is the weight of class 1 in all."""
    weight = np.where(y > 0, share / max(1, y.sum()), (1 - share) / max(1, (1 - y).sum()))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (p - y)) + penalty * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w


class Scorer:
    """Scores texts; remembers the gate inputs of the words it has met."""

    def __init__(self, net: Network) -> None:
        self.net = net
        self._forget()

    def _forget(self) -> None:
        self.at: dict[str, int] = {}
        self.gates = np.zeros((2, 1 << 12, 3 * HIDDEN), np.float32)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Numbers of the words, after working out the gate inputs of new ones."""
        at = self.at
        new = list(set(words).difference(at))
        for part in range(0, len(new), WORDS_AT_ONCE):
            own = new[part : part + WORDS_AT_ONCE]
            vectors, _ = word_vectors(self.net.table, *word_buckets(own))
            first = len(at)
            while first + len(own) > self.gates.shape[1]:
                self.gates = np.concatenate([self.gates, np.zeros_like(self.gates)], axis=1)
            for d in range(2):
                self.gates[d, first : first + len(own)] = vectors @ self.net.inputs[d] + self.net.bias[d]
            at.update(zip(own, range(first, first + len(own))))
        return np.fromiter(map(at.__getitem__, words), np.int64, len(words))

    def _batched(self, windows: np.ndarray) -> np.ndarray:
        parts = range(0, len(windows), WINDOWS_AT_ONCE)
        return np.concatenate([window_logits(self.net, self.gates, windows[p : p + WINDOWS_AT_ONCE]) for p in parts])

    def text_logits(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Scores of all overlapping windows of each text; windows of many texts are read together."""
        group, size = [], 0
        for i, text in enumerate(texts):
            words = text_words(text)
            group.append(words)
            size += len(words) + WINDOW
            if size > GROUP_WORDS or i == len(texts) - 1:
                if len(self.at) > MEMORY_WORDS:
                    self._forget()
                numbers = self._numbers([w for words in group for w in words])
                ends = np.cumsum([len(words) for words in group])
                cut = [_windows(row) for row in np.split(numbers, ends[:-1])]
                yield from np.split(self._batched(np.concatenate(cut)), np.cumsum([len(c) for c in cut])[:-1])
                group, size = [], 0

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Score from 0 to 1 of each text."""
        return 1 / (1 + np.exp(-np.array([document_features(x) @ self.net.head for x in self.text_logits(texts)], float)))


def labelled_sample(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of up to ``SAMPLE`` labelled texts of each class, chosen by a hash of the text's id.

    All of them together have at most ``SAMPLE_CHARS`` characters.  Both classes
    take turns, and a text that does not fit is passed over, so that a very long
    one does not keep others out.  This bounds the fit only; every text is scored.
    """
    chosen = labels.where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    one = [chosen.where(f"toxic = {c}").orderBy(*order).limit(SAMPLE) for c in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(one[0].union(one[1])), "doc_id")
    sizes = sample.groupBy("doc_id", "toxic").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    sizes = sizes.orderBy(F.greatest("size", F.lit(LONG_CHARS)), *order).collect()
    fitting, total = [], 0
    for r in chain.from_iterable(zip_longest(*([r for r in sizes if r["toxic"] == c] for c in (0, 1)))):
        if r and total + r["size"] <= SAMPLE_CHARS:
            total += r["size"]
            fitting.append((r["doc_id"], r["toxic"]))
    # As many rows as the sample has texts.
    fitting = documents.sparkSession.createDataFrame(fitting, "doc_id long, toxic int")
    return documents.select("doc_id", "text").join(F.broadcast(fitting), "doc_id")


def fit(documents: DataFrame, labels: DataFrame) -> Network:
    """The network trained on a bounded sample of the labelled documents.

    Training runs in one task, so the driver holds the weights only.  Labels of one
    class, or none, teach nothing: every text then scores one half.
    """
    ship_package(documents.sparkSession)
    share = labels.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0]

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["doc_id", "text", "toxic"]), *batches])
        rows = rows.assign(text=rows["text"].where(rows["text"].notna(), None)).sort_values(["doc_id", "text"], na_position="first")
        if rows["toxic"].nunique() == 2:
            yield pd.DataFrame({"weights": [pickle.dumps(tuple(train(rows["text"].tolist(), rows["toxic"].tolist(), share)))]})

    trained = labelled_sample(documents, labels).repartition(1).mapInPandas(learn, "weights binary").first()
    return Network(*pickle.loads(trained["weights"])) if trained else starting_network(np.random.default_rng(7))


def score_documents(documents: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score`` of every row, from its whole text.

    Only ``text`` enters the score.  Null and empty texts are scored as one empty
    window; repeated rows get equal scores; an empty table gives no rows.
    """
    scored = with_scores(documents.select(F.col("doc_id").cast("long"), F.col("text")), network).select("doc_id", "score")
    return written(documents.sparkSession, scored, "toxicity-scores")


def with_scores(rows: DataFrame, network: Network, name: str = "score") -> DataFrame:
    """``rows`` with the score of their ``text`` in the column ``name``.

    Best stored with ``written``, which hands the texts to Python in small batches.
    """
    spark = rows.sparkSession
    ship_package(spark)
    weights = spark.sparkContext.broadcast(tuple(network))  # a fixed size, a few MB

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(Network(*weights.value))
        for texts in batches:
            yield pd.Series(scorer.scores(texts.tolist()), dtype=float)

    return rows.withColumn(name, score("text"))
