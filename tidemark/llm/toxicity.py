"""Toxicity scores from a small bidirectional gated recurrent network.

A word enters as the sum of a word embedding and the mean embedding of its character trigrams,
so misspelt and unseen words still say something. Long words, such as whole texts in scripts
without blanks, enter piece by piece. Both directions read a window of words; an
attention layer weighs their states and one output scores the window. A document's score is
that of its worst window, over all overlapping windows of the whole text. The network is trained
with numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tokenizers import CUT, FIRST, WordTable

WINDOW, STRIDE = 48, 32
STATES, INPUTS = 8, 12
WORD_ROWS, CHAR_ROWS = 1 << 15, 1 << 12
#: Labelled documents of each class that are learned from, at most.
SAMPLE = 2500
EPOCHS, BATCH, RATE = 8, 128, 0.01
#: Windows to learn from in all, at least: small samples are gone through more often, in smaller batches.
LEARNED, SMALL_BATCH = 20_000, 32
#: Words scored at once, and embedded at once.
TOGETHER, BLOCK = 1 << 16, 1 << 14
#: Letters of a word; longer ones are cut into several.
LETTERS = 64

Weights = dict[str, np.ndarray]


def plain(word: str) -> str:
    """A word without case and without the marks around it."""
    return word.strip(" \n.,;:!?\"'()[]*#$%&|-_").lower()


def pieces(word: str) -> list[str]:
    """A plain word as it enters the windows: whole, or as consecutive pieces if it is long."""
    return [word[i : i + LETTERS] for i in range(0, len(word), LETTERS)] or [word]


def word_row(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % WORD_ROWS


def char_rows(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of all character trigrams, and how many each word has (one at least)."""
    framed = [f"<{w or ' '}>" for w in words]
    letters = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    sizes = np.fromiter(map(len, framed), np.int64, len(framed))
    rows = (letters[:-2] * 961 + letters[1:-1] * 31 + letters[2:]) % CHAR_ROWS
    inside = np.ones(len(letters), bool)
    ends = np.cumsum(sizes)
    inside[ends - 1] = inside[ends - 2] = False
    return rows[inside[:-2]], sizes - 2


def initial_weights(seed: int = 7) -> Weights:
    rng = np.random.default_rng(seed)
    w = {"words": rng.normal(0, 0.1, (WORD_ROWS, INPUTS)), "chars": rng.normal(0, 0.1, (CHAR_ROWS, INPUTS))}
    for side in "fb":  # forwards and backwards; the three gates lie side by side
        w[f"in_{side}"] = rng.normal(0, INPUTS**-0.5, (INPUTS, 3 * STATES))
        w[f"on_{side}"] = rng.normal(0, STATES**-0.5, (STATES, 3 * STATES))
        w[f"bias_{side}"] = np.zeros(3 * STATES)
    w |= {"attend": rng.normal(0, 0.3, 2 * STATES), "out": rng.normal(0, 0.3, 2 * STATES), "level": np.zeros(1)}
    return {k: v.astype(np.float32) for k, v in w.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(x: Sequence[np.ndarray], live: np.ndarray, on: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each step of ``x`` (projected inputs); rows that aren't live stay as they are."""
    h = np.zeros((len(live[0]), STATES), np.float32)
    states = np.empty((len(live), *h.shape), np.float32)
    for t, ahead in enumerate(live):
        gates = _sigmoid(x[t][:, : 2 * STATES] + h @ on[:, : 2 * STATES])
        update, reset = gates[:, :STATES], gates[:, STATES:]
        fresh = np.tanh(x[t][:, 2 * STATES :] + (reset * h) @ on[:, 2 * STATES :])
        step = update * ahead[:, None]
        if keep is not None:
            keep.append((h, update, reset, fresh, ahead[:, None]))
        h = h + step * (fresh - h)
        states[t] = h
    return states


def _pool(w: Weights, states: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention shares, pooled states and logits of windows."""
    score = np.where(live, states @ w["attend"], np.float32(-1e9))
    share = np.exp(score - score.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbs->bs", share, states)
    return share, pooled, pooled @ w["out"] + w["level"]


def _gradients(w: Weights, x: np.ndarray, live: np.ndarray, wrong) -> tuple[Weights, np.ndarray]:
    """Gradients of the loss for inputs ``x`` (steps, windows, inputs); ``wrong`` maps logits to errors."""
    kept, sides = {"f": [], "b": []}, []
    for side, way in (("f", slice(None)), ("b", slice(None, None, -1))):
        projected = x[way] @ w[f"in_{side}"] + w[f"bias_{side}"]
        sides.append(_read(projected, live[way], w[f"on_{side}"], kept[side])[way])
    states = np.concatenate(sides, axis=2)
    share, pooled, logits = _pool(w, states, live)
    error = wrong(logits)
    g = {"out": pooled.T @ error, "level": error.sum(keepdims=True)}
    to_pooled = error[:, None] * w["out"]
    to_share = np.einsum("bs,tbs->tb", to_pooled, states)
    to_score = share * (to_share - (share * to_share).sum(axis=0))
    g["attend"] = np.einsum("tb,tbs->s", to_score, states)
    to_states = share[:, :, None] * to_pooled + to_score[:, :, None] * w["attend"]
    to_x = np.zeros_like(x)
    for k, (side, way) in enumerate((("f", slice(None)), ("b", slice(None, None, -1)))):
        on, own = w[f"on_{side}"], to_states[way][:, :, k * STATES : (k + 1) * STATES]
        to_on, to_gates = np.zeros_like(on), np.zeros((*x.shape[:2], 3 * STATES), np.float32)
        to_h = np.zeros_like(own[0])
        for t in range(len(x) - 1, -1, -1):
            h, update, reset, fresh, ahead = kept[side][t]
            to_h = to_h + own[t]
            step = to_h * ahead
            to_fresh = step * update * (1 - fresh**2)
            back = to_fresh @ on[:, 2 * STATES :].T
            to_update = step * (fresh - h) * update * (1 - update)
            to_reset = back * h * reset * (1 - reset)
            to_gates[t] = np.concatenate([to_update, to_reset, to_fresh], axis=1)
            to_on[:, : 2 * STATES] += h.T @ to_gates[t][:, : 2 * STATES]
            to_on[:, 2 * STATES :] += (reset * h).T @ to_fresh
            to_h = to_h - step * update + back * reset + to_gates[t][:, : 2 * STATES] @ on[:, : 2 * STATES].T
        g[f"on_{side}"], g[f"bias_{side}"] = to_on, to_gates.sum(axis=(0, 1))
        g[f"in_{side}"] = np.einsum("tbi,tbg->ig", x[way], to_gates)
        to_x += (to_gates @ w[f"in_{side}"].T)[way]
    return g, to_x


def _windows(n: int) -> range | list[int]:
    """First words of the overlapping windows that cover ``n`` words."""
    return range(0, max(n - WINDOW + STRIDE, 1), STRIDE)


def embed(w: Weights, words: np.ndarray, chars: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Input vectors of words, given their embedding rows and ``sizes`` character rows each."""
    x, ends = w["words"][words], np.cumsum(sizes)
    for b in range(0, len(words), BLOCK):
        own, end = sizes[b : b + BLOCK], ends[b : b + BLOCK]
        first = end[0] - own[0]
        x[b : b + BLOCK] += np.add.reduceat(w["chars"][chars[first : end[-1]]], end - own - first) / own[:, None].astype(np.float32)
    return x


class Inputs:
    """The distinct words of a training sample and their embedding rows."""

    def __init__(self, texts: Sequence[str]):
        number: dict[str, int] = {"": 0}  # also the place after a text's end
        self.texts = [
            np.array([number.setdefault(p, len(number)) for w in t.split() for p in pieces(plain(w))], np.int64) for t in texts
        ]
        self.word = np.array([word_row(w) for w in number], np.int64)
        self.chars, self.sizes = char_rows(list(number))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def rows(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        return self.word[numbers], self.chars[np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(ends[-1])], sizes


def train(texts: Sequence[str], labels: Sequence[int], seed: int = 7) -> Weights:
    """Weights learned from whole labelled texts.

    Only documents are labelled, not windows, so each epoch learns from the window of each document
    that looks worst so far; at first, that with the words most typical of toxic documents.
    """
    rng, w = np.random.default_rng(seed), initial_weights(seed)
    if not len(texts):
        return w
    inputs, y = Inputs(texts), np.array(labels, np.float32)
    n_words = len(inputs.word)
    seen = np.zeros((2, n_words))
    for own, label in zip(inputs.texts, labels, strict=True):
        seen[int(label), np.unique(own)] += 1
    of_class = np.bincount(y.astype(int), minlength=2)[:, None]
    odds = np.diff(np.log((seen + 0.5) / (of_class + 1)), axis=0)[0]
    # A word has to be seen a few times to be typical of anything.
    odds *= seen.sum(axis=0) / (seen.sum(axis=0) + 3)
    np.put(w["words"][:, 0], inputs.word, odds)

    rows = [(k, at) for k, own in enumerate(inputs.texts) for at in _windows(len(own))]
    owner, first = np.array(rows, np.int64).T
    flat = np.concatenate([np.append(own, np.zeros(WINDOW, np.int64)) for own in inputs.texts])
    begins = np.cumsum([0] + [len(own) + WINDOW for own in inputs.texts[:-1]])
    ends = np.array([len(own) for own in inputs.texts])
    steps = np.arange(WINDOW)[:, None]
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}
    gain = np.concatenate([[0], np.cumsum(np.where(odds[flat] > 1, odds[flat], 0))])
    looks = gain[np.minimum(begins[owner] + first + WINDOW, len(flat))] - gain[begins[owner] + first]
    count = 0
    size = min(max(len(texts) // 10, SMALL_BATCH), BATCH)
    # An epoch has a window of each document and half as many others.
    for epoch in range(max(EPOCHS, LEARNED * 2 // (3 * len(texts)))):
        if epoch and epoch % 3 == 0:
            vectors = embed(w, *inputs.rows(np.arange(n_words)))
            ready = np.concatenate([vectors @ w[f"in_{s}"] + w[f"bias_{s}"] for s in "fb"], axis=1)
            looks = _score(w, ready, begins[owner] + first, ends[owner] - first, flat)
        order = np.lexsort((rng.random(len(looks)), -looks, owner))
        worst = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
        any_ = rng.permutation(np.flatnonzero(y[owner] == 0))[: len(worst) // 2]
        chosen = rng.permutation(np.concatenate([worst, any_]))
        for b in range(0, len(chosen), size):
            own = chosen[b : b + size]
            words = flat[begins[owner[own]] + first[own] + steps]
            live = first[own] + steps < np.maximum(ends[owner[own]], 1)
            numbers, place = np.unique(words, return_inverse=True)
            word, chars, sizes = inputs.rows(numbers)
            x = embed(w, word, chars, sizes)[place.reshape(words.shape)]
            g, to_x = _gradients(w, x, live, lambda z, own=own: (_sigmoid(z) - y[owner[own]]) / len(own))
            to_word = np.zeros((len(numbers), INPUTS), np.float32)
            np.add.at(to_word, place.ravel(), to_x.reshape(-1, INPUTS))
            g["words"], g["chars"] = np.zeros_like(w["words"]), np.zeros_like(w["chars"])
            np.add.at(g["words"], word, to_word)
            np.add.at(g["chars"], chars, np.repeat(to_word / sizes[:, None].astype(np.float32), sizes, axis=0))
            count += 1
            for k, (m, v) in moments.items():
                m += 0.1 * (g[k] - m)
                v += 0.01 * (g[k] ** 2 - v)
                w[k] -= RATE * (m / (1 - 0.9**count)) / (np.sqrt(v / (1 - 0.99**count)) + 1e-6)
    return w


def _score(
    w: Weights, ready: np.ndarray, begins: np.ndarray, sizes: np.ndarray, flat: np.ndarray | None = None
) -> np.ndarray:
    """Logits of windows of projected words, which ``flat`` numbers if it is given.

    A window begins at ``begins`` and has ``sizes`` words, or all of its length if that is more.
    """
    out, last = np.empty(len(begins), np.float32), len(ready if flat is None else flat) - 1
    for b in range(0, len(begins), 2048):
        at, live = begins[b : b + 2048], np.arange(WINDOW)[:, None] < np.maximum(sizes[b : b + 2048], 1)
        places = [np.minimum(at + t, last) for t in range(WINDOW)]
        x = [ready[p if flat is None else flat[p]] for p in places]
        ahead = _read([v[:, : 3 * STATES] for v in x], live, w["on_f"])
        behind = _read([v[:, 3 * STATES :] for v in x[::-1]], live[::-1], w["on_b"])[::-1]
        out[b : b + 2048] = _pool(w, np.concatenate([ahead, behind], axis=2), live)[2]
    return out


class Scorer:
    """Scores whole texts; each distinct word is embedded and projected once."""

    def __init__(self, w: Weights):
        self.w, self.words = w, WordTable(self.project, entries=200_000)

    def project(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        parts = [pieces(plain(t)) for t in texts]
        own = [p for ps in parts for p in ps]
        x = embed(self.w, np.array([word_row(t) for t in own], np.int64), *char_rows(own))
        ready = np.concatenate([x @ self.w[f"in_{s}"] + self.w[f"bias_{s}"] for s in "fb"], axis=1).astype(np.float32)
        joined, step = ready.tobytes(), 4 * ready.shape[1]
        ends = [step * n for n in accumulate(map(len, parts))]
        return [joined[i:k] for i, k in zip([0, *ends], ends)]

    def scores(self, texts: Iterator[str | None]) -> Iterator[float]:
        # One blank between words and none of the characters that mark cuts.
        even = (" ".join((t or "").replace(CUT, " ").replace(FIRST, " ").split()) for t in texts)
        part, size = [], 0
        for value in self.words.values(even):
            part.append(np.frombuffer(value, np.float32).reshape(-1, 6 * STATES))
            size += len(part[-1])
            if size >= TOGETHER:
                yield from self._worst(part)
                part, size = [], 0
        if part:
            yield from self._worst(part)

    def _worst(self, texts: list[np.ndarray]) -> list[float]:
        sizes = np.array([len(t) for t in texts])
        first = [np.array(_windows(n)) for n in sizes]
        counts = np.array([len(f) for f in first])
        begins = np.repeat(np.cumsum(sizes) - sizes, counts) + np.concatenate(first)
        left = np.repeat(sizes, counts) - np.concatenate(first)
        logits = _score(self.w, np.concatenate(texts), begins, left)
        return _sigmoid(np.maximum.reduceat(logits, np.cumsum(counts) - counts).astype(float)).tolist()


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = SAMPLE,
) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    Learns from at most ``sample`` labelled documents of each class, taken by a hash of their ids,
    none of them held out. Ids and labels serve to find that sample; a score depends on the text
    alone. Null and empty texts get the score of a text without words. Rows without a label or id
    are scored but not learned from.
    """
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    some = [
        known.where(F.col("label") == c).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1)
    ]
    rows = own.join(some[0].unionByName(some[1]), "doc_id").orderBy("doc_id", "text", "label").collect()
    weights = train([r.text or "" for r in rows], [r.label for r in rows])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(weights)
        for b in batches:
            scores = pa.array(list(scorer.scores(t.as_py() for t in b.column(1))), pa.float64())
            yield pa.RecordBatch.from_arrays([b.column(0), scores], ["doc_id", "score"])

    return own.mapInArrow(score, "doc_id long, score double").select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
