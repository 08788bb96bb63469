"""Toxicity: a bidirectional gated recurrent network over all overlapping windows of a text.

Each word enters as a few numbers: the log-odds, in toxic against clean labelled
texts, of the whole word and of its first and last characters, so that a word with
a changed letter is still known by the rest.  A GRU reads a window of
words forwards, another backwards; attention picks the words that matter and a
logistic unit scores the window.  A text's score is that of its worst window, so
one insult in a long text counts as much as in a short one.

The network is trained in numpy, by one task, on a bounded sample of labelled texts.  The
log-odds of a training text leave out its own part of the sample, otherwise the
network would trust words that only that text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.llm import words
from tickstream.llm.learning import labelled_sample, learn
from tickstream.llm.steps import limit_batches

SAMPLE = 4_000
LENGTH, STEP = 32, 16
PREFIXES = (4, 5, 6, 7, 8)
ENDINGS = (4, 5, 6, 7, 8)
SLOTS = 1 << 18
HIDDEN, ATTENTION = 8, 6
FOLDS = 5
THRESHOLD = 0.3
_BATCH = 4096
Parameters = dict[str, np.ndarray]


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[words.Words, np.ndarray]:
    """The words of the texts and, per word, its table slots: the whole word, then its beginnings and its endings in bytes."""
    w = words.split_words(data, offsets, words.ALPHANUMERIC, lower=True)
    values = words._BYTE_VALUES[words._LOWER[data]]
    slots = np.empty((len(w), 1 + len(PREFIXES) + len(ENDINGS)), np.int32)
    slots[:, 0] = w.hash & np.uint64(SLOTS - 1)
    for kind, n in enumerate(PREFIXES, 1):
        slots[:, kind] = words.hash_ranges(values, w.start, np.minimum(w.end, w.start + n), words._BYTE_BASE) & np.uint64(SLOTS - 1)
    for kind, n in enumerate(ENDINGS, 1 + len(PREFIXES)):
        slots[:, kind] = words.hash_ranges(values, np.maximum(w.start, w.end - n), w.end, words._SECOND_BASE) & np.uint64(SLOTS - 1)
    return w, slots


def _document_counts(row: np.ndarray, slots: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """In how many of the chosen texts each slot occurs, for one kind of input."""
    inside = chosen[row]
    pairs = np.unique(row[inside] * SLOTS + slots[inside])
    return np.bincount(pairs % SLOTS, minlength=SLOTS).astype(np.float32)


def _log_odds(toxic: np.ndarray, clean: np.ndarray, rate: float) -> np.ndarray:
    return (np.log((toxic + rate) / (clean + 1 - rate)) - np.log(rate / (1 - rate))).astype(np.float32)


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and text of every window; a text without words has one empty window."""
    n = np.diff(first)
    count = np.maximum(1, -(-(n - LENGTH) // STEP) + 1)
    row = np.repeat(np.arange(len(n)), count)
    begin = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    return first[row] + begin, np.minimum(LENGTH, n[row] - begin), row


def _start(inputs: int, seed: int = 7) -> Parameters:
    rng = np.random.default_rng(seed)
    shapes = {"out": (2 * HIDDEN,), "attend": (2 * HIDDEN, ATTENTION), "pick": (ATTENTION,)}
    for side in ("ahead", "back"):
        shapes |= {f"{side}_x": (inputs, 3 * HIDDEN), f"{side}_h": (HIDDEN, 3 * HIDDEN)}
    p = {k: (rng.normal(size=s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
    return p | {"ahead_b": np.zeros(3 * HIDDEN, np.float32), "back_b": np.zeros(3 * HIDDEN, np.float32), "bias": np.full(1, -2, np.float32)}


def _read(p: Parameters, side: str, x: np.ndarray, there: np.ndarray, kept: list | None) -> np.ndarray:
    """The states of one GRU over ``x`` (step, window, input); steps that are not there leave the state as it is."""
    steps = range(len(x)) if side == "ahead" else range(len(x) - 1, -1, -1)
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    states = np.empty((*x.shape[:2], HIDDEN), np.float32)
    given = x @ p[f"{side}_x"] + p[f"{side}_b"]
    for t in steps:
        past = h @ p[f"{side}_h"]
        gates = 0.5 * np.tanh(0.5 * (given[t, :, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])) + 0.5
        hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[t, :, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
        before, h = h, np.where(there[t][:, None], new + hold * (h - new), h)
        states[t] = h
        if kept is not None:
            kept.append((t, before, past, hold, reset, new))
    return states


def window_logits(p: Parameters, x: np.ndarray, there: np.ndarray, kept: dict | None = None) -> np.ndarray:
    """The log-odds that each window is toxic; ``kept`` receives what the gradient needs."""
    runs = {side: [] if kept is not None else None for side in ("ahead", "back")}
    states = np.concatenate([_read(p, side, x, there, runs[side]) for side in runs], 2)
    looks = np.tanh(states @ p["attend"])
    scores = np.where(there, looks @ p["pick"], -1e9)
    weights = np.exp(scores - scores.max(0)) * there
    weights /= np.maximum(weights.sum(0), 1e-9)
    pooled = np.einsum("tb,tbh->bh", weights, states)
    if kept is not None:
        kept |= {"runs": runs, "states": states, "looks": looks, "weights": weights, "pooled": pooled}
    return pooled @ p["out"] + p["bias"][0]


def _gradient(p: Parameters, x: np.ndarray, there: np.ndarray, k: dict, slope: np.ndarray) -> Parameters:
    """The gradient of the loss, given its slope by each window's log-odds."""
    g = {"out": k["pooled"].T @ slope, "bias": slope.sum(keepdims=True)}
    pooled = slope[:, None] * p["out"]
    by_weight = np.einsum("bh,tbh->tb", pooled, k["states"])
    by_score = k["weights"] * (by_weight - (k["weights"] * by_weight).sum(0))
    by_look = by_score[..., None] * p["pick"] * (1 - k["looks"] ** 2)
    g["pick"] = np.einsum("tb,tba->a", by_score, k["looks"])
    g["attend"] = np.einsum("tbh,tba->ha", k["states"], by_look)
    by_state = k["weights"][..., None] * pooled + by_look @ p["attend"].T
    for i, side in enumerate(("ahead", "back")):
        own = by_state[..., i * HIDDEN : (i + 1) * HIDDEN]
        gx, gh, gb = (np.zeros_like(p[f"{side}_{n}"]) for n in "xhb")
        back = np.zeros_like(own[0])
        for t, before, past, hold, reset, new in reversed(k["runs"][side]):
            back = back + own[t]
            live = np.where(there[t][:, None], back, 0)
            by_new = live * (1 - hold) * (1 - new**2)
            by_hold = live * (before - new) * hold * (1 - hold)
            by_reset = by_new * past[:, 2 * HIDDEN :] * reset * (1 - reset)
            by_given = np.concatenate((by_hold, by_reset, by_new), 1)
            by_past = np.concatenate((by_hold, by_reset, by_new * reset), 1)
            gx += x[t].T @ by_given
            gh += before.T @ by_past
            gb += by_given.sum(0)
            back = np.where(there[t][:, None], live * hold + by_past @ p[f"{side}_h"].T, back)
        g |= {f"{side}_x": gx, f"{side}_h": gh, f"{side}_b": gb}
    return g


def _logits(p: Parameters, inputs: np.ndarray, start: np.ndarray, n: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), np.float32)
    for a in range(0, len(start), _BATCH):
        there = np.arange(LENGTH)[:, None] < n[a : a + _BATCH]
        at = np.where(there, start[a : a + _BATCH] + np.arange(LENGTH)[:, None], len(inputs) - 1)
        out[a : a + _BATCH] = window_logits(p, inputs[at], there)
    return out


def _inputs(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The inputs of each word, with a row of zeros at the end for steps that are not there."""
    out = np.zeros((len(slots) + 1, len(table)), np.float32)
    for kind in range(len(table)):
        out[:-1, kind] = table[kind][slots[:, kind]]
    return out


def train(sample: pa.Table, rounds: int = 6) -> tuple[np.ndarray, Parameters]:
    """Fits the log-odds tables and the network to a table of ``text`` and ``label`` (0 or 1).

    Each round finds the worst of all windows of every text and steps along the
    gradient of the logistic loss there; the first round takes the window with the
    strongest word.  Half of the texts in a step show only some beginnings and
    endings of their words, as if letters were changed, so the network doesn't rely
    on whole words.  Without labels of both kinds every score is low.
    """
    label = sample["label"].to_numpy().astype(np.float32)
    kinds = 1 + len(PREFIXES) + len(ENDINGS)
    if not len(label) or label.min() == label.max():
        return np.zeros((kinds, SLOTS), np.float32), _start(kinds)
    counts, parts = [], []
    for _, _, data, offsets in words.text_slices(sample["text"]):
        w, own = word_slots(data, offsets)
        counts.append(np.diff(w.first))
        parts.append(own)
    slots, first, rate = np.concatenate(parts), np.append(0, np.cumsum(np.concatenate(counts))), float(label.mean())
    text = np.repeat(np.arange(len(label)), np.diff(first))
    del parts
    fold = np.arange(len(label)) % FOLDS
    table, inputs = np.empty((kinds, SLOTS), np.float32), np.zeros((len(slots) + 1, kinds), np.float32)
    for kind in range(kinds):
        own = slots[:, kind]
        counts = [[_document_counts(text, own, (fold == f) & (label == y)) for f in range(FOLDS)] for y in (0, 1)]
        clean, toxic = (sum(c) for c in counts)
        table[kind] = _log_odds(toxic, clean, rate)
        for f in range(FOLDS):
            mine = np.flatnonzero(fold[text] == f)
            inputs[mine, kind] = _log_odds(toxic - counts[1][f], clean - counts[0][f], rate)[own[mine]]
    start, n, row = _windows(first)

    p = _start(kinds)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
    strength = np.array([inputs[s : s + m].max(1).max() if m > 0 else 0.0 for s, m in zip(start, n, strict=True)], np.float32)
    rng, step = np.random.default_rng(11), 0
    for r in range(rounds):
        if r:
            strength = _logits(p, inputs, start, n)
        worst = np.lexsort((-strength, row))[np.searchsorted(row, np.arange(len(label)))]
        for _ in range(60):
            docs = rng.permutation(len(worst))[:256]
            win = worst[docs]
            there = np.arange(LENGTH)[:, None] < n[win]
            known = np.where(rng.random((len(docs), 1)) < 0.5, 99, rng.integers(3, 9, (len(docs), 2)))  # letters at both ends
            shown = np.concatenate((known.min(1, keepdims=True) == 99, known[:, :1] >= PREFIXES, known[:, 1:] >= ENDINGS), 1)
            x = inputs[np.where(there, start[win] + np.arange(LENGTH)[:, None], len(inputs) - 1)] * shown.astype(np.float32)
            kept: dict = {}
            slope = 1 / (1 + np.exp(-window_logits(p, x, there, kept))) - label[docs]
            step += 1
            for k, g in _gradient(p, x, there, kept, slope / len(docs)).items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p[k] = (p[k] - 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return table, p


def score(docs: DataFrame, model: tuple[np.ndarray, Parameters], text_col: str = "text") -> DataFrame:
    """Adds ``toxicity``, the probability that the text is toxic, to every row.

    All words of all texts are read, in windows of ``LENGTH`` words that overlap
    by half, so any expression of up to 17 words is whole in one of them.  A null or
    empty text gets the score of an empty window.  A column of that name is replaced.
    """
    limit_batches(docs.sparkSession)
    rows = docs.drop("toxicity")
    sent = docs.sparkSession.sparkContext.broadcast(model)
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, p = sent.value
        for batch in batches:
            for a, b, data, offsets in words.text_slices(batch.column(names.index(text_col)), 1 << 20):
                w, slots = word_slots(data, offsets)
                start, n, row = _windows(w.first)
                worst = np.maximum.reduceat(_logits(p, _inputs(table, slots), start, n), np.searchsorted(row, np.arange(b - a)))
                scores = 1 / (1 + np.exp(-worst.astype(np.float64)))
                yield pa.record_batch([*(c.slice(a, b - a) for c in batch.columns), pa.array(scores)], names=[*names, "toxicity"])

    return rows.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "toxicity double"]))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row's label is kept from training: a quarter of all ids."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> tuple[np.ndarray, Parameters]:
    """Trains on at most ``most`` labelled rows that are not held out."""
    return learn(labelled_sample(docs, labels, F.col("toxic"), ~held_out(), most), train)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with their own columns."""
    marked = docs.toDF(*(f"__{c}" for c in docs.columns))
    return score(marked, fit(docs, labels), "__text").where(F.col("toxicity") < threshold).drop("toxicity").toDF(*docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document of the folder; learned from its labels that are not held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = score(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
