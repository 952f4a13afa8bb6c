"""Identify languages with a byte convolutional network.

The network reads a window of bytes: each byte becomes a short vector, filters
of several widths slide over the window, each filter keeps its highest
response, and a softmax layer turns these into language probabilities.  It is
trained in numpy on windows of labelled texts, and needs no tokenizer.

A text is cut into windows of fixed length that are scored in batches; the
mean log probability over all its windows gives the text's language.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import whole_text
from marquee.storage import saved

WINDOW = 256
WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 8
VECTOR = 4
#: Labelled windows that the network is trained on at most.
TRAINING_WINDOWS = 8000
WINDOWS_OF_A_TEXT = 8
EPOCHS = 12
UNDETERMINED = "und"
_WINDOWS_AT_ONCE = 256


@dataclasses.dataclass
class ByteNetwork:
    """Weights: byte vectors, filters side by side, and the softmax layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """The byte vectors under the widest filter at each place."""
        rows, length = windows.shape
        wide = max(WIDTHS)
        flat = self.vectors[windows].reshape(rows, length * VECTOR)
        return np.lib.stride_tricks.sliding_window_view(flat, wide * VECTOR, axis=1)[:, ::VECTOR]

    def responses(self, windows: np.ndarray) -> np.ndarray:
        return self.patches(windows).reshape(-1, self.filters.shape[0]) @ self.filters

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        peaks = self.responses(windows).reshape(len(windows), -1, self.filters.shape[1]).max(axis=1)
        return _log_softmax(np.maximum(peaks + self.bias, 0) @ self.out + self.out_bias)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _new_network(languages: list[str], rng: np.random.Generator) -> tuple[ByteNetwork, np.ndarray]:
    """Random weights, and a mask that holds narrow filters to their width."""
    n = len(WIDTHS) * FILTERS_PER_WIDTH
    rows = np.arange(max(WIDTHS) * VECTOR)[:, None]
    mask = (rows < np.repeat(WIDTHS, FILTERS_PER_WIDTH) * VECTOR).astype(np.float32)
    normal = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
    filters = normal(len(rows), n) * mask / np.sqrt(mask.sum(axis=0))
    zeros = lambda size: np.zeros(size, dtype=np.float32)
    return ByteNetwork(languages, normal(256, VECTOR), filters, zeros(n), normal(n, len(languages)) * 0.1, zeros(len(languages))), mask


def train(windows: np.ndarray, labels: list[str], epochs: int = EPOCHS, seed: int = 0) -> ByteNetwork:
    """Fit the network to labelled windows of bytes by Adam."""
    rng = np.random.default_rng(seed)
    languages, targets = np.unique(np.asarray(labels, dtype=object).astype(str), return_inverse=True)
    net, mask = _new_network(languages.tolist(), rng)
    names = ("vectors", "filters", "bias", "out", "out_bias")
    moments = {name: (np.zeros_like(getattr(net, name)), np.zeros_like(getattr(net, name))) for name in names}
    step, size = 0, 64
    # Rare languages are shown again until each has a quarter of an even share.
    rows = [np.flatnonzero(targets == language) for language in range(len(languages))]
    shown = np.concatenate([np.resize(own, max(len(own), len(windows) // (4 * len(rows)))) for own in rows])
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(shown), max(1, len(shown) // size)):
            step += 1
            grads = _gradients(net, windows[batch], targets[batch])
            grads["filters"] *= mask
            for name in names:
                mean, square = moments[name]
                mean += 0.1 * (grads[name] - mean)
                square += 0.001 * (grads[name] ** 2 - square)
                rate = 0.005 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                getattr(net, name)[...] -= rate * mean / (np.sqrt(square) + 1e-8)
    return net


def _gradients(net: ByteNetwork, windows: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
    """Mean gradients of the cross-entropy; they flow through each filter's peak only."""
    rows, filters = len(windows), net.filters.shape[1]
    patches = net.patches(windows)
    responses = (patches.reshape(-1, net.filters.shape[0]) @ net.filters).reshape(rows, -1, filters)
    places = responses.argmax(axis=1)
    peaks = np.take_along_axis(responses, places[:, None], axis=1)[:, 0] + net.bias
    hidden = np.maximum(peaks, 0)
    errors = np.exp(_log_softmax(hidden @ net.out + net.out_bias))
    errors[np.arange(rows), targets] -= 1
    errors /= rows
    back = (errors @ net.out.T) * (peaks > 0)
    at_peak = patches[np.arange(rows)[:, None], places]
    vectors = np.zeros_like(net.vectors)
    under = places[:, :, None] + np.arange(max(WIDTHS))
    read = windows[np.arange(rows)[:, None, None], under]
    np.add.at(vectors, read, (back[:, :, None] * net.filters.T).reshape(*read.shape, VECTOR))
    return {
        "vectors": vectors,
        "filters": np.einsum("rf,rfk->kf", back, at_peak),
        "bias": back.sum(axis=0),
        "out": hidden.T @ errors,
        "out_bias": errors.sum(axis=0),
    }


def cut(text: bytes) -> np.ndarray:
    """A text as windows of bytes, the last one filled up with zeros."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), dtype=np.uint8).reshape(rows, WINDOW)


def _drawn_windows(texts: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` windows of ``texts`` (text, lang), as evenly from the languages as they allow.

    Which windows are drawn, and where in the text they lie, follows from a
    hash of the text, so a rerun repeats it.  Little more than the result
    leaves the reading tasks.
    """
    parts = F.least(F.ceil(F.length("text") / WINDOW), F.lit(WINDOWS_OF_A_TEXT)).cast("int")
    counts = saved(texts.groupBy("lang").agg(F.sum(parts).alias("windows")))
    share = limit / max(counts.count(), 1)
    # Evenly spread from 0 to the number of the language's windows.
    mark = F.shiftrightunsigned(F.xxhash64("text", "part"), 11) / 2.0**53 * F.col("windows")
    marked = texts.join(counts, "lang").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn("mark", mark)
    near = marked.where(F.col("mark") < 1.2 * share)
    stride = F.greatest(F.length("text") - WINDOW, F.lit(0)) / parts
    start = F.floor((F.col("part") + F.pmod(F.xxhash64("text"), F.lit(1000)) / 1000) * stride).cast("int") + 1
    windows = near.select("mark", "lang", F.substring("text", start, F.lit(WINDOW)).alias("window")).distinct()
    return windows.orderBy("mark", "lang", "window").limit(limit).select("lang", "window")


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", limit: int = TRAINING_WINDOWS) -> ByteNetwork | None:
    """Train on at most ``limit`` windows of labelled texts, drawn evenly from the languages.

    A text gives one window, and a long one up to ``WINDOWS_OF_A_TEXT``, so a
    language with few texts is learned from all of them.  Repeated texts count
    once.  Returns nothing where no text has a label.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    sample = _drawn_windows(rows.where(F.col("text").rlike(r"\p{L}")), limit).toPandas()
    if not len(sample):
        return None
    return train(np.concatenate([cut(text.encode())[:1] for text in sample["window"]]), sample["lang"].tolist())


def _scored(net: ByteNetwork, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The best language of each text and its probability."""
    totals = np.zeros((len(texts), len(net.languages)))
    counts = np.zeros(len(texts))
    pending, owners = [], []

    def flush() -> None:
        windows, owner = np.concatenate(pending), np.concatenate(owners)
        for at in range(0, len(windows), _WINDOWS_AT_ONCE):
            part = slice(at, at + _WINDOWS_AT_ONCE)
            np.add.at(totals, owner[part], net.log_probabilities(windows[part]))
        np.add.at(counts, owner, 1)
        pending.clear()
        owners.clear()

    for i, text in enumerate(texts):
        windows = cut(text.encode("utf-8", "replace"))
        pending.append(windows)
        owners.append(np.full(len(windows), i))
        if sum(map(len, pending)) >= 8 * _WINDOWS_AT_ONCE:
            flush()
    if pending:
        flush()
    chances = np.exp(_log_softmax(totals / np.maximum(counts, 1)[:, None]))
    best = chances.argmax(axis=1)
    return np.asarray(net.languages, dtype=object)[best], chances[np.arange(len(texts)), best]


def identify(docs: DataFrame, net: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (0 to 1) of every document.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text where there was nothing to learn from.  Every row gives one row.
    """
    text = whole_text(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), text.rlike(r"\p{L}").alias("readable"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame({"id": batch["id"], "lang_pred": UNDETERMINED, "score": 0.0})
            readable = batch["readable"].to_numpy(dtype=bool)
            if net is not None and readable.any():
                languages, chances = _scored(net, batch["text"][readable])
                found["lang_pred"] = found["lang_pred"].astype(object)
                found.loc[readable, "lang_pred"], found.loc[readable, "score"] = languages, chances
            yield found

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(score, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
