"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text in both directions and gives every byte a
probability for each language; a document's probabilities are the means over all of its
bytes. It is trained in numpy by backpropagation through time on a bounded sample of
labelled text windows, then broadcast. Whole texts are read in windows of fixed length,
so a batch of documents of any length runs as a few large matrix products per byte column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.words import text_bytes

WINDOW = 96  # bytes
HIDDEN = 8
SAMPLE_DOCS = 1500  # labelled documents that the network is trained on
UNKNOWN = "und"


class ByteNetwork:
    """A gated recurrent network per direction and one output layer over both.

    Arrays are laid out (unit, text window), so that gates are contiguous rows. A direction
    has input weights ``w`` (3H, 256), recurrent weights ``u`` (3H, H) and output weights
    ``v`` (K, H); gates come in the order update, reset, candidate. Update and reset use
    sigmoid(x) = (1 + tanh(x / 2)) / 2.
    """

    def __init__(self, languages: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.params = {"bias": np.zeros((languages, 1), np.float32)}
        for way in ("ahead", "back"):
            for name, shape, scale in (("w", (3 * HIDDEN, 256), 0.3), ("u", (3 * HIDDEN, HIDDEN), 0.3),
                                       ("v", (languages, HIDDEN), 0.3)):
                self.params[f"{name}_{way}"] = rng.normal(0, scale, shape).astype(np.float32)

    def _run(self, text: np.ndarray, way: str, keep: list | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """(position, state) along the rows of ``text`` (window length, windows)."""
        w, u = self.params[f"w_{way}"], self.params[f"u_{way}"]
        h = np.zeros((HIDDEN, text.shape[1]), np.float32)
        for t in range(len(text)) if way == "ahead" else range(len(text) - 1, -1, -1):
            x, r = np.take(w, text[t], axis=1, mode="clip"), u @ h
            gates = x[:2 * HIDDEN] + r[:2 * HIDDEN]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate = r[2 * HIDDEN:] * gates[HIDDEN:]
            candidate += x[2 * HIDDEN:]
            np.tanh(candidate, out=candidate)
            if keep is not None:
                keep.append((t, h, gates, candidate, r[2 * HIDDEN:]))
            h = h - candidate
            h *= gates[:HIDDEN]
            h += candidate
            yield t, h

    def positions(self, text: np.ndarray) -> np.ndarray:
        """Language probabilities (position, language, window) of every byte."""
        out = np.empty((len(text), len(self.params["bias"]), text.shape[1]), np.float32)
        for t, h in self._run(text, "ahead"):
            np.matmul(self.params["v_ahead"], h, out=out[t])
        for t, h in self._run(text, "back"):
            out[t] += self.params["v_back"] @ h
        out += self.params["bias"]
        np.exp(out, out=out)
        out /= out.sum(axis=1, keepdims=True)
        return out

    def gradients(self, text: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy over all bytes, and its gradients through time."""
        states, caches = {}, {"ahead": [], "back": []}
        logits = np.zeros((len(text), len(self.params["bias"]), text.shape[1]), np.float32) + self.params["bias"]
        for way, cache in caches.items():
            states[way] = dict(self._run(text, way, cache))
            for t, h in states[way].items():
                logits[t] += self.params[f"v_{way}"] @ h
        logits -= logits.max(axis=1, keepdims=True)
        p = np.exp(logits)
        p /= p.sum(axis=1, keepdims=True)
        columns = np.arange(text.shape[1])
        loss = float(-np.log(p[:, label, columns] + 1e-9).mean())
        p[:, label, columns] -= 1
        p /= text.size
        grads = {"bias": p.sum(axis=(0, 2))[:, None]}
        for way, cache in caches.items():
            u, v = self.params[f"u_{way}"], self.params[f"v_{way}"]
            du, dv = np.zeros_like(u), np.zeros_like(v)
            inputs = np.zeros((3 * HIDDEN, *text.shape), np.float32)
            dh = np.zeros((HIDDEN, text.shape[1]), np.float32)
            for t, h, gates, n, r in reversed(cache):
                z, reset = gates[:HIDDEN], gates[HIDDEN:]
                dv += p[t] @ states[way][t].T
                dh = dh + v.T @ p[t]
                dn = dh * (1 - z) * (1 - n * n)
                step = np.concatenate([dh * (h - n) * z * (1 - z), dn * r * reset * (1 - reset), dn * reset])
                du += step @ h.T
                dh = dh * z + u.T @ step
                inputs[:, t] = step
                inputs[2 * HIDDEN:, t] = dn
            flat = text.reshape(-1)
            grads |= {f"u_{way}": du, f"v_{way}": dv,
                      f"w_{way}": np.stack([np.bincount(flat, row.reshape(-1), 256) for row in inputs]).astype(np.float32)}
        return loss, grads

    def train(self, text: np.ndarray, label: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.02) -> None:
        """Adam over shuffled batches of windows, with a falling learning rate."""
        rng = np.random.default_rng(3)
        first = {k: np.zeros_like(v) for k, v in self.params.items()}
        second = {k: np.zeros_like(v) for k, v in self.params.items()}
        steps, done = epochs * -(-len(label) // batch), 0
        for _ in range(epochs):
            order = rng.permutation(len(label))
            for at in range(0, len(order), batch):
                chosen, done = order[at:at + batch], done + 1
                _, grads = self.gradients(text[:, chosen], label[chosen])
                size = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
                for k, g in grads.items():
                    g = g * min(1.0, 1.0 / (size + 1e-9))
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    step = first[k] / (1 - 0.9 ** done) / (np.sqrt(second[k] / (1 - 0.99 ** done)) + 1e-8)
                    self.params[k] -= (rate * (1 - 0.9 * done / steps) * step).astype(np.float32)


def windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, begins, lengths): all windows over texts; those of text i begin at ``first[i]``."""
    counts = -(-np.diff(starts) // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(counts)), counts)
    begins = starts[text] + (np.arange(first[-1]) - first[text]) * WINDOW
    return first, begins, np.minimum(WINDOW, starts[text + 1] - begins)


def _columns(data: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The windows as columns of bytes, shorter ones filled up with spaces."""
    at = np.arange(WINDOW)[:, None]
    return np.where(at < lengths, data[np.minimum(begins + at, len(data) - 1)], 32)


def document_probabilities(network: ByteNetwork, texts: pa.Array, block: int = 2048) -> np.ndarray:
    """Mean language probabilities over all bytes of each text; zeros for an empty one."""
    data, starts = text_bytes(texts)
    first, begins, lengths = windows(data, starts)
    sums = np.zeros((len(begins) + 1, len(network.params["bias"])))
    for a in range(0, len(begins), block):
        b = min(a + block, len(begins))
        p = network.positions(_columns(data, begins[a:b], lengths[a:b]))
        for short in np.flatnonzero(lengths[a:b] < WINDOW):
            p[lengths[a + short]:, :, short] = 0
        sums[a + 1:b + 1] = p.sum(axis=0).T
    total = np.cumsum(sums, axis=0)
    return (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(starts), 1)[:, None]


def train_network(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], ByteNetwork | None]:
    """Languages and network learned from (doc_id, text, lang), at most ``sample_docs`` rows.

    Each language gets about the same number of documents, chosen by a hash of doc_id, and
    each document gives three windows from different places. Only these windows, a few
    hundred KB, reach the driver.
    """
    labelled = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    if not sizes:
        return [], None
    size = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("lang"))
    draw = (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) + 1) * size
    cut = [F.substring("text", (F.length("text") * F.lit(share)).cast("int") + 1, WINDOW) for share in (0.0, 0.35, 0.7)]
    rows = (labelled.select("lang", draw.alias("draw"), "doc_id", F.array(*cut).alias("cut"))
            .orderBy("draw", "doc_id").limit(sample_docs).select("lang", F.explode("cut").alias("cut")).toArrow())
    languages = sorted(sizes)
    data, starts = text_bytes(rows["cut"])
    lengths = np.minimum(np.diff(starts), WINDOW)
    short = np.arange(2, len(lengths), 3)  # a third is cut further, for texts that end early
    lengths[short] = np.minimum(lengths[short], 5 + short * 7 % 40)
    network = ByteNetwork(len(languages))
    label = np.array([languages.index(x) for x in rows["lang"].to_pylist()])
    network.train(_columns(data, starts[:-1], lengths)[:, lengths > 4], label[lengths > 4])
    return languages, network


def _identify(model):
    """mapInArrow: the first column is the text (null if it has no letter), the rest passes through."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, network = model.value
        for batch in batches:
            p = document_probabilities(network, batch.column(0)) if network else np.zeros((batch.num_rows, 1))
            score = p.max(axis=1)
            names = np.where(score > 0, np.array(languages or [UNKNOWN], object)[p.argmax(axis=1)], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names, pa.string()), pa.array(np.clip(score, 0, 1))],
                [*batch.schema.names[1:], "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, learn_from: Column, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns of ``docs`` (doc_id, text, lang), with lang_pred and score, for every row.

    ``learn_from`` marks the rows whose lang may be learned from; lang and doc_id are not
    used for predictions. ``score`` is the mean probability of the predicted language over
    the whole text. A null text, or one without a letter, is ``und`` with score 0, and so is
    every text when there is nothing to learn from. Repeated rows are answered one by one.
    """
    labelled = docs.where(F.coalesce(learn_from, F.lit(False))).select(
        "doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    model = docs.sparkSession.sparkContext.broadcast(train_network(labelled))
    text = F.col("text").cast("string")
    rows = docs.select(F.when(text.rlike("\\p{L}"), text).alias("read"), *[F.col(f"`{c}`") for c in carry])
    kind = T.StructType([*rows.schema.fields[1:], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_identify(model), kind)
