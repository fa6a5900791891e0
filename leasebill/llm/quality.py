"""Text quality from a byte-level convolutional network, trained and run in numpy.

Bytes are embedded and passed through learned filters. The strongest response
of each filter is taken over overlapping chunks that cover the whole text;
the mean and the maximum over all chunks give one probability.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EMBEDDED, WINDOW, STRIDE, FILTERS = 4, 8, 2, 32
HALF_CHUNK = 256  # bytes; a chunk is two neighbouring halves, so chunks overlap by half
LABELLED_ROWS = 6000
ACCEPTED = 0.3
_BLOCK = 128  # half-chunks at a time, so that their responses stay in the processor's cache


def _laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one buffer, each padded with zeros to whole half-chunks, and their numbers of those."""
    halves = np.array([(len(t) + WINDOW) // HALF_CHUNK + 1 for t in texts], dtype=np.int64)
    joined = b"".join(t.ljust(int(n) * HALF_CHUNK, b"\0") for t, n in zip(texts, halves)) + bytes(WINDOW)
    return np.frombuffer(joined, dtype=np.uint8), halves


class ConvNet:
    def __init__(self, seed: int = 5):
        r = np.random.default_rng(seed)
        f32 = lambda *shape, scale: (r.standard_normal(shape) * scale).astype(np.float32)
        self.p = {"embedding": f32(256, EMBEDDED, scale=0.5), "filters": f32(WINDOW * EMBEDDED, FILTERS, scale=0.2),
                  "bias": np.zeros(FILTERS, np.float32), "out": f32(2 * FILTERS, scale=0.1), "base": np.zeros(1, np.float32)}

    def _windows(self, raw: np.ndarray) -> np.ndarray:
        """The embedded bytes of every window, one row each."""
        e = np.ascontiguousarray(self.p["embedding"][raw])
        n = (len(raw) - WINDOW) // STRIDE
        return np.lib.stride_tricks.as_strided(e, (n, WINDOW * EMBEDDED), (e.strides[0] * STRIDE, e.itemsize))

    def _halves(self, raw: np.ndarray, places: bool = False):
        """The strongest response of each filter in every half-chunk, and on demand where it lies."""
        per_half, strongest, where = HALF_CHUNK // STRIDE, [], []
        for at in range(0, len(raw) - WINDOW, _BLOCK * HALF_CHUNK):
            part = raw[at:min(at + _BLOCK * HALF_CHUNK, len(raw) - WINDOW) + WINDOW]
            responses = (self._windows(part) @ self.p["filters"]).reshape(-1, per_half, FILTERS)
            strongest.append(responses.max(axis=1))
            if places:
                where.append(responses.argmax(axis=1) + (at // STRIDE + np.arange(len(responses)) * per_half)[:, None])
        strongest = np.maximum(np.concatenate(strongest) + self.p["bias"], 0)
        return (strongest, np.concatenate(where)) if places else strongest

    def _chunks(self, halves: np.ndarray, counts: np.ndarray):
        """Neighbouring halves of one text joined; a text of a single half is one chunk."""
        first = np.cumsum(counts) - counts
        after = np.arange(len(halves)) + 1
        after[np.cumsum(counts) - 1] -= 1
        return np.maximum(halves, halves[after]), first, after

    def scores(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.empty(0)
        raw, counts = _laid_out(texts)
        chunks, first, _ = self._chunks(self._halves(raw), counts)
        pooled = np.hstack([np.add.reduceat(chunks, first) / counts[:, None], np.maximum.reduceat(chunks, first)])
        return 1 / (1 + np.exp(-np.clip(pooled @ self.p["out"] + self.p["base"], -30, 30).astype(np.float64)))

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        raw, counts = _laid_out(texts)
        halves, where = self._halves(raw, places=True)
        chunks, first, after = self._chunks(halves, counts)
        text_of = np.repeat(np.arange(len(texts)), counts)
        most = np.maximum.reduceat(chunks, first)
        pooled = np.hstack([np.add.reduceat(chunks, first) / counts[:, None], most])
        error = (1 / (1 + np.exp(-(pooled @ self.p["out"] + self.p["base"]))) - labels).astype(np.float32) / len(texts)
        back = error[:, None] * self.p["out"]
        at_most = (chunks == most[text_of]).astype(np.float32)
        at_most /= np.add.reduceat(at_most, first)[text_of]
        to_chunks = (back[:, :FILTERS] / counts[:, None])[text_of] + back[text_of, FILTERS:] * at_most
        from_first = halves >= halves[after]
        to_halves = np.where(from_first, to_chunks, 0)
        np.add.at(to_halves, after, np.where(from_first, 0, to_chunks))
        to_halves *= halves > 0
        starts = where * STRIDE
        near = raw[starts[:, :, None] + np.arange(WINDOW)]
        seen = self.p["embedding"][near]
        d_filters = np.einsum("hf,hfwe->wef", to_halves, seen, optimize=True)
        to_bytes = to_halves[:, :, None, None] * self.p["filters"].reshape(WINDOW, EMBEDDED, FILTERS).transpose(2, 0, 1)
        flat = near.ravel()
        d_embedding = np.stack([np.bincount(flat, to_bytes[..., k].ravel(), 256) for k in range(EMBEDDED)], axis=1)
        return {"embedding": d_embedding, "filters": d_filters.reshape(WINDOW * EMBEDDED, FILTERS),
                "bias": to_halves.sum(axis=0), "out": pooled.T @ error, "base": error.sum(keepdims=True)}


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01,
          longest: int = 8192, seed: int = 7) -> ConvNet:
    """Fits the network by Adam; a longer text gives one random stretch of ``longest`` bytes per epoch."""
    net, r = ConvNet(), np.random.default_rng(seed)
    mean = {k: np.zeros_like(v) for k, v in net.p.items()}
    square = {k: np.zeros_like(v) for k, v in net.p.items()}
    step, steps = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = r.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen, step = order[at:at + batch], step + 1
            cuts = [int(r.integers(0, max(1, len(texts[i]) - longest + 1))) for i in chosen]
            found = net.gradients([texts[i][c:c + longest] for i, c in zip(chosen, cuts)], labels[chosen])
            for k, g in found.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                now = rate * min(1, step / 20) * (1 - step / (steps + 1))
                net.p[k] -= (now * mean[k] / (1 - 0.9 ** step)
                             / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> ConvNet:
    """A network fitted on at most ``rows`` documents that ``labels`` (doc_id, quality) marks 0 or 1.

    Which rows are taken depends on a hash of their ids. Without any label
    the network is untrained and its scores mean nothing.
    """
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality") \
        .orderBy(F.xxhash64("doc_id"), "quality").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toArrow()
    order = np.argsort(found["doc_id"].to_numpy(), kind="stable")
    texts = [(t or "").encode("utf-8", "surrogatepass") for t in found["text"].to_pylist()]
    labels_ = found["quality"].to_numpy().astype(np.float32)
    return train([texts[i] for i in order], labels_[order]) if len(order) else ConvNet()


def quality_score(net: ConvNet):
    """A column function: the quality (0 to 1) of a whole text; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [net.scores([(t or "").encode("utf-8", "surrogatepass") for t in texts.iloc[at:at + 256]])
                 for at in range(0, len(texts), 256)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")
    return score
