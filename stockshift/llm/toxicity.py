"""Toxic spans and document scores from a linear-chain conditional random field.

Each text is one chain of words with two states, clean and toxic.  A word's evidence
is the sum of learned weights for the word and its first three to six bytes, so
inflected forms count.  Its neighbours act through the chain.  Forward and backward passes give each word's chance
of being toxic in its context.  The document's score is the largest of these.

Labels exist for documents only.  Training words are labelled from them: in a toxic
document, a word is toxic if its beginning occurs in toxic documents and all but
never in clean ones.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockshift.llm.hashing import span_hashes

_BITS = 21
_PREFIXES = (3, 4, 5, 6)
_BLOCK = 64
_BYTES_AT_ONCE = 1 << 20


class ChainModel(NamedTuple):
    weights: np.ndarray  # evidence of each hashed feature for the toxic state
    bias: float
    change: np.ndarray  # log weight of moving from one state to the other: [row: from, column: to]


def _is_word_byte() -> np.ndarray:
    table = np.zeros(256, bool)
    table[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    return table


_WORD_BYTE = _is_word_byte()


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts with Latin letters in lower case, word starts and ends, and each word's text number."""
    coded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    buf = np.frombuffer(b"\n".join([*coded, b""]), np.uint8).copy()
    accented = np.flatnonzero((buf[:-1] == 0xC3) & (buf[1:] >= 0x80) & (buf[1:] <= 0x9E) & (buf[1:] != 0x97)) + 1
    buf[accented] += 32
    buf[(buf >= 65) & (buf <= 90)] += 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], _WORD_BYTE[buf], [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    begins = np.cumsum([0, *[len(c) + 1 for c in coded]])
    return buf, starts, ends, np.searchsorted(begins, starts, "right") - 1


def _features(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Feature numbers of each word, one row for the word and one for each prefix length."""
    cut = [np.minimum(starts + n, ends) for n in _PREFIXES]
    return np.stack([(h + np.uint64(i)) % np.uint64((1 << _BITS) - 1) for i, h in enumerate(span_hashes(buf, starts, ends, *cut))]).astype(np.int64)


def _products(steps: np.ndarray) -> np.ndarray:
    """Running products of 2x2 matrices, ``steps`` of shape (2, 2, n), each scaled to sum one.

    Blocks advance side by side; the same function joins the blocks' totals.
    """
    n = steps.shape[2]
    width = -(-n // _BLOCK)
    padded = np.zeros((2, 2, width * _BLOCK))
    padded[:, :, :n], padded[0, 0, n:], padded[1, 1, n:] = steps, 1, 1
    grid = padded.reshape(2, 2, width, _BLOCK).transpose(3, 0, 1, 2).copy()
    for i in range(1, _BLOCK):
        grid[i] = np.einsum("abn,bcn->acn", grid[i - 1], grid[i])
        grid[i] /= grid[i].sum(axis=(0, 1))
    if width > 1:
        before = _products(grid[-1])[:, :, :-1]
        grid[:, :, :, 1:] = np.einsum("abn,ibcn->iacn", before, grid[:, :, :, 1:])
        grid /= grid.sum(axis=(1, 2))[:, None, None]
    return grid.transpose(1, 2, 3, 0).reshape(2, 2, -1)[:, :, :n]


def marginals(evidence: np.ndarray, owner: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of the toxic state for each word, and of each pair of states for a word and the one before it.

    All chains go through one pass.  A chain's first word forgets the state before it.
    """
    n = len(evidence)
    if not n:
        return np.empty(0), np.empty((2, 2, 0))
    first = np.append(True, owner[1:] != owner[:-1])
    lift = np.exp(np.clip(evidence, -30, 30))
    emit = np.stack([1 / (1 + lift), lift / (1 + lift)])
    move = np.exp(change)[:, :, None] * np.ones(n)
    move[:, :, first] = 1
    steps = move * emit[None]
    steps /= steps.sum(axis=(0, 1))
    ahead = _products(steps).sum(axis=0)
    ahead /= ahead.sum(axis=0)
    behind = np.ones((2, n))
    if n > 1:
        behind[:, :-1] = _products(steps[:, :, :0:-1].transpose(1, 0, 2)).sum(axis=0)[:, ::-1]
        behind /= behind.sum(axis=0)
    joint = ahead * behind
    pairs = np.zeros((2, 2, n))
    pairs[:, :, 1:] = ahead[:, None, :-1] * steps[:, :, 1:] * behind[None, :, 1:]
    pairs[:, :, first] = 0
    pairs /= np.maximum(pairs.sum(axis=(0, 1)), 1e-300)
    return joint[1] / joint.sum(axis=0), pairs


def _telling_features(features: np.ndarray, owner: np.ndarray, bad: np.ndarray) -> list[int]:
    """Features that explain why the toxic texts are toxic, the most telling first.

    A feature must be at least 20 times as frequent in toxic texts as in clean ones.  A
    text that is explained counts less for the next feature.  So the other words of a
    toxic text, or of a group of its copies, are not taken for toxic.
    """
    pairs = np.unique(np.concatenate([row * len(bad) + owner for row in features]))
    feature, text = np.divmod(pairs, len(bad))
    size, toxic = (1 << _BITS) - 1, bad[text]
    dirty = np.bincount(feature[toxic], minlength=size) / bad.sum()
    clean = np.bincount(feature[~toxic], minlength=size) / max(1, (~bad).sum())
    usable = toxic & (dirty > 20 * clean)[feature]
    feature, text, open_share, chosen = feature[usable], text[usable], bad.astype(float), []
    while len(feature):
        gain = np.bincount(feature, open_share[text])
        best = int(gain.argmax())
        if gain[best] < max(1.2, 0.01 * bad.sum()):
            break
        chosen.append(best)
        open_share[text[feature == best]] *= 0.3
        text, feature = text[feature != best], feature[feature != best]
    return chosen


def fit_chain_model(texts: list[str], toxic: list[int], rounds: int = 25) -> ChainModel:
    """Fit the chain to labelled texts by gradient steps on its likelihood."""
    size = (1 << _BITS) - 1
    weights, change = np.zeros(size), np.zeros((2, 2))
    if not texts or not any(toxic):
        return ChainModel(weights, -12.0, change)
    buf, starts, ends, owner = _tokens(texts)
    if not len(starts):
        return ChainModel(weights, -12.0, change)
    features = _features(buf, starts, ends)
    bad = np.asarray(toxic, bool)
    telling = _telling_features(features[2:], owner, bad)
    label = np.isin(features[2:], telling).any(axis=0) & bad[owner]

    used, where = np.unique(features, return_inverse=True)
    where = where.reshape(features.shape)
    local, bias = np.zeros(len(used)), -3.0
    squares, bias_squares, change_squares = np.full(len(used), 1e-8), 1e-8, np.full((2, 2), 1e-8)
    follows = np.append(False, owner[1:] == owner[:-1])
    seen_pairs = np.array([[(follows[1:] & (label[:-1] == a) & (label[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    for _ in range(rounds):
        chance, pairs = marginals(local[where].sum(axis=0) + bias, owner, change)
        error = chance - label
        slope = sum(np.bincount(row, error, len(used)) for row in where) + 0.02 * local
        squares += slope**2
        local -= 0.5 * slope / np.sqrt(squares)
        bias_squares += error.sum() ** 2
        bias -= 0.5 * error.sum() / np.sqrt(bias_squares)
        slope = pairs.sum(axis=2) - seen_pairs + change
        change_squares += slope**2
        change = change - 0.2 * slope / np.sqrt(change_squares)
    weights[used] = local
    return ChainModel(weights.astype(np.float32), float(bias), change)


def fit_from_labels(docs: DataFrame, labels: DataFrame, max_texts: int = 700, max_characters: int = 1_500_000) -> ChainModel:
    """Fit on a bounded sample of labelled documents.

    ``labels`` has doc_id and toxic (0 or 1); those without a text don't count.  The sample
    holds at most ``max_texts`` toxic and as many clean texts, those with the lowest hash of
    their id.  If a kind has more than ``max_characters`` in all, its longest texts are left
    out, but never the shortest one, which is cut instead.  The bounds concern training
    only; scores cover whole texts.  Without a toxic text, every score is near 0.
    """
    order, texts = F.xxhash64("doc_id"), docs.filter("text is not null").select("doc_id", "text")
    marked = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = marked.join(texts.select("doc_id"), "doc_id", "left_semi")
    chosen = marked.filter("toxic = 1").orderBy(order).limit(max_texts).union(marked.filter("toxic = 0").orderBy(order).limit(max_texts))
    known = texts.join(chosen, "doc_id").withColumn("size", F.length("text"))
    kind = Window.partitionBy("toxic")
    some = known.withColumn("nth", F.row_number().over(kind.orderBy(order, "text"))).filter(F.col("nth") <= max_texts)
    upto = kind.orderBy("size", "nth").rowsBetween(Window.unboundedPreceding, 0)
    fits = (F.col("total") <= max_characters) | (F.col("total") == F.col("size"))
    rows = some.withColumn("total", F.sum("size").over(upto)).filter(fits).orderBy("toxic", "nth").select(F.substring("text", 1, max_characters).alias("text"), "toxic").collect()
    if not any(r.toxic for r in rows):
        logging.getLogger(__name__).warning("no document is labelled toxic, so none will be found toxic")
    return fit_chain_model([r.text for r in rows], [int(r.toxic) for r in rows])


def score_texts(texts: list[str], model: ChainModel, threshold: float) -> tuple[np.ndarray, list[list[tuple[int, int]]]]:
    """Score of each text, and the toxic words as (start, end) in code points, end exclusive."""
    buf, starts, ends, owner = _tokens(texts)
    chance = marginals(model.weights[_features(buf, starts, ends)].sum(axis=0) + model.bias, owner, model.change)[0] if len(starts) else np.empty(0)
    scores = np.zeros(len(texts))
    np.maximum.at(scores, owner, chance)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    toxic = np.flatnonzero(chance >= threshold)
    if len(toxic):
        points = np.append(0, np.cumsum((buf & 0xC0) != 0x80))
        begins = np.cumsum([0, *[len(t or "") + 1 for t in texts]])
        for i in toxic.tolist():
            text = int(owner[i])
            spans[text].append((int(points[starts[i]] - begins[text]), int(points[ends[i]] - begins[text])))
    return scores, spans


def toxicity(text: Column, model: ChainModel, threshold: float = 0.7) -> Column:
    """Struct of score (0 to 1), and spans (start, end) of the words that reach ``threshold``.

    A missing or empty text scores 0 and has no spans.
    """
    @F.pandas_udf("score double, spans array<struct<start int, end int>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        scores, spans, at = [], [], 0
        sizes = texts.str.len().fillna(0).cumsum().to_numpy()
        while at < len(texts):
            upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + _BYTES_AT_ONCE, "right")))
            some, found = score_texts(texts.iloc[at:upto].tolist(), model, threshold)
            scores.append(some)
            spans += [[{"start": a, "end": b} for a, b in each] for each in found]
            at = upto
        return pd.DataFrame({"score": np.concatenate(scores) if scores else [], "spans": spans})

    return scored(text)
