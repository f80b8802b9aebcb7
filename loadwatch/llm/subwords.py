"""A text classifier on learned subword vectors.

Words and their groups of three and four letters (word edges included, upper
and lower case apart) are hashed to rows of a table of vectors; a word that
repeats the one before it has a row of its own kind.  A document is the average of its vectors; a softmax layer gives class probabilities.  Both
layers are trained together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from loadwatch.llm import words

BUCKETS = 1 << 18
DIMENSIONS = 8
GROUPS = (3, 4)


def _features(text: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of some texts: which one each word is, and each
    distinct word's feature rows as (word, bucket) pairs."""
    spelled = words.span_keys(text.raw, text.start, text.end)
    _, first, of = np.unique(spelled, return_index=True, return_inverse=True)
    again = np.flatnonzero((spelled[1:] == spelled[:-1]) & (text.doc[1:] == text.doc[:-1])) + 1
    of[again] = len(first)
    start, end = text.start[first], text.end[first]
    packed, seen, word = words.letters(text.raw, start, end)
    owner = [np.arange(len(first))]
    keys = [words.span_keys(text.raw, start, end)]
    for size in GROUPS:
        able = seen >= size
        owner.append(word[able])
        keys.append(words.mix((packed[able] << np.uint64(8 * (8 - size))) + np.uint64(size)))
    owner.append(np.array([len(first)]))
    keys.append(np.zeros(1, np.uint64))
    return of, np.concatenate(owner), (np.concatenate(keys) >> np.uint64(20)).astype(np.int64) % BUCKETS


@dataclass
class Classifier:
    """Per feature row, its share in the logit of each class, and the biases."""

    table: np.ndarray
    bias: np.ndarray

    def probabilities(self, text: words.Words) -> np.ndarray:
        """Class probabilities of each text; one without words has the biases only."""
        docs, classes = len(text.offsets) - 1, len(self.bias)
        logits = np.tile(self.bias, (docs, 1)).astype(float)
        if len(text.start):
            of, owner, bucket = _features(text)
            size = np.bincount(text.doc, weights=np.bincount(owner)[of], minlength=docs)
            for k in range(classes):
                each = np.bincount(owner, weights=self.table[bucket, k])
                logits[:, k] += np.bincount(text.doc, weights=each[of], minlength=docs) / np.maximum(size, 1)
        grown = np.exp(logits - logits.max(axis=1, keepdims=True))
        return grown / grown.sum(axis=1, keepdims=True)


def _documents(sample: pa.Table) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Each text's distinct features with their weights, which add up to one."""
    found, labels = [], []
    for batch in sample.to_batches():
        for part in words.slices(batch):
            text = words.split(part.column("text"))
            labels.append(part.column("label").to_numpy())
            if not len(text.start):
                found += [(np.zeros(0, np.int64), np.zeros(0, np.float32))] * len(part)
                continue
            of, owner, bucket = _features(text)
            order = np.argsort(owner, kind="stable")
            bucket, size = bucket[order], np.bincount(owner)
            begin = np.cumsum(size) - size
            edges = np.concatenate([[0], np.cumsum(text.counts())])
            for d in range(len(part)):
                used, times = np.unique(of[edges[d] : edges[d + 1]], return_counts=True)
                spread = size[used]
                at = np.repeat(begin[used] - (np.cumsum(spread) - spread), spread) + np.arange(spread.sum())
                ids, back = np.unique(bucket[at], return_inverse=True)
                weight = np.bincount(back, weights=np.repeat(times, spread))
                found.append((ids, (weight / max(weight.sum(), 1)).astype(np.float32)))
    return found, np.concatenate(labels) if labels else np.zeros(0, int)


def train(sample: pa.Table, classes: int = 2, epochs: int = 8, rate: float = 0.5, seed: int = 1) -> Classifier:
    """Fit on ``text`` and ``label`` (0 to ``classes`` - 1).  Without rows, all
    classes are equally likely."""
    documents, labels = _documents(sample)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, classes), np.float32), np.zeros(classes, np.float32)
    steps, done = epochs * len(documents), 0
    for _ in range(epochs):
        for d in random.permutation(len(documents)):
            ids, weight = documents[d]
            pace = rate * (1 - done / steps)
            done += 1
            mean = weight @ vectors[ids]
            logits = mean @ output + bias
            slope = np.exp(logits - logits.max())
            slope /= slope.sum()
            slope[labels[d]] -= 1
            back = output @ slope
            output -= pace * np.outer(mean, slope)
            bias -= 0.1 * pace * slope
            # Weights add up to one; a step per feature in proportion would barely move long texts.
            vectors[ids] -= pace * np.outer(np.sqrt(weight), back)
    return Classifier(vectors @ output, bias)
