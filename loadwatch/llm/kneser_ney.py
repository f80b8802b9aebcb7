"""Two class-conditional Kneser-Ney models with shared lower orders.

Words that some text has are judged whole.  A word's count is the number of
texts that it occurs in; a discount of each count goes to the likelihood that
the word has in both classes together.

Words that no text has are judged by their letters.  Each class has its own
interpolated model of the letters of a word given up to ``ORDER - 1`` letters before them.  Below ``SHARED`` letters both classes back
off to one continuation distribution counted over both, so an expression that
neither class knows well gets nearly the same likelihood from both.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loadwatch.llm.words import LETTERS as ORDER
from loadwatch.llm.words import letters

SHARED = 3
DISCOUNT = 0.75


UNSEEN = 2.0
"""Largest difference of log-likelihoods that the letters of an unseen word make."""


def word_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Likelihood of each word in class 0 and 1, from the number of texts of each
    class that have it (words by classes).  Those of a class add up to one."""
    total = counts.sum(axis=0)
    taken = np.minimum(counts, DISCOUNT)
    shared = counts.sum(axis=1) / max(counts.sum(), 1)
    back = np.where(total > 0, taken.sum(axis=0) / np.maximum(total, 1), 1.0)
    return (counts - taken) / np.maximum(total, 1) + back * shared[:, None]


def _gram(packed: np.ndarray, order: int) -> np.ndarray:
    return packed & np.uint64((1 << (8 * order)) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)


@dataclass
class LetterModels:
    """For each order above the shared ones: the known letter groups with
    their log-likelihood ratio, and the known contexts with the log ratio of
    their back-off weights."""

    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    contexts: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def empty(cls) -> LetterModels:
        """Models that know no word and tell no text from another."""
        none = (np.zeros(0, np.uint64), np.zeros(0, np.float32))
        return cls({order: none for order in range(1, ORDER + 1)}, {order: none for order in range(1, ORDER + 1)})

    def ratios(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Log-likelihood of each word under class 1 less that under class 0."""
        packed, seen, word = letters(data, start, end)
        total = np.zeros(len(packed))
        left = np.arange(len(packed))
        for order in range(ORDER, SHARED, -1):
            able = seen[left] >= order
            rows = left[able]
            gram = _gram(packed[rows], order)
            at, hit = _find(self.grams[order][0], gram)
            total[rows[hit]] += self.grams[order][1][at[hit]] if hit.any() else 0
            miss = rows[~hit]
            at, known = _find(self.contexts[order][0], gram[~hit] >> np.uint64(8))
            total[miss[known]] += self.contexts[order][1][at[known]] if known.any() else 0
            left = np.concatenate([left[~able], miss])
        return np.bincount(word, weights=total, minlength=len(start))


@dataclass
class WordModels:
    """Known words by their key, with the log-likelihood ratio of each, and the
    letter models for all others."""

    keys: np.ndarray
    logs: np.ndarray
    letters: LetterModels

    @classmethod
    def empty(cls) -> WordModels:
        return cls(np.zeros(0, np.uint64), np.zeros(0, np.float32), LetterModels.empty())

    def ratios(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Log-likelihood of each word under class 1 less that under class 0."""
        at, known = _find(self.keys, keys)
        out = np.zeros(len(keys))
        out[known] = self.logs[at[known]] if known.any() else 0
        unseen = self.letters.ratios(data, start[~known], end[~known])
        out[~known] = np.clip(unseen, -UNSEEN, UNSEEN)
        return out


def fit_words(keys: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray, counts: np.ndarray) -> WordModels:
    """Models from distinct words with their keys in order, and their letters."""
    likelihoods = word_likelihoods(counts)
    logs = np.log(likelihoods[:, 1] / likelihoods[:, 0]).astype(np.float32)
    return WordModels(keys, logs, fit(data, start, end, counts))


def fit(data: np.ndarray, start: np.ndarray, end: np.ndarray, counts: np.ndarray) -> LetterModels:
    """Models from distinct words; ``counts`` has each word's count in class 0 and 1."""
    packed, seen, word = letters(data, start, end)
    weight = counts.astype(np.float32)
    # Shared orders: distinct letters before each group, over both classes.
    lower = None
    for order in range(1, SHARED + 1):
        wide = np.unique(_gram(packed[seen > order], order + 1))
        grams, kinds = np.unique(_gram(wide, order), return_counts=True)
        context = grams >> np.uint64(8)
        heads, of = np.unique(context, return_inverse=True)
        total, follow = np.bincount(of, weights=kinds), np.bincount(of)
        below = np.full(len(grams), 1 / 256) if lower is None else _value(lower, _gram(grams, order - 1))
        share = (kinds - DISCOUNT + DISCOUNT * follow[of] * below) / total[of]
        lower = (grams, share, heads, DISCOUNT * follow / total, lower)
    known, contexts = {}, {}
    before = None
    for order in range(SHARED + 1, ORDER + 1):
        use = seen >= order
        grams, of_gram = np.unique(_gram(packed[use], order), return_inverse=True)
        n = np.stack([np.bincount(of_gram, weights=weight[word[use], k], minlength=len(grams)) for k in (0, 1)])
        heads, of = np.unique(grams >> np.uint64(8), return_inverse=True)
        under = _gram(grams, order - 1)
        if before is None:
            below = np.tile(_value(lower, under), (2, 1))
        else:
            at, hit = _find(before[0], under)
            below = np.where(hit, before[1][:, at], 1e-9)
        logs, backs = [], []
        for k in (0, 1):
            total = np.bincount(of, weights=n[k], minlength=len(heads))
            follow = np.bincount(of, weights=n[k] > 0, minlength=len(heads))
            back = np.where(total > 0, DISCOUNT * follow / np.maximum(total, 1), 1.0)
            logs.append(np.where(total[of] > 0, np.maximum(n[k] - DISCOUNT, 0) / np.maximum(total[of], 1), 0) + back[of] * below[k])
            backs.append(back)
        before = (grams, np.stack(logs))
        known[order] = (grams, np.log(logs[1] / logs[0]).astype(np.float32))
        contexts[order] = (heads, np.log(backs[1] / backs[0]).astype(np.float32))
    return LetterModels(known, contexts)


def _value(level: tuple | None, grams: np.ndarray) -> np.ndarray:
    """Shared probability of the last letter of each group."""
    if level is None:
        return np.full(len(grams), 1 / 256)
    keys, share, heads, back, lower = level
    at, hit = _find(keys, grams)
    out = np.where(hit, share[at], 0.0)
    if not hit.all():
        miss = grams[~hit]
        head, known = _find(heads, miss >> np.uint64(8))
        order = 1 if lower is None else int(np.ceil(len(bin(int(lower[0].max()))[2:]) / 8))
        out[~hit] = np.where(known, back[head], 1.0) * (1 / 256 if lower is None else _value(lower, _gram(miss, order)))
    return out
