"""Training documents that contain benchmark items.

The items form a BM25 inverted index with block maxima.  Every passage of every
document queries it: a passage is passed over when the sum of its words' highest
scores cannot reach a threshold, then every block of items for which the sum of
the words' block maxima cannot, and only the blocks left are scored.  All items
above their threshold are then checked against the document: enough of the
five-word shingles of the item, of its question and of its answer must occur.
One changed word breaks five shingles, so for a short question or answer its own
words count too, if they stand in order at their place in the matched item.  An
item of fewer than five words must occur as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.llm import words
from loadwatch.llm.common import open_table

WINDOW = 64
STRIDE = 32
BLOCK = 16
ITEMS = 4_096
"""Items in one index, on average; more items make more indexes, used in turn."""

SHINGLE = 5
SIMILARITY = 0.8
PART = 0.5
"""Least share of the question, and of the answer, alone."""

REACH = 0.4
"""Share of an item's own BM25 score that a passage must reach."""

K1, B = 1.2, 0.75


@dataclass
class Index:
    """Items in blocks by falling threshold.  ``impact`` has a row for each pair
    of term and block that occurs (``pairs``), with the term's score in each
    item of the block; ``peak`` is each row's maximum and ``top`` each term's."""

    ids: np.ndarray
    terms: np.ndarray
    pairs: np.ndarray
    impact: np.ndarray
    peak: np.ndarray
    top: np.ndarray
    thresholds: np.ndarray
    texts: list[np.ndarray]
    questions: list[int]

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Terms of word keys; words outside the index get the last, empty one."""
        at = np.minimum(np.searchsorted(self.terms, keys), len(self.terms) - 1)
        return np.where(self.terms[at] == keys, at, len(self.terms))

    def search(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of passage (a row of terms) and item above the item's
        threshold, with their scores."""
        passages = np.sort(passages, axis=1)
        passages[:, 1:][passages[:, 1:] == passages[:, :-1]] = len(self.terms)
        left = np.flatnonzero(self.top[passages].sum(axis=1) >= self.thresholds.min())
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        blocks = len(self.thresholds) // BLOCK
        lowest = self.thresholds.reshape(blocks, BLOCK).min(axis=1)
        for part in np.array_split(left, max(1, len(left) * WINDOW // 200_000)):
            for block in range(blocks):
                wanted = passages[part].astype(np.int64) * blocks + block
                row = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
                row = np.where(self.pairs[row] == wanted, row, len(self.pairs))
                near = np.flatnonzero(self.peak[row].sum(axis=1) >= lowest[block])
                scores = self.impact[row[near]].sum(axis=1)
                at, slot = np.nonzero(scores >= self.thresholds[block * BLOCK : (block + 1) * BLOCK])
                found.append((part[near[at]], block * BLOCK + slot, scores[at, slot]))
        return tuple(np.concatenate(x) for x in zip(*found))


def _shingles(keys: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Keys of all runs of ``size`` words; of the whole text if it is shorter."""
    start = np.arange(max(1, len(keys) - size + 1))
    return words.span_keys(keys, start, np.minimum(start + size, len(keys)))


def build_index(items: pa.Table) -> Index | None:
    """An index of ``item_id, question, answer``; items without a letter or digit are left out."""
    ids, texts, cuts = [], [], []
    for batch in items.to_batches():
        question, answer = (words.split(batch.column(c)) for c in ("question", "answer"))
        one, two = question.bare_keys(), answer.bare_keys()
        for i, item in enumerate(batch.column("item_id").to_pylist()):
            asked = one[question.doc == i]
            text = np.concatenate([asked, two[answer.doc == i]])
            # Words of punctuation alone have the key 0.
            if text.any():
                ids.append(item)
                texts.append(text)
                cuts.append(len(asked))
    if not ids:
        return None
    size = np.array([len(t) for t in texts])
    item = np.repeat(np.arange(len(texts)), size)
    terms, term = np.unique(np.concatenate(texts), return_inverse=True)
    both, often = np.unique(term * len(texts) + item, return_counts=True)
    term, item = both // len(texts), both % len(texts)
    spread = np.bincount(term)
    rarity = np.log(1 + (len(texts) - spread + 0.5) / (spread + 0.5))
    score = rarity[term] * often * (K1 + 1) / (often + K1 * (1 - B + B * size[item] / size.mean()))
    own = np.bincount(item, weights=score)
    # A window need not hold all of a long item, nor all of one that two windows share.
    threshold = REACH * own * np.minimum(1, 0.75 * WINDOW / size)
    order = np.argsort(-threshold, kind="stable")
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order))
    blocks = -(-len(order) // BLOCK)
    thresholds = np.full(blocks * BLOCK, np.inf)
    thresholds[: len(order)] = threshold[order]
    pairs, row = np.unique(term * blocks + place[item] // BLOCK, return_inverse=True)
    impact = np.zeros((len(pairs) + 1, BLOCK), np.float32)
    impact[row, place[item] % BLOCK] = score
    top = np.zeros(len(terms) + 1)
    np.maximum.at(top, term, score)
    return Index(
        np.array([ids[i] for i in order]), terms, pairs, impact, impact.max(axis=1), top, thresholds,
        [texts[i] for i in order], [cuts[i] for i in order],
    )


def _in_place(part: np.ndarray, begins: np.ndarray, keys: np.ndarray) -> float:
    """The largest share of a part's words that occur in order where the part
    should begin in a document, give or take one word."""
    at = begins[:, None] + np.arange(-1, len(part) + 1)
    inside = (at >= 0) & (at < len(keys))
    same = keys[np.clip(at, 0, len(keys) - 1)][:, :, None] == part
    same &= inside[:, :, None]
    # Longest common subsequence, for all places at once.
    longest = np.zeros((len(begins), at.shape[1] + 1, len(part) + 1), int)
    for i in range(at.shape[1]):
        for j in range(len(part)):
            longest[:, i + 1, j + 1] = np.maximum(
                longest[:, i, j] + same[:, i, j], np.maximum(longest[:, i, j + 1], longest[:, i + 1, j])
            )
    return longest[:, -1, -1].max() / len(part)


def _overlaps(text: np.ndarray, asked: int, keys: np.ndarray, there: np.ndarray) -> tuple[float, float, float]:
    """Shares of an item that occur in a document with the words ``keys`` and
    the shingles ``there``: of all shingles, of those that end in the question
    (the first ``asked`` words), and of those that end in the answer.  A part
    without shingles counts as found; a short one by its words, if more of
    them occur."""
    own = _shingles(text)
    known = np.isin(own, there)
    whole = known.mean()
    cut = max(0, asked - min(SHINGLE, len(text)) + 1)
    shares = []
    for part, found, low in ((text[:asked], known[:cut], 0), (text[asked:], known[cut:], asked)):
        share = found.mean() if len(found) and len(part) else 1.0
        if share < 1 and len(found) < 2 * SHINGLE and whole >= SIMILARITY:
            order = np.argsort(own, kind="stable")
            at = np.flatnonzero(np.isin(there, own))
            # Where the item begins, by each of its shingles in the document.
            begins = np.unique(at - order[np.searchsorted(own[order], there[at])])
            share = max(share, _in_place(part, begins + low, keys))
        shares.append(share)
    return whole, *shares


def _passages(text: words.Words, term: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows of each text's terms, and the text of each."""
    count = text.counts()
    number = np.where(count > 0, np.maximum(0, -(-(count - WINDOW) // STRIDE)) + 1, 0)
    doc = np.repeat(np.arange(len(count)), number)
    step = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
    begin = (np.cumsum(count) - count)[doc] + step * STRIDE
    at = begin[:, None] + np.arange(WINDOW)
    inside = at < np.cumsum(count)[doc][:, None]
    return np.where(inside, term[np.minimum(at, max(len(term) - 1, 0))] if len(term) else none, none), doc


def find_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Which benchmark items each document contains.

    ``items`` has ``item_id, question, answer``.  Returns ``doc_id, item_id,
    score`` (the best passage's BM25 score), ``overlap, question_overlap`` and
    ``answer_overlap``.  Null and empty texts contain nothing and null parts of
    an item count as empty; a repeated document or item is reported each time;
    other columns are ignored."""
    indexes = max(1, -(-items.count() // ITEMS))
    texts = documents.select("doc_id", "text")
    item_kind = items.schema["item_id"].dataType.simpleString()
    schema = (
        f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id {item_kind}, score double, "
        "overlap double, question_overlap double, answer_overlap double"
    )
    found = None
    for number in range(indexes):
        part = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(indexes)) == number)
        index = build_index(part.select("item_id", "question", "answer").toArrow())
        if index is not None:
            matches = texts.mapInArrow(_finder(documents.sparkSession.sparkContext.broadcast(index)), schema)
            found = matches if found is None else found.unionByName(matches)
    return found if found is not None else documents.sparkSession.createDataFrame([], schema)


def _finder(shared):
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for part in words.slices(batch):
                text = words.split(part.column("text"))
                keys = text.bare_keys()
                passages, doc = _passages(text, index.lookup(keys), len(index.terms))
                at, item, score = index.search(passages)
                begin = np.concatenate([[0], np.cumsum(text.counts())])
                best: dict[tuple[int, int], float] = {}
                for pair in zip(doc[at].tolist(), item.tolist(), score.tolist()):
                    best[pair[:2]] = max(pair[2], best.get(pair[:2], 0.0))
                rows, shingles, last = [], {}, None
                for (row, which), points in sorted(best.items()):
                    if row != last:
                        own, shingles, last = keys[begin[row] : begin[row + 1]], {}, row
                    item_text = index.texts[which]
                    size = min(SHINGLE, len(item_text))
                    if size not in shingles:
                        shingles[size] = _shingles(own, size)
                    shares = _overlaps(item_text, index.questions[which], own, shingles[size])
                    if shares[0] >= SIMILARITY and min(shares[1:]) >= PART:
                        rows.append((row, which, points, *map(float, shares)))
                columns = list(zip(*rows)) if rows else [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(columns[0], pa.int64())),
                     pa.array(index.ids[list(columns[1])] if rows else []).cast(_arrow_kind(index.ids)),
                     *[pa.array(c, pa.float64()) for c in columns[2:]]],
                    ["doc_id", "item_id", "score", "overlap", "question_overlap", "answer_overlap"],
                )

    return matched


def _arrow_kind(ids: np.ndarray) -> pa.DataType:
    return pa.array(ids[:1]).type


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items of a table that has question and answer in one ``text``: the last
    sentence is the answer, and a text of one sentence has none."""
    text = F.coalesce("text", F.lit(""))
    cut = F.regexp_extract(text, r"(?s)^(.*[.!?])\s+(\S.*?)$", 1)
    return benchmark.select(
        "item_id",
        F.when(cut == "", text).otherwise(cut).alias("question"),
        F.when(cut == "", "").otherwise(F.substr(text, F.length(cut) + 1)).alias("answer"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    items = benchmark_items(open_table(spark, tables_dir, "benchmark"))
    return find_items(open_table(spark, tables_dir, "documents"), items)


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``documents`` without those that contain an item.  Rows without an id stay."""
    found = find_items(documents, items).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)
