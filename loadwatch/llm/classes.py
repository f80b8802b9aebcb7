"""Language-model scores by a Brown class-based trigram model.

Clustering assigns every training word to a class so that classes predict each
other well.  A text's probability is the product, over its words and a closing
token, of the class's probability after the two classes before it and the
word's probability within its class.

Words are clustered in three steps, the frequent ones first:

* Those that make up at least 1/``COMMON`` of all tokens exchange classes in
  several rounds, in which all others move in groups that share an ending.
* Those that make up at least 1/``FREQUENT`` then choose the class that fits
  their neighbours best.  Every task knows the classes of all these words.
* All others choose likewise.  Their classes stay in a Spark table, which is
  joined to the texts' words.  As a neighbour of another word, such a word
  counts as a member of its ending's class.

Words never seen in training belong to the class of their ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.llm import words
from loadwatch.llm.common import fold, open_table, saved

CLASSES = 64
COMMON = 1 << 13
FREQUENT = 1 << 20
ENDINGS = 512
ROUNDS = 8
ADDED = 0.1
HELD = 1 << 20
"""Distinct counts a task holds before it hands them on."""


class _Tally:
    """Counts by key, merged in the task to shuffle fewer rows."""

    def __init__(self):
        self.keys, self.counts, self.size = [], [], 0

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        self.keys.append(keys)
        self.counts.append(counts)
        self.size += len(keys)
        if self.size > 2 * HELD:
            self.merge()

    def merge(self) -> None:
        if len(self.keys) > 1:
            keys, of = np.unique(np.concatenate(self.keys), return_inverse=True)
            counts = np.bincount(of, weights=np.concatenate(self.counts)).astype(np.int64)
            self.keys, self.counts, self.size = [keys], [counts], len(keys)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        self.merge()
        found = (self.keys[0], self.counts[0]) if self.keys else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.__init__()
        return found


def _tallied(texts: DataFrame, codes) -> DataFrame:
    """How often each code occurs over all texts; ``codes`` gives those of some texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally()
        for batch in batches:
            for part in words.slices(batch):
                tally.add(codes(words.split(part.column("text"))))
                if tally.size > HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in tally.take()], ["code", "n"])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in tally.take()], ["code", "n"])

    return texts.mapInArrow(counted, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def _endings(text: words.Words) -> np.ndarray:
    """The group of each word by its last three letters."""
    code = np.zeros(len(text.start), np.uint64)
    for back in (1, 2, 3):
        at = text.end - back
        code = code * np.uint64(257) + np.where(at >= text.start, text.data[np.maximum(at, 0)].astype(np.uint64) + 1, 0)
    return (words.mix(code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) % ENDINGS


def _keys(text: words.Words) -> np.ndarray:
    """Word keys that carry the word's ending group in their lowest bits, so
    that a counted word's group is known without its letters."""
    return (text.keys() & ~np.uint64(ENDINGS - 1) | _endings(text).astype(np.uint64)).view(np.int64)


def _lookup(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def _unit_sequence(text: words.Words, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Clustering units of all texts in order, each text opened by two closing
    tokens and ended by one, and where each text begins.  Unit 0 is the closing
    token, then come the ending groups and the common words."""
    keys = _keys(text)
    at = _lookup(common, keys)
    unit = np.where(at >= 0, at + ENDINGS + 1, (keys & (ENDINGS - 1)) + 1)
    docs = len(text.offsets) - 1
    sequence = np.zeros(len(unit) + 3 * docs, np.int64)
    sequence[np.arange(len(unit)) + 3 * text.doc + 2] = unit
    begin = np.cumsum(text.counts() + 3) - text.counts() - 3
    return sequence, begin


def exchange(near: np.ndarray, classes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Move each chosen unit to the class that raises the likelihood of the
    class sequence most.  ``near[0]`` and ``near[1]`` hold how often a unit
    (row) is followed and preceded by each class; class 0 is not available."""
    size = near.shape[2]
    table = np.zeros((size, size))
    np.add.at(table, classes, near[0])

    def grown(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-300))

    classes = classes.copy()
    for unit in chosen:
        after, before = near[0][unit], near[1][unit]
        old = classes[unit]
        table[old] = np.maximum(table[old] - after, 0)
        table[:, old] = np.maximum(table[:, old] - before, 0)
        rows, columns = table.sum(axis=1), table.sum(axis=0)
        gain = (grown(table + after) - grown(table)).sum(axis=1) + (grown(table.T + before) - grown(table.T)).sum(axis=1)
        gain -= grown(rows + after.sum()) - grown(rows) + grown(columns + before.sum()) - grown(columns)
        gain[0] = -np.inf
        new = int(np.argmax(gain))
        table[new] += after
        table[:, new] += before
        classes[unit] = new
    return classes


def _cluster(pairs: DataFrame, units: int) -> tuple[np.ndarray, np.ndarray]:
    """A class for each unit, from counts of neighbouring units, and how often
    each class follows each other one.  Spark sums the counts by class in every
    round; the sums are bounded by the number of units and classes."""
    spark = pairs.sparkSession
    random = np.random.default_rng(1)
    classes = 1 + np.arange(units) % (CLASSES - 1)
    classes[0] = 0

    def neighbours() -> np.ndarray:
        known = spark.createDataFrame(
            pa.table({"unit": pa.array(np.arange(units)), "class": pa.array(classes)})
        )
        sides = [
            pairs.join(known, pairs[other] == known["unit"])
            .groupBy(pairs[own].alias("own"), "class")
            .agg(F.sum("n").alias("n"))
            .select(F.lit(side).alias("side"), "own", "class", "n")
            for side, (own, other) in enumerate((("a", "b"), ("b", "a")))
        ]
        sums = sides[0].unionByName(sides[1]).toArrow()
        near = np.zeros((2, units, CLASSES))
        near[tuple(sums.column(c).to_numpy() for c in ("side", "own", "class"))] = sums.column("n").to_numpy()
        return near

    for _ in range(ROUNDS):
        # Half of the units stand still, so that neighbours do not swap places for ever.
        classes = exchange(neighbours(), classes, 1 + random.permutation(units - 1)[: units // 2])
    table = np.zeros((CLASSES, CLASSES))
    np.add.at(table, classes, neighbours()[0])
    return classes, table


@dataclass
class Lexicon:
    """Classes of the words that every task knows (``keys``, sorted), and of
    the endings of all others."""

    keys: np.ndarray
    classes: np.ndarray
    endings: np.ndarray

    def sequence(self, text: words.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each word's key, its place in ``keys`` (or -1) and its position in
        the class sequence of all texts, and that sequence.  Each text is opened
        by two closing tokens and ended by one, all of class 0."""
        keys = _keys(text)
        known = _lookup(self.keys, keys)
        position = np.arange(len(keys)) + 3 * text.doc + 2
        of = np.zeros(len(keys) + 3 * (len(text.offsets) - 1), np.int64)
        of[position] = self.endings[keys & (ENDINGS - 1)]
        of[position[known >= 0]] = self.classes[known[known >= 0]]
        return keys, known, position, of


def best_classes(near: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class of each word that raises the likelihood of the class sequence
    most.  A row of ``near`` holds how often the word follows each class, then
    how often it precedes each; ``table``, how often classes follow each other.
    The words are too rare to change the table noticeably."""
    logs = np.log(table + ADDED)
    first, second = (np.log(table.sum(axis=side) + ADDED * CLASSES) for side in (1, 0))
    gain = near @ np.concatenate([logs - second, logs.T - first])
    gain[:, 0] = -np.inf
    return np.argmax(gain, axis=1)


def _whole_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of rows sorted by the first one, cut only where it changes."""
    held: list[np.ndarray] = []
    for batch in batches:
        new = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        held = [np.concatenate(both) for both in zip(held, new)] if held else new
        if len(held[0]):
            cut = np.searchsorted(held[0], held[0][-1])
            if cut:
                yield [column[:cut] for column in held]
                held = [column[cut:] for column in held]
    if held and len(held[0]):
        yield held


def _choose(texts: DataFrame, lexicon: Lexicon, table: np.ndarray, wanted: np.ndarray | None = None) -> DataFrame:
    """Let words outside the lexicon (only those in ``wanted``, if given) choose
    their classes.

    Returns ``code, class, n`` for each word, and rows without ``code`` that
    say how often (``n``) such words of a class follow a ``context``, the two
    classes before them."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch):
                keys, known, position, of = lexicon.sequence(words.split(part.column("text")))
                new = known < 0 if wanted is None else (known < 0) & (_lookup(wanted, keys) >= 0)
                at = position[new]
                around = (of[at - 2] * CLASSES + of[at - 1]) * CLASSES + of[at + 1]
                yield pa.RecordBatch.from_arrays([pa.array(keys[new]), pa.array(around.astype(np.int32))], ["code", "around"])

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CLASSES**3, np.int64)
        names = ["code", "class", "n", "context"]
        for code, around, n in _whole_words(batches):
            found, word = np.unique(code, return_inverse=True)
            size = 2 * CLASSES
            before, after = around // CLASSES % CLASSES, around % CLASSES + CLASSES
            near = np.bincount(
                np.concatenate([word * size + before, word * size + after]), np.tile(n, 2), len(found) * size
            ).reshape(-1, size)
            classes = best_classes(near, table)
            np.add.at(cells, around // CLASSES * CLASSES + classes[word], n)
            total = near[:, :CLASSES].sum(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(classes.astype(np.int32)), pa.array(total), pa.nulls(len(found), pa.int32())], names
            )
        some = np.flatnonzero(cells)
        context, of = np.divmod(some.astype(np.int32), CLASSES)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(some), pa.int64()), pa.array(of), pa.array(cells[some]), pa.array(context)], names
        )

    # Once dealt by word, the rows are counted and sorted without another shuffle.
    rows = texts.mapInArrow(occurrences, "code bigint, around int").repartition("code")
    counted = rows.groupBy("code", "around").agg(F.count("*").alias("n")).sortWithinPartitions("code")
    return saved(counted.mapInArrow(chosen, "code bigint, class int, n bigint, context int"))


def _known_transitions(texts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """How often each class follows two others, over closing tokens and the words of the lexicon."""

    def triples(text: words.Words) -> np.ndarray:
        _, known, position, of = lexicon.sequence(text)
        at = np.concatenate([position[known >= 0], _closing(text)])
        return (of[at - 2] * CLASSES + of[at - 1]) * CLASSES + of[at]

    found = _tallied(texts, triples).toArrow()
    table = np.zeros(CLASSES**3)
    table[found.column("code").to_numpy()] = found.column("n").to_numpy()
    return table.reshape(CLASSES, CLASSES, CLASSES)


def _closing(text: words.Words) -> np.ndarray:
    """The position of each text's closing token in the class sequence."""
    return np.cumsum(text.counts() + 3) - 1


def _transitions(counts: np.ndarray) -> np.ndarray:
    """log10 probability of each class after two others: absolute discounting,
    backing off to one class before it and to none."""
    lower = (counts.sum(axis=(0, 1)) + ADDED) / (counts.sum() + ADDED * CLASSES)
    for level in (counts.sum(axis=0), counts):
        total = level.sum(axis=-1, keepdims=True)
        follow = (level > 0).sum(axis=-1, keepdims=True)
        back = np.where(total > 0, 0.5 * follow / np.maximum(total, 1), 1.0)
        lower = np.maximum(level - 0.5, 0) / np.maximum(total, 1) + back * lower
    return np.log10(lower)


@dataclass
class Model:
    """``steps`` holds the log10 probability of each class after two others,
    less the divisor of a word's share in that class; ``counts`` is aligned with
    the words of the lexicon."""

    lexicon: Lexicon
    steps: np.ndarray
    counts: np.ndarray
    texts: int
    tokens: int
    distinct: int


def fit(texts: DataFrame) -> tuple[Model, DataFrame]:
    """The model of a table's ``text``, and the counts and classes of its less
    frequent words (``code``, ``class``, ``n``)."""
    counts = saved(_tallied(texts, _keys))
    number, total, distinct = texts.count(), *counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = total + number
    frequent = counts.where(F.col("n") * FREQUENT >= tokens).orderBy("code").toArrow()
    keys, often = frequent.column("code").to_numpy(), frequent.column("n").to_numpy()
    common = often * COMMON >= tokens

    def neighbours(text: words.Words) -> np.ndarray:
        sequence, begin = _unit_sequence(text, keys[common])
        inner = np.ones(len(sequence), bool)
        inner[begin] = inner[begin + 1] = False
        at = np.flatnonzero(inner)
        return sequence[at - 1] << 20 | sequence[at]

    pairs = saved(
        _tallied(texts, neighbours).select(
            F.shiftright("code", 20).alias("a"), F.col("code").bitwiseAND((1 << 20) - 1).alias("b"), "n"
        )
    )
    units, table = _cluster(pairs, 1 + ENDINGS + int(common.sum()))
    endings = units[1 : ENDINGS + 1]
    first = Lexicon(keys[common], units[ENDINGS + 1 :], endings)
    second = _choose(texts, first, table, keys[~common]).where("code is not null").orderBy("code").toArrow()
    classes = np.zeros(len(keys), np.int64)
    classes[common], classes[~common] = first.classes, second.column("class").to_numpy()
    lexicon = Lexicon(keys, classes, endings)

    table = _known_transitions(texts, lexicon)
    others = _choose(texts, lexicon, table.sum(axis=0))
    rare = others.where("code is not null").select("code", "class", "n")
    cells = others.where("code is null").groupBy("context", "class").agg(F.sum("n").alias("n")).toArrow()
    context, of = cells.column("context").to_numpy(), cells.column("class").to_numpy()
    table[context // CLASSES, context % CLASSES, of] += cells.column("n").to_numpy()

    kinds = np.bincount(classes, minlength=CLASSES)
    for row in rare.groupBy("class").count().collect():
        kinds[row["class"]] += row["count"]
    # A class keeps a share for one word never seen.
    emission = np.log10(table.sum(axis=(0, 1)) + ADDED * (kinds + 1))
    emission[0] = 0.0
    model = Model(lexicon, _transitions(table) - emission, often, number, tokens, distinct + (number > 0))
    return model, rare


def score_texts(documents: DataFrame, folds: int = 10) -> DataFrame:
    """Score every text of ``documents`` under a model of all documents but fold 0.

    Returns, a row for each input row, ``doc_id``, ``held_out`` (the document
    is in fold 0), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    frequencies), ``score`` (under the class model) and ``perplexity`` (of the
    class model, per token).  A null text counts as empty and has the closing
    token only; other columns are ignored."""
    spark = documents.sparkSession
    inputs = documents.select("doc_id", (fold("doc_id", folds) == 0).alias("held_out"), "text")
    model, rare = fit(inputs.where("not held_out").select("text"))
    shared = spark.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, and one for each of its words whose count must be joined."""
        known = shared.value
        for batch in batches:
            for part in words.slices(batch):
                text = words.split(part.column("text"))
                docs = len(part)
                keys, at, position, of = known.lexicon.sequence(text)
                here = at >= 0
                logs = np.log10(known.counts[at[here]] + ADDED)
                step = np.zeros(len(of))
                step[2:] = known.steps[of[:-2], of[1:-1], of[2:]]
                class_score = np.bincount(text.doc[here], step[position[here]], docs) + step[_closing(text)]
                before = position[~here]
                (of_doc, of_word, context), times = _distinct(
                    text.doc[~here], keys[~here], of[before - 2] * CLASSES + of[before - 1]
                )
                # What a word counts if training never saw it.
                unseen = known.steps.reshape(-1, CLASSES)[context, known.lexicon.endings[of_word & (ENDINGS - 1)]]
                row = np.concatenate([np.arange(docs), of_doc])
                none = np.zeros(len(of_doc))
                columns = {
                    "row": part.column("row").take(pa.array(row)),
                    # A text's own row gets a key that spreads it evenly.
                    "code": pa.array(np.concatenate([words.mix(part.column("row").to_numpy().astype(np.uint64)).view(np.int64), of_word])),
                    "times": pa.array(np.concatenate([np.zeros(docs, np.int64), times])),
                    "n_tokens": pa.array(np.concatenate([text.counts() + 1, none]).astype(np.int64)),
                    "n_known": pa.array(np.concatenate([np.bincount(text.doc[here], minlength=docs), none]).astype(np.int64)),
                    "logs": pa.array(np.concatenate([np.bincount(text.doc[here], weights=logs, minlength=docs), none])),
                    "class_score": pa.array(np.concatenate([class_score, unseen])),
                    "context": pa.array(np.concatenate([np.full(docs, -1), context]).astype(np.int32)),
                    "doc_id": pa.array([*part.column("doc_id").to_pylist(), *[None] * len(of_doc)], part.schema.field("doc_id").type),
                    "held_out": pa.array([*part.column("held_out").to_pylist(), *[None] * len(of_doc)], pa.bool_()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = inputs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        judged,
        "row bigint, code bigint, times bigint, n_tokens bigint, n_known bigint, logs double, class_score double, context int, "
        f"doc_id {kind}, held_out boolean",
    )
    count = F.coalesce("n", F.lit(0))
    base = np.log10(model.tokens + ADDED * (model.distinct + 1))
    end = float(np.log10(model.texts + ADDED))
    # One row for each pair of classes, so always small.
    steps = spark.createDataFrame(
        pa.table({"context": pa.array(np.arange(CLASSES**2, dtype=np.int32)), "steps": list(model.steps.reshape(-1, CLASSES))})
    )
    of_word = F.col("times") * F.coalesce(F.get("steps", F.col("class")), F.col("class_score"))
    sums = (
        rows.join(rare.hint("shuffle_hash"), "code", "left")
        .join(F.broadcast(steps), "context", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("held_out").alias("held_out"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(count > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("logs") + F.col("times") * F.log10(count + ADDED)).alias("logs"),
            F.sum(F.when(F.col("context") < 0, F.col("class_score")).otherwise(of_word)).alias("class_score"),
        )
    )
    return sums.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + int(model.texts > 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + end - F.col("n_tokens") * float(base)).alias("base_score"),
        (F.col("logs") + F.col("class_score")).alias("score"),
        F.pow(F.lit(10.0), -(F.col("logs") + F.col("class_score")) / F.col("n_tokens")).alias("perplexity"),
    )


def _distinct(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of equally long columns, with how often each occurs."""
    order = np.lexsort(columns)
    columns = [column[order] for column in columns]
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    at = np.flatnonzero(fresh)
    return [column[at] for column in columns], np.diff(np.append(at, len(order)))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is under a class model of the corpus."""
    return score_texts(open_table(spark, tables_dir, "documents"))
