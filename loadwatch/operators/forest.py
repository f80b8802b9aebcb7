"""The demand model: a random forest (Breiman 2001) over the eight features,
with fitting, a saved-model store, scoring and fit metrics.

Each tree is grown to full depth in one task, on a bootstrap sample of a block
of the history.  The size of a block is bounded, and so are a task's memory and
the size of the model, whatever the length of the history.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch import FEATURES, LABEL
from loadwatch.operators.profile import materialize
from loadwatch.operators.trees import NODE_TYPES, grow, predict
from loadwatch.session import LOG, model_store
from loadwatch.sources.tables import commit_once, exists, fingerprint


@dataclass(frozen=True)
class ForestParams:
    """``rows_per_tree`` bounds the block of history that a tree is grown on.
    A longer history is dealt to several blocks and each tree gets one of them,
    so up to ``num_trees`` blocks all rows take part; beyond that the forest is
    fitted on a random ``num_trees * rows_per_tree`` of them."""

    num_trees: int = 500
    max_depth: int = 50
    min_instances_per_node: int = 2
    seed: int = 2023
    rows_per_tree: int = 65_536
    name: str = "reference"


REFERENCE_FOREST = ForestParams()
"""500 trees of depth 50 at most, at least 2 rows per leaf, seed 2023."""

COMPACT_FOREST = ForestParams(num_trees=40, name="compact")
"""Fewer trees for evaluation and importance reports; same split rules."""

TREES_PER_TASK = 5

TREE_COLUMNS = "tree int, " + ", ".join(f"{c} binary" for c in NODE_TYPES) + ", removed array<double>"


GROUP_NODES = 1 << 25
"""Nodes of the trees that score together; a worker holds 5 bytes of each."""

ROWS_AT_ONCE = 1 << 19
"""Rows that a task passes through the trees together."""


def _blocks(rows: DataFrame, rows_per_block: int, features, label: str) -> tuple[DataFrame, int]:
    """Distinct rows with their number of ``copies``, dealt at random to a number
    of blocks, which is returned too.

    Equal rows are counted first, so that many copies neither make a block
    larger nor depend on how the input was split."""
    columns = [F.col(f).cast("float").alias(f) for f in features]
    cells = rows.select(*columns, F.col(label).cast("double").alias(label)).groupBy(*features, label)
    cells = materialize(cells.agg(F.count(F.lit(1)).alias("copies")), rebalance=False)
    blocks = max(1, -(-cells.count() // rows_per_block))
    return cells.withColumn("block", F.pmod(F.xxhash64(*features, label), F.lit(blocks)).cast("int")), blocks


def fit_trees(rows: DataFrame, params: ForestParams, features=FEATURES, label: str = LABEL) -> DataFrame:
    """One row per tree fitted on complete rows: its nodes and the squared
    error that each feature removed.  Without rows there are no trees."""
    LOG.info("fitting forest %s", asdict(params))
    cells, blocks = _blocks(rows, params.rows_per_tree, features, label)
    # The trees of a block are the numbers block, block + blocks, ...; a task grows a few of them.
    step = blocks * TREES_PER_TASK
    dealt = cells.where(F.col("block") < params.num_trees)
    dealt = dealt.withColumn("first", F.explode(F.sequence("block", F.lit(params.num_trees - 1), F.lit(step))))

    def grown(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values([*features, label])
        x = part[list(features)].to_numpy(np.float32).T.copy()
        y, copies = part[label].to_numpy(), part["copies"].to_numpy()
        found = []
        for tree in range(key[0], min(key[0] + step, params.num_trees), blocks):
            drawn = np.random.default_rng([params.seed, tree]).poisson(copies)
            nodes, removed = grow(
                x, y, drawn if drawn.any() else copies, params.max_depth, params.min_instances_per_node
            )
            found.append((tree, *(nodes[c].tobytes() for c in NODE_TYPES), removed.tolist()))
        return pd.DataFrame(found, columns=["tree", *NODE_TYPES, "removed"])

    # Growing a tree takes long for its few rows, so small parts are not put together to fewer tasks.
    return dealt.repartition(params.num_trees, "first").groupBy("first").applyInPandas(grown, TREE_COLUMNS)


def cross_validate(
    rows: DataFrame, settings: Sequence[ForestParams], folds: int = 3, blocks: int = 8, features=FEATURES, label: str = LABEL
) -> DataFrame:
    """The error of forests with each of ``settings`` on rows that they were not
    fitted on: ``setting`` (its place), ``mean_rmse`` and ``std_rmse`` over the folds.

    Settings, folds and blocks of the history are all rows of one job: each task
    grows one forest and returns its squared error.  A history of more than
    ``blocks`` blocks of ``rows_per_tree`` rows is searched on so many of them."""
    cells, _ = _blocks(rows, settings[0].rows_per_tree, features, label)
    tried = F.explode(F.sequence(F.lit(0), F.lit(len(settings) * folds - 1))).alias("trial")
    dealt = cells.where(F.col("block") < blocks).select("*", tried)

    def tested(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        block, trial = key
        params, fold = settings[trial // folds], trial % folds
        part = part.sort_values([*features, label])
        held_out = np.random.default_rng([params.seed, block]).integers(folds, size=len(part)) == fold
        x, y, copies = part[list(features)].to_numpy(np.float32), part[label].to_numpy(), part["copies"].to_numpy()
        total = np.zeros(held_out.sum())
        if held_out.all() or not held_out.any():
            return pd.DataFrame([], columns=["trial", "n", "squares"])
        for tree in range(params.num_trees):
            drawn = np.random.default_rng([params.seed, tree]).poisson(copies[~held_out])
            nodes, _ = grow(
                x[~held_out].T.copy(), y[~held_out], drawn if drawn.any() else copies[~held_out],
                params.max_depth, params.min_instances_per_node,
            )
            total += predict(nodes, np.array([0]), x[held_out])
        error = total / params.num_trees - y[held_out]
        return pd.DataFrame({"trial": [trial], "n": [copies[held_out].sum()], "squares": [(copies[held_out] * error**2).sum()]})

    dealt = dealt.repartition(blocks * len(settings) * folds, "block", "trial")
    errors = dealt.groupBy("block", "trial").applyInPandas(tested, "trial int, n bigint, squares double")
    by_trial = errors.groupBy("trial").agg(F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse"))
    return by_trial.groupBy(F.expr(f"trial div {folds}").cast("int").alias("setting")).agg(
        F.avg("rmse").alias("mean_rmse"), F.stddev_pop("rmse").alias("std_rmse")
    )


class Forest:
    """A fitted forest, ready to be sent to tasks.  It has at most
    ``num_trees * rows_per_tree`` leaves, however long the history was.

    Its trees are dealt to groups of at most ``GROUP_NODES`` nodes, or one tree,
    that are loaded and sent one after the other."""

    def __init__(self, trees: DataFrame):
        self.trees = trees
        known = trees.select("tree", F.octet_length("feature").alias("nodes"), "removed").orderBy("tree").collect()
        self.removed = [row.removed for row in known]
        firsts, nodes = [], 0
        for row in known:
            nodes += row.nodes
            if not firsts or nodes > GROUP_NODES:
                firsts.append(row.tree)
                nodes = row.nodes
        self.groups = [
            self._shared(F.col("tree").between(first, following - 1))
            for first, following in zip(firsts, [*firsts[1:], len(known) and known[-1].tree + 1])
        ]

    def _shared(self, chosen: Column) -> Broadcast:
        """The chosen trees as one set of arrays, and the places of their roots."""
        table = self.trees.where(chosen).orderBy("tree").toArrow()
        nodes = {
            name: np.concatenate([np.frombuffer(b.as_buffer(), kind) for b in table[name]]) for name, kind in NODE_TYPES.items()
        }
        sizes = np.array([len(b.as_buffer()) for b in table["feature"]], int)
        roots = np.cumsum(sizes) - sizes
        return self.trees.sparkSession.sparkContext.broadcast((nodes, roots))

    def save(self, path: str) -> None:
        self.trees.write.parquet(path)


def fit_forest(rows: DataFrame, params: ForestParams, features=FEATURES, label: str = LABEL) -> Forest:
    """A forest for use at once; :func:`load_or_fit` keeps it for other jobs."""
    return Forest(materialize(fit_trees(rows, params, features, label)))


def model_path(spark: SparkSession, rows: DataFrame, params: ForestParams, tag: str = "demand") -> str:
    """Where the model fitted on ``rows`` with ``params`` is saved: named by
    the version of the rows' input files, so changed history never reuses
    an old model."""
    version = fingerprint(rows, tag, *(str(v) for v in asdict(params).values()))
    return model_store(spark, f"{tag}_{params.name}_{version}")


_LOADED: dict[tuple[str, str], Forest] = {}
"""Models already loaded, by application and path, so that jobs of one
application send a model to the executors once."""


def load_forest(spark: SparkSession, path: str) -> Forest:
    """The forest saved at ``path``."""
    key = (spark.sparkContext.applicationId, path)
    if key not in _LOADED:
        _LOADED[key] = Forest(spark.read.schema(TREE_COLUMNS).parquet(path))
    return _LOADED[key]


def load_or_fit(spark: SparkSession, rows: DataFrame, params: ForestParams, tag: str = "demand") -> Forest:
    """The saved model for these training rows and preset, fitted and saved
    first if there is none: scoring jobs load the model instead of refitting."""
    path = model_path(spark, rows, params, tag)
    if not exists(spark, path):
        commit_once(spark, path, lambda staging: fit_trees(rows, params).write.parquet(staging))
        LOG.info("saved forest to %s", path)
    return load_forest(spark, path)


def promote(spark: SparkSession, current: str, chosen: str) -> None:
    """Make the model saved at ``chosen`` stand for the one at ``current`` in
    scoring jobs, until the next promotion.  No model or record is removed."""
    record = spark.range(1).select(F.lit(chosen).alias("path"), F.current_timestamp().alias("promoted_at"))
    record.write.mode("append").parquet(f"{current}_promotions")


def promoted(spark: SparkSession, current: str) -> str:
    """The path of the model that now stands for ``current``, often itself."""
    records = f"{current}_promotions"
    if not exists(spark, records):
        return current
    latest = spark.read.parquet(records).agg(F.max_by("path", "promoted_at")).first()
    return latest[0] or current


def all_present(features=FEATURES) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    return cond


def score(model: Forest, rows: DataFrame, features=FEATURES) -> DataFrame:
    """Add ``prediction`` to every row; a row with a missing feature keeps a
    NULL prediction and ``error = 'missing_feature'`` instead of failing.

    Rows are dealt evenly to tasks first, in the order of their features: a pass
    through all trees costs far more than moving a row, and least for rows that
    have most features in common, such as those of one hour.  The groups of a large forest score in turn, with the
    rows and their sums so far written in between, so that no worker ever holds
    more than one group."""

    def summed(shared: Broadcast) -> Column:
        @F.pandas_udf("double")
        def predicted(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            nodes, roots = shared.value
            held, n = [], 0
            for columns in batches:
                held.append(np.column_stack([c.to_numpy(np.float32, na_value=np.nan) for c in columns]))
                n += len(held[-1])
                if n >= ROWS_AT_ONCE:
                    yield pd.Series(predict(nodes, roots, np.concatenate(held)) * len(roots))
                    held, n = [], 0
            if held:
                yield pd.Series(predict(nodes, roots, np.concatenate(held)) * len(roots))

        # Otherwise a filter on the prediction would move to before the rows are dealt and apply all trees there too.
        return predicted.asNondeterministic()(*(F.col(f).cast("float") for f in features))

    ok = all_present(features)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = rows.repartitionByRange(tasks, *reversed(features)).withColumn("_sum", F.lit(0.0))
    for place, shared in enumerate(model.groups):
        scored = (scored.checkpoint() if place else scored).withColumn("_sum", F.col("_sum") + summed(shared))
    trees = len(model.removed)
    return scored.withColumns(
        {
            "prediction": F.when(ok, F.col("_sum") / trees) if trees else F.lit(None).cast("double"),
            "error": F.when(~ok, F.lit("missing_feature")),
        }
    ).drop("_sum")


def importances(model: Forest, features=FEATURES) -> list[tuple[str, float]]:
    """Mean decrease in squared error per feature, normalised to sum to 1."""
    shares = np.zeros(len(features))
    for removed in model.removed:
        shares += np.array(removed) / (sum(removed) or 1.0)
    total = float(shares.sum()) or 1.0
    return [(f, float(v) / total) for f, v in zip(features, shares)]


def importance_table(spark: SparkSession, model: Forest, features=FEATURES) -> DataFrame:
    """``feature, importance, rank``: rank 1 is the largest, ties by name."""
    from pyspark.sql import Window

    table = spark.createDataFrame(importances(model, features), "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return table.withColumn("rank", F.row_number().over(w).cast("int"))


def regression_metrics(scored: DataFrame, label: str = LABEL, keys=()) -> DataFrame:
    """``n_rows, mse, rmse, mae, r2`` per group, one aggregation;
    ``r2 = 1 - mse / var_pop(label)``, NULL when the label is constant."""
    err = F.col("prediction") - F.col(label)
    stats = scored.where(F.col("prediction").isNotNull() & F.col(label).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(label).alias("_var"),
    )
    return stats.select(
        *keys,
        "n_rows",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var")).alias("r2"),
    )
