"""Chat transcripts from logged conversations.

A client that resends the whole conversation with each request is logged once
per turn, so most logged conversations are the beginning of a longer one.  Each
turn gets a rolling hash of all turns up to it; a conversation whose last hash
is the hash of an earlier turn of another one is dropped, and of equal ones the
smallest id stays.  What is left is rendered to one text per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwatch.llm.common import open_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _clean(conversations: DataFrame) -> DataFrame:
    return conversations.where("conv_id is not null").select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def prefix_hashes(conversations: DataFrame) -> DataFrame:
    """``conv_id, position`` (from 1), ``size`` (turns of the conversation) and
    ``one, two``: 128 bits that depend on every turn up to this one, its role,
    text and position.  Only hashes are shuffled."""
    hashed = _clean(conversations).select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role", F.lit(1)).alias("b")
    )
    ordered = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turn = F.struct("turn", "a", "b")
    return (
        hashed.withColumn("fresh", ~F.lag(turn).over(ordered).eqNullSafe(turn))
        .withColumn("position", F.sum(F.col("fresh").cast("int")).over(so_far))
        .withColumn("one", F.bit_xor(F.when(F.col("fresh"), F.xxhash64("position", "a", "b"))).over(so_far))
        .withColumn("two", F.bit_xor(F.when(F.col("fresh"), F.xxhash64("b", "a", "position"))).over(so_far))
        .withColumn("size", F.max("position").over(Window.partitionBy("conv_id")))
        .where("fresh")
        .select("conv_id", "position", "size", "one", "two")
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id, n_turns, n_copies`` of the conversations that no other one
    continues; ``n_copies`` counts equal conversations, itself included."""
    hashes = prefix_hashes(conversations)
    whole = (
        hashes.where("position = size")
        .groupBy("one", "two")
        .agg(F.min("conv_id").alias("conv_id"), F.max("size").alias("n_turns"), F.count("*").alias("n_copies"))
    )
    continued = hashes.where("position < size").select("one", "two").distinct()
    return whole.join(continued, ["one", "two"], "left_anti").select("conv_id", "n_turns", "n_copies")


def _rendered(turn: Column) -> Column:
    # Markers inside a message must not open or close a turn.
    text = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "< |$1| >")
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"), text, F.lit(CLOSE))


def chat_texts(conversations: DataFrame) -> DataFrame:
    """One training text for each conversation that no other one continues.

    Returns ``conv_id, n_turns, n_copies, text``.  Turns go by ``turn`` (null
    first), then role and text; a repeated row counts once; null roles and
    texts count as empty; rows without ``conv_id`` belong to no conversation
    and are left out; other columns are ignored."""
    texts = (
        _clean(conversations)
        .join(maximal_conversations(conversations), "conv_id")
        .groupBy("conv_id", "n_turns", "n_copies")
        .agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    )
    return texts.select("conv_id", "n_turns", "n_copies", F.array_join(F.transform("turns", _rendered), "\n").alias("text"))


def conversation_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All logged conversations as chat texts, without the beginnings of longer ones."""
    return chat_texts(open_table(spark, tables_dir, "conversations"))
