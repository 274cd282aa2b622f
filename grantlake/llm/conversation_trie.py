"""Conversations that start alike, as a trie of their turns.

Conversations sampled from one prompt, or branched off at some turn, share their
first turns.  In the trie a *node* is a row of turns with which at least one
conversation starts; its *members* are the conversations that do.  Training on the
trie instead of each conversation saves the tokens of the shared turns.

Turns become columns: the first eight turns of a conversation are one row, so
one SQL ``ROLLUP`` over these columns aggregates the members of all its beginnings
at once, and ``grouping_id`` tells their lengths.  A longer conversation goes on in
further rows.  Each is grouped under the node that the row before it ended at, so
rows of all depths take part in the same ``ROLLUP``.

A node is known by its *path*: the sum of a hash for each of its turns and their places.
Sums can be built up from any parts, so no task ever holds a whole conversation.

The smallest member of a node stays its smallest member further down, until
that conversation ends.  Nodes thus fall into *chains*, one for each conversation, and
what is summed over a subtree is the sum of its members' chains, less the part of
the node's own chain that lies above it.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlake.operators.ordered import POSITION, running_totals
from grantlake.session import cut_lineage

#: Turns in a row.
COLUMNS = 8
#: Conversation ids that one piece of a list covers, as a power of two.
PIECE_BITS = 12

PATH = "decimal(38,0)"
WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class ConversationTrie:
    """``nodes``: one row a node; ``ends``: for each conversation the node at which it ends.

    Columns of ``nodes``: ``path``; ``conv_id``, the smallest member; ``depth``;
    ``parent_conv_id``, null for the root; ``n_convs``, members; ``n_children``;
    ``n_leaves``, the childless nodes of its subtree; ``saved_tokens``, for its subtree
    the words of last turns, times the members beyond the first.  A node belongs to its own subtree.
    """

    nodes: DataFrame
    ends: DataFrame


def _step(place: Column, *values: Column) -> Column:
    """A hash of 90 bits; a path can add up more of them than any conversation has turns."""
    high = F.pmod(F.xxhash64(F.lit(1), place, *values), F.lit(1 << 26)).cast("decimal(8,0)")
    return (high * F.lit(Decimal(2**64)) + F.xxhash64(place, *values).cast("decimal(20,0)")).cast("decimal(28,0)")


def _rows(turns: DataFrame, order: tuple[str, ...], conversations: DataFrame | None) -> DataFrame:
    """One row for each ``COLUMNS`` turns: conv_id, row, above (the path before it), and the turns t1, t2, ..."""
    said = turns.select(
        "conv_id", *(c for c in order if c not in ("role", "text")),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    hashed = said.select(
        "conv_id", *order, F.xxhash64("role", "text").alias("_a"), F.xxhash64(F.lit(1), "role", "text").alias("_b"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("_words"),
    )
    placed = running_totals(hashed, ["conv_id"], [F.col(c).asc_nulls_first() for c in order], stage_input=False)
    turn = F.struct(_step(F.col(POSITION), F.col("_a"), F.col("_b")).alias("step"), F.col("_words").alias("words"))
    place = F.col(POSITION) - 1
    rows = placed.groupBy("conv_id", F.expr(f"({POSITION} - 1) DIV {COLUMNS}").alias("row")).agg(
        *(F.max(F.when(place % COLUMNS == i, turn)).alias(f"t{i + 1}") for i in range(COLUMNS))
    )
    rows = cut_lineage(rows)

    # A row that another one follows is full; the sums over such rows are the paths to the rows after them.
    full = rows.where(F.col(f"t{COLUMNS}").isNotNull()).select(
        "conv_id", "row", reduce(add, (F.col(f"t{i + 1}.step") for i in range(COLUMNS))).cast(PATH).alias("_path")
    )
    above = running_totals(full, ["conv_id"], [F.col("row")], ["_path"]).select(
        "conv_id", (F.col("row") + 1).alias("row"), F.col("_run__path").cast(PATH).alias("above")
    )
    rows = rows.join(above, ["conv_id", "row"], "left")
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(rows.select("conv_id"), "conv_id", "left_anti")
        rows = rows.unionByName(silent.withColumn("row", F.lit(0).cast("long")), allowMissingColumns=True)
    return cut_lineage(rows.withColumn("above", F.coalesce("above", F.lit(0).cast(PATH))))


def _rollup(rows: DataFrame, aggregates: str) -> DataFrame:
    """``aggregates`` over the members of each node: path, step (of its last turn), depth, words, and these."""
    turns = ", ".join(f"t{i + 1}" for i in range(COLUMNS))
    grouped = rows.sparkSession.sql(
        f"""
        SELECT row, above, array({turns}) AS turns, {COLUMNS} - bit_count(grouping_id()) AS n, {aggregates}
        FROM {{rows}} GROUP BY row, above, ROLLUP({turns})
        """,
        rows=rows,
    )
    # Conversations that ended before the n-th turn aren't members of a node there; the first n = 0 is the root.
    last = F.get("turns", F.col("n") - 1)
    return grouped.where((F.col("n") > 0) & last.isNotNull() | (F.col("n") == 0) & (F.col("row") == 0)).select(
        (F.col("above") + F.aggregate(F.slice("turns", 1, F.col("n")), F.lit(0).cast(PATH), lambda s, t: (s + t.step).cast(PATH)))
        .cast(PATH).alias("path"),
        last.step.alias("step"), (F.col("row") * COLUMNS + F.col("n")).alias("depth"), F.coalesce(last.words, F.lit(0)).alias("words"),
        *(c for c in grouped.columns if c not in ("row", "above", "turns", "n")),
    )


def conversation_trie(
    turns: DataFrame, order: tuple[str, ...] = ("turn", "role", "text"), conversations: DataFrame | None = None
) -> ConversationTrie:
    """The trie of ``turns`` (conv_id, role, text and the columns of ``order``, which sort a conversation's turns).

    Nulls come first in the order.  A null role or text counts as an empty one.
    Repeated rows are turns of their own.  ``conversations`` lists conversations (conv_id) that
    may lack turns; these are members of the root only.  Without any conversation there are no nodes.
    """
    rows = _rows(turns, order, conversations)
    found = cut_lineage(
        _rollup(rows, "min(conv_id) AS conv_id, count(*) AS n_convs").withColumn("above", (F.col("path") - F.col("step")).cast(PATH))
    )
    # Written tables on both sides: adaptive execution can split a parent that has very many children.
    parents = found.select(F.col("path").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    children = found.where("depth > 0").groupBy(F.col("above").alias("path")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = cut_lineage(
        found.join(parents, "above", "left").join(children, "path", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("words"))
    )

    chains = cut_lineage(nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("saved"), F.sum((F.col("n_children") == 0).cast("long")).alias("leaves")
    ))
    below = _rollup(rows.join(chains, "conv_id", "left"), "sum(saved) AS chains_saved, sum(leaves) AS n_leaves")
    own = running_totals(nodes.select("conv_id", "depth", "path", "saved"), ["conv_id"], [F.col("depth")], ["saved"])
    result = (
        nodes.join(below.select("path", "chains_saved", "n_leaves"), "path")
        .join(own.select("path", "_run_saved"), "path")
        .select(
            "path", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("chains_saved") - F.col("_run_saved") + F.col("saved")).alias("saved_tokens"),
        )
    )
    steps = reduce(add, (F.coalesce(F.col(f"t{i + 1}.step"), F.lit(0).cast("decimal(28,0)")) for i in range(COLUMNS)))
    return ConversationTrie(result, rows.groupBy("conv_id").agg(F.sum(steps.cast(PATH)).cast(PATH).alias("path")))


def prefix_node_report(turns: DataFrame, order: tuple[str, ...], conversations: DataFrame) -> DataFrame:
    """The nodes of a trie, each with a digest of the ids of the conversations that end there.

    Ids are listed in pieces that cover a range of ids each, so that many copies of one
    conversation are put together by many tasks.
    """
    trie = conversation_trie(turns, order, conversations)
    pieces = trie.ends.groupBy("path", F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    lists = pieces.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
    ends = lists.select("path", F.sha2(F.array_join("pieces.ids", ","), 256).alias("ends_sha256"))
    return trie.nodes.join(ends, "path", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
