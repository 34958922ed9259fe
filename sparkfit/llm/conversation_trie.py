"""The trie of conversation prefixes: which openings are shared, by how many, and what storing them once saves.

A prefix is named by a 128-bit digest that grows turn by turn. A count-min sketch of all digests tells most
prefixes that no other conversation shares; what follows such a prefix is written out where it lies, and only
the rest is shuffled and grouped exactly.

Sums over a node's subtree need no walk through the trie. The smallest conversation through a node owns it,
and the nodes that a conversation owns are the last ones of its path. So every conversation knows which bytes
of its path others own already, and adds them to each node above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfit.llm.links import stored

#: Blocks of the sketch, each with 64 counters in each of its two rows: the sketch has the same bound at every size.
SKETCH_BLOCKS = 1 << 17
#: Parts that the members of one prefix are dealt to, so that an opening which all share is never one task's work.
PARTS = 256
#: Conversation ids that lie within one such range are joined before they go to their node's hash.
ID_RANGE = 4096


def _nothing() -> Column:
    return F.sha2(F.lit(""), 256)


def _bit_places(first: Column, second: Column) -> tuple[Column, list[Column]]:
    """A digest's block of the sketch and its counter in each row of the block."""
    return (F.pmod(first, F.lit(SKETCH_BLOCKS)).cast("int"),
            [F.shiftrightunsigned(second, 6 * row).bitwiseAND(F.lit(63)).cast("int") for row in range(2)])


def count_min_sketch(prefixes: DataFrame) -> DataFrame:
    """Which counters of a count-min sketch of ``prefixes(d1, d2)`` are above one.

    One row for each block that has such a counter: ``block`` and a bit per counter in ``row0`` and ``row1``.
    """
    block, places = _bit_places(F.col("d1"), F.col("d2"))
    counters = prefixes.select(block.alias("block"), F.posexplode(F.array(*places)).alias("row", "place"))
    above_one = counters.groupBy("block", "row", "place").agg(F.count("*").alias("n")).where("n > 1")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place"))
    return above_one.groupBy("block").agg(*(
        F.coalesce(F.bit_or(F.when(F.col("row") == row, bit)), F.lit(0)).alias(f"row{row}") for row in range(2)))


def _proven_single(prefixes: DataFrame, sketch: DataFrame, first: str, second: str, name: str) -> DataFrame:
    """Adds ``name``: whether the sketch's estimate for a digest is one, so only one conversation has it."""
    block, places = _bit_places(F.col(first), F.col(second))
    above = [F.getbit(F.col(f"row{row}"), place) == 1 for row, place in enumerate(places)]
    joined = prefixes.withColumn("block", block).join(F.broadcast(sketch), "block", "left")
    return joined.withColumn(name, ~F.coalesce(above[0] & above[1], F.lit(False))).drop("block", "row0", "row1")


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation, the empty one included, from ``turns(conv_id, place, digest, size)``.

    A row whose digest is null stands for the conversation itself and comes first. Returns ``conv_id``, ``depth``,
    the digest ``d1, d2``, that of the prefix one turn shorter, the ``size`` of the last turn, the ``before`` bytes
    ahead of it and the conversation's number of turns ``length``. Conversations without such a row are left out.
    """
    path = Window.partitionBy("conv_id").orderBy(F.col("place").asc_nulls_first())
    running, whole = path.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("conv_id")
    counted = turns.withColumn("depth", F.count("digest").over(running)).withColumn(
        "known", F.max(F.col("digest").isNull()).over(running)).where("known")
    for name, salt in (("d1", "first"), ("d2", "second")):
        own = F.when(F.col("digest").isNull(), F.lit(0).cast("bigint")).otherwise(F.xxhash64(F.lit(salt), "depth", "digest"))
        counted = counted.withColumn(f"own_{name}", own).withColumn(name, F.bit_xor(f"own_{name}").over(running))
    return counted.select(
        "conv_id", "depth", "d1", "d2", F.col("d1").bitwiseXOR(F.col("own_d1")).alias("up1"), F.col("d2").bitwiseXOR(F.col("own_d2")).alias("up2"),
        "size", (F.sum("size").over(running) - F.col("size")).alias("before"), F.max("depth").over(whole).alias("length"))


def _ending_here(prefixes: DataFrame) -> DataFrame:
    """``(d1, d2, ends_sha256)`` of every node at which conversations end: the hash of their ids in ascending order.

    Ids are joined range by range first. The hash of a node then reads those few strings in order, one
    Arrow batch at a time, so that it never holds all ids of a node.
    """
    ranges = (prefixes.where("depth = length").groupBy("d1", "d2", F.floor(F.col("conv_id") / F.lit(ID_RANGE)).alias("range"))
              .agg(F.array_join(F.array_sort(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for d1, d2, ids in zip(batch["d1"], batch["d2"], batch["ids"]):
                if (d1, d2) != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = (d1, d2), hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield pd.DataFrame(done, columns=["d1", "d2", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["d1", "d2", "ends_sha256"])

    return (ranges.repartition("d1", "d2").sortWithinPartitions("d1", "d2", "range").select("d1", "d2", "ids")
            .mapInPandas(hashed, "d1 long, d2 long, ends_sha256 string"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct conversation prefix, from ``turns(conv_id, place, digest, size)``.

    ``place`` orders a conversation's turns and ``digest`` identifies one's content. A row with a null digest and
    place stands for the conversation itself: without it a conversation is left out, and with it alone it has no turns.
    Returns ``conv_id`` (smallest conversation with the prefix), ``depth``, ``parent_conv_id`` (that of the prefix
    one turn shorter), ``n_convs``, ``n_children``, ``n_leaves`` (in the subtree), ``saved_tokens`` (bytes not stored
    again if every node of the subtree is stored once) and ``ends_sha256`` (hash of the ids that end here).
    """
    prefixes = stored(conversation_prefixes(turns), "conversation-prefixes")
    sketch = stored(count_min_sketch(prefixes), "prefix-sketch")
    screened = _proven_single(prefixes, sketch, "up1", "up2", "follows_single").withColumn(
        "follows_single", F.col("follows_single") & (F.col("depth") > 0))

    last = F.col("depth") == F.col("length")
    tails = screened.where("follows_single").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).alias("n_convs"), F.when(last, 0).otherwise(1).alias("n_children"),
        F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        F.when(last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(_nothing()).alias("ends_sha256"))

    maybe_shared = screened.where("not follows_single").withColumn("part", F.pmod(F.xxhash64("conv_id"), F.lit(PARTS)))
    in_part = maybe_shared.groupBy("d1", "d2", "part").agg(F.min("conv_id").alias("owner"), F.max(F.col("length") > F.col("depth")).alias("goes_on"))
    owners = in_part.groupBy("d1", "d2").agg(F.min("owner").alias("owner"), F.max("goes_on").alias("goes_on"))
    owned = maybe_shared.join(in_part.select("d1", "d2", "part").join(owners, ["d1", "d2"]), ["d1", "d2", "part"])

    # What a conversation owns begins at its first own node; the bytes before it belong to others.
    path, whole = Window.partitionBy("conv_id").orderBy("depth"), Window.partitionBy("conv_id")
    mine = F.col("owner") == F.col("conv_id")
    above = F.when(F.lag("depth").over(path) == F.col("depth") - 1, F.lag("owner").over(path)).otherwise(F.col("conv_id"))
    members = owned.select(
        "*", F.when(F.col("depth") > 0, above).alias("up"),
        F.min(F.when(mine, F.col("depth"))).over(whole).alias("first_own"),
        F.coalesce(F.min(F.when(mine, F.col("before"))).over(whole), F.max(F.col("before") + F.col("size")).over(whole)).alias("others"),
        F.coalesce(F.max(F.when(last, mine & ~F.col("goes_on"))).over(whole), F.lit(True)).alias("own_leaf"))
    own_child = F.coalesce(F.col("first_own") <= F.col("depth") + 1, F.lit(False)) & ~last
    nodes = members.groupBy("d1", "d2", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max(F.when(mine, F.col("up"))).alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.sum(own_child.cast("bigint")).alias("n_children"), F.sum(F.col("own_leaf").cast("bigint")).alias("n_leaves"),
        F.sum(F.greatest(F.col("others") - F.col("before"), F.lit(0))).alias("saved_tokens"))
    shared = nodes.join(_ending_here(maybe_shared), ["d1", "d2"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", _nothing()))
    numbers = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return shared.select(*numbers, "ends_sha256").unionByName(tails).select(*(F.col(c).cast("bigint").alias(c) for c in numbers), "ends_sha256")


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, place, digest, size)`` of every turn, numbered from 0 within its conversation.

    Turns come in the order of ``turn``, null first; equal ones in the order of their digest, repeated rows
    included. A null role or text is empty; rows without a conversation id are left out. ``size`` counts the text's bytes.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("digest"),
        F.octet_length(text).cast("bigint").alias("size"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")) - 1
    return turns.select("conv_id", place.cast("bigint").alias("place"), "digest", "size")


def with_borrowed_openings(turns: DataFrame, siblings: int = 5, most: int = 8) -> DataFrame:
    """Conversations as they branch: each takes its first turns from the first conversation of its family of ``siblings``.

    Conversation ``c`` keeps its own turns after the first ``h = crc32(c) % (most + 1)``, and those before are the
    first ``h`` of conversation ``c - c % siblings``: all if it has fewer, none if there is no such conversation.
    Adds the row that stands for the conversation itself, see ``prefix_trie``.
    """
    def borrowed(c: Column) -> Column:
        return F.crc32(c.cast("string")) % (most + 1)

    def turn(c: Column, place: Column) -> Column:
        return F.struct(c.alias("conv_id"), place.alias("place"), F.col("digest"), F.col("size"))

    me, place = F.col("conv_id"), F.col("place")
    family = F.filter(F.transform(F.sequence(F.lit(1 - siblings), F.lit(siblings - 1)), lambda i: F.try_add(me, i.cast("bigint"))),
                      lambda c: (c - c % siblings == me) & (place < borrowed(c)))
    itself = F.struct(me.alias("conv_id"), F.lit(None).cast("bigint").alias("place"), F.lit(None).cast("string").alias("digest"),
                      F.lit(0).cast("bigint").alias("size"))
    own = F.array_compact(F.array(F.when(place == 0, itself), F.when(place >= borrowed(me), turn(me, place))))
    return turns.select(F.inline(F.concat(own, F.transform(family, lambda c: turn(c, place)))))
