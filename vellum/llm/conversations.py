"""The trie of all conversation prefixes, with what sharing them would save.

Every turn of a conversation has a column, and SQL's ROLLUP over the columns
gathers all prefixes at once. Longer conversations go on in further rows, which
are told apart by the node that the row before ended in.

A prefix is named by 128 bits: each turn has two 64-bit hashes of its place
and content, and a prefix the exclusive or of its turns'. That needs no fixed
order of work, so that even one very long conversation is dealt over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vellum.llm.tables import ship_package, stored
from vellum.session import shared_dir

# Turn columns of a row.
WIDTH = 4


def identify_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, content, n_bytes): SHA-256 of each turn's role and text, and the text's UTF-8 bytes.

    Null counts as empty in role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    return turns.select("conv_id", "turn", content.alias("content"), F.octet_length(text).cast("long").alias("n_bytes"))


def _before(turns: DataFrame, order: list[str], sums: dict[str, Column], fold) -> DataFrame:
    """``turns`` with ``fold`` of ``sums`` over the earlier turns of each row's conversation.

    ``turns`` is sorted into parts, numbered in ``_part``. A conversation can
    run over several parts; each of them adds what the earlier ones hold. Only
    the first and the last conversation of a part can do so, hence the carried
    values are two rows a part.
    """
    turns = turns.withColumns({f"_{name}": value for name, value in sums.items()})
    edges = turns.groupBy("_part").agg(F.array_distinct(F.array(F.min("conv_id"), F.max("conv_id"))).alias("conv_id"))
    edges = edges.select("_part", F.explode("conv_id").alias("conv_id"))
    carried = turns.join(F.broadcast(edges), ["_part", "conv_id"], "left_semi").groupBy("conv_id", "_part").agg(
        *[fold(f"_{name}").alias(f"_{name}") for name in sums])
    parts = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("conv_id", "_part", *[fold(f"_{name}").over(parts).alias(f"_carried_{name}")
                                                   for name in sums])
    own = Window.partitionBy("_part", "conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = turns.select("*", *[fold(f"_{name}").over(own).alias(name) for name in sums])
    zero = F.lit(0).cast("long")
    both = {name: fold_two(fold, F.coalesce(name, zero), F.coalesce(f"_carried_{name}", zero)) for name in sums}
    return within.join(F.broadcast(carried), ["_part", "conv_id"], "left").withColumns(both).drop(
        *[f"_{name}" for name in sums], *[f"_carried_{name}" for name in sums])


def fold_two(fold, a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b) if fold is F.bit_xor else a + b


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, content, n_bytes) with ``place``, from 1 in each conversation, and ``bytes_before``.

    Turns follow by turn number, null first, and those that share a number by
    content. Turns without a conv_id are left out.
    """
    shared_dir(turns.sparkSession)
    order = ["turn", "content"]
    # Each evaluation of the range split may set other bounds; the totals need the same parts.
    parts = turns.where(F.col("conv_id").isNotNull()).repartitionByRange("conv_id", *order).withColumn(
        "_part", F.spark_partition_id()).checkpoint()
    placed = _before(parts, order, {"place": F.lit(1).cast("long"), "bytes_before": F.col("n_bytes")}, F.sum)
    return placed.withColumn("place", F.col("place") + 1)


def _blocks(turns: DataFrame, conversations: DataFrame, width: int) -> DataFrame:
    """Rows of up to ``width`` turns: hashes and bytes of each, and of the prefix before them."""
    placed = stored(number_turns(turns), "numbered_turns").withColumns({
        "a": F.xxhash64("place", "content"), "b": F.xxhash64("content", "place")})
    placed = _before(placed, ["place"], {"before_a": F.col("a"), "before_b": F.col("b")}, F.bit_xor)
    column = (F.col("place") - 1) % width
    rows = placed.groupBy("conv_id", F.expr(f"(place - 1) div {width}").alias("block")).agg(
        *[F.max(F.when(column == 0, F.col(c))).alias(c) for c in ("before_a", "before_b", "bytes_before")],
        *[F.max(F.when(column == i, F.col(c))).alias(f"{short}{i + 1}")
          for i in range(width) for c, short in (("a", "a"), ("b", "b"), ("n_bytes", "s"))])
    whole = placed.groupBy("conv_id").agg(F.max("place").alias("length"), F.sum("n_bytes").alias("total"))
    everyone = conversations.select("conv_id").where("conv_id is not null").distinct()
    return everyone.join(whole, "conv_id", "left").join(rows, "conv_id", "left").fillna(
        0, ["length", "total", "block", "before_a", "before_b", "bytes_before"])


def _nodes(blocks: DataFrame, width: int, values: str) -> DataFrame:
    """One row for each distinct prefix: its name (a, b), its last turn's (last_a, last_b), depth and ``values``."""
    turns = range(1, width + 1)
    held = " + ".join(f"int(a{i} is not null)" for i in turns)
    rolled = blocks.sparkSession.sql(f"""
        select block, before_a, before_b, bytes_before, {", ".join(f"a{i}, b{i}, s{i}" for i in turns)},
               {width} - bit_count(grouping_id()) div 3 as level, {values}
        from {{blocks}}
        group by block, before_a, before_b, bytes_before,
                 rollup ({", ".join(f"(a{i}, b{i}, s{i})" for i in turns)})""", blocks=blocks)
    # A level beyond a conversation's end repeats its last node, and level 0 that of the block before.
    rolled = rolled.where(f"level = {held} and (level > 0 or block = 0)")

    def along(column: str) -> Column:
        return F.array(*[F.coalesce(f"{column}{i}", F.lit(0).cast("long")) for i in turns])

    def name(column: str) -> Column:
        return F.aggregate(along(column), F.col(f"before_{column}"), lambda x, y: x.bitwiseXOR(y))

    def last(column: str) -> Column:
        return F.coalesce(*[F.col(f"{column}{i}") for i in reversed(turns)], F.lit(0).cast("long"))

    path = F.aggregate(along("s"), F.col("bytes_before"), lambda x, y: x + y)
    return rolled.withColumns({
        "a": name("a"), "b": name("b"), "last_a": last("a"), "last_b": last("b"), "last_bytes": last("s"),
        "path_bytes": path - last("s"), "depth": F.col("block") * width + F.col("level")})


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (a, b, conv_id) as one row for each run of equal (a, b), its ids joined by commas."""
    for batch in batches:
        if not batch.num_rows:
            continue
        a, b, ids = (batch.column(i).to_numpy() for i in range(3))
        starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        words = list(map(str, ids.tolist()))
        ends = [*starts[1:].tolist(), len(words)]
        yield pa.record_batch([pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]),
                               pa.array([",".join(words[x:y]) for x, y in zip(starts.tolist(), ends)])],
                              names=["a", "b", "first", "ids"])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each (a, b), whose rows follow each other in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if node == (a, b):
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], names=["a", "b", "ends_sha256"])
    if node:
        yield pa.record_batch([pa.array([x]) for x in (*node, digest.hexdigest())], names=["a", "b", "ends_sha256"])


def endings(blocks: DataFrame, width: int) -> DataFrame:
    """(a, b, ends_sha256): a digest of the ids of the conversations that end in each node.

    Ids are joined into long strings by many tasks first; a digest then reads
    them in turn and holds one string at a time, however many end in its node.
    """
    last = blocks.where(F.col("length") <= (F.col("block") + 1) * width)
    ends = last.select(*[F.aggregate(F.array(*[F.coalesce(f"{c}{i}", F.lit(0).cast("long"))
                                               for i in range(1, width + 1)]), F.col(f"before_{c}"),
                                     lambda x, y: x.bitwiseXOR(y)).alias(c) for c in "ab"], "conv_id")
    order = ["a", "b", "conv_id"]
    joined = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _joined_ids, "a long, b long, first long, ids string")
    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(
        _digests, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one on.

    ``turns`` is the result of :func:`identify_turns`. ``conversations`` lists
    the conv_id of all conversations where some have no turns. Columns:

    - conv_id: the smallest conversation that begins with the sequence, a member;
      its turn number ``depth`` is the node's text
    - depth: the number of turns; 0 for the root
    - parent_conv_id: the parent's conv_id, null for the root
    - n_convs, n_children, n_leaves: members, next nodes, and nodes without
      next ones in the subtree, its top included
    - saved_tokens: UTF-8 bytes that need not be processed again if the
      subtree's shared turns are processed once: (n_convs - 1) * bytes of the
      last text, summed over its nodes
    - ends_sha256: SHA-256 of the ids of the members that end here, in rising
      order with commas between

    Without any conversation there is no row. Turns without a conv_id are left
    out; repeated turns are turns of their own.

    Every conversation is the smallest member of the nodes at the end of its
    path, from some depth on. The bytes and leaves of a subtree are thus sums
    over its members, and a second ROLLUP adds them up.
    """
    ship_package(turns.sparkSession)
    blocks = stored(_blocks(turns, conversations or turns, width), "turn_blocks")
    firsts = _nodes(blocks, width, "min(conv_id) as conv_id, max(length) as longest")
    owned = firsts.groupBy("conv_id").agg(F.sum("last_bytes").alias("owned"),
                                          F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaves"))
    members = blocks.join(owned, "conv_id", "left").fillna(0, ["owned", "leaves"])
    nodes = _nodes(members, width, """
        min(struct(conv_id, total, owned)) as first, count(*) as n_convs, sum(leaves) as n_leaves,
        sum(total) - sum(owned) as spare""")
    # The first member owns this node and all below it on its path, not only the part counted in ``owned``.
    saved = (F.col("spare") + F.col("first.owned") - F.col("first.total")
             - (F.col("n_convs") - 1) * F.col("path_bytes"))
    nodes = stored(nodes.select(
        "a", "b", F.col("a").bitwiseXOR(F.col("last_a")).alias("parent_a"),
        F.col("b").bitwiseXOR(F.col("last_b")).alias("parent_b"), F.col("first.conv_id").alias("conv_id"), "depth",
        "n_convs", "n_leaves", saved.alias("saved_tokens")), "trie_nodes")
    below = nodes.where("depth > 0")
    children = below.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    linked = below.join(parents, ["parent_a", "parent_b"]).unionByName(
        nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return linked.join(children, ["a", "b"], "left").join(endings(blocks, width), ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
