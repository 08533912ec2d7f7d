"""The tree of turns that conversations share from their start.

Each conversation is a sequence of turns, and each different beginning of one is
a node.  Tasks put their conversations into z-fast tries: a trie holds only the
nodes where conversations part or end, under a hash of the beginning at the
node's two-fattest depth, which is the number with most trailing zero bits among
the depths of its edge.  A search by halves over these depths finds where a
conversation leaves the trie in as many look-ups as its length has bits.
Conversations go in batch by batch; then the edges are expanded to one row for
each depth, and Spark adds up the rows that tasks have for the same beginning.
So however many conversations share a node, it shuffles one row for each task.

Beginnings are known by hashes of 128 bits.  A conversation's turns meet in one
task, as hashes and lengths.  Null roles and texts count as empty, null turn
numbers come first, equal ones in the order of their hashes; repeated rows are
repeated turns.  Rows without a conversation id belong to none and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake.lake import ensure_checkpoint_dir
from snapshot_lake.operators.skew import join_groups

#: Turns that a task holds in its trie before it passes them on and starts another, and rows that it returns at once.
HELD, SLICE = 1_000_000, 50_000
#: The beginning without turns.
ROOT = b""
#: Ids that are joined to one text at most before they are hashed.
JOINED = 1 << 16


def fattest(low: int, high: int) -> int:
    """The number with most trailing zero bits of those above `low` and up to `high`."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """The beginnings of `start` + 1 to `end` turns, in which no conversations of the trie part or end but at the last."""

    __slots__ = ("start", "keys", "lengths", "children", "ended", "least")

    def __init__(self, start: int, keys: list[bytes], lengths: list[int]):
        self.start, self.keys, self.lengths = start, keys, lengths
        self.children: dict[bytes, Node] = {}
        self.ended, self.least = 0, None

    @property
    def end(self) -> int:
        return self.start + len(self.keys)


class Trie:
    def __init__(self):
        self.root, self.handles, self.turns = Node(0, [], []), {}, 0

    def _name(self, node: Node) -> None:
        self.handles[node.keys[fattest(node.start, node.end) - node.start - 1]] = node

    def locate(self, keys: list[bytes]) -> tuple[Node, int]:
        """The node in which a conversation with these beginnings leaves the trie, and how many turns it shares."""
        node, low, high = self.root, 0, len(keys)
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(keys[depth - 1])
            if found is None:
                high = depth - 1
            elif found.end <= len(keys) and keys[found.end - 1] == found.keys[-1]:
                node, low = found, found.end
            else:
                return found, self._shared(found, keys, depth)
        child = node.children.get(keys[node.end]) if node.end < len(keys) else None
        return (child, self._shared(child, keys, node.end + 1)) if child else (node, node.end)

    @staticmethod
    def _shared(node: Node, keys: list[bytes], low: int) -> int:
        high = min(len(keys), node.end)
        while low < high:
            middle = (low + high + 1) // 2
            if keys[middle - 1] == node.keys[middle - 1 - node.start]:
                low = middle
            else:
                high = middle - 1
        return low

    def insert(self, keys: list[bytes], lengths: list[int], id) -> None:
        node, depth = self.locate(keys)
        if depth < node.end:
            cut = depth - node.start
            lower = Node(depth, node.keys[cut:], node.lengths[cut:])
            lower.children, lower.ended, lower.least = node.children, node.ended, node.least
            node.keys, node.lengths, node.children, node.ended, node.least = node.keys[:cut], node.lengths[:cut], {lower.keys[0]: lower}, 0, None
            self._name(node)
            self._name(lower)
        if depth < len(keys):
            leaf = node.children[keys[depth]] = Node(depth, keys[depth:], lengths[depth:])
            self._name(leaf)
            self.turns += len(leaf.keys)
            node = leaf
        node.ended += 1
        node.least = id if node.least is None else min(id, node.least)

    def expanded(self) -> Iterator[tuple]:
        """(key, parent, depth, length, n_convs, conv_id) of every beginning, deeper ones first."""
        order = [(self.root, None)]
        for node, _ in order:
            order += ((child, node) for child in node.children.values())
        for node, above in reversed(order):  # all below a node have been added to it
            for at in range(len(node.keys) - 1, -1, -1):
                parent = node.keys[at - 1] if at else above.keys[-1] if above.keys else ROOT
                yield node.keys[at], parent, node.start + at + 1, node.lengths[at], node.ended, node.least
            if above:
                above.ended += node.ended
                above.least = node.least if above.least is None else min(node.least, above.least)
        if self.root.ended:
            yield ROOT, None, 0, 0, self.root.ended, self.root.least


def sequences(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id and `turns`, an array with the digest and the length in characters of each turn in order."""
    role, text = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)))
    found = turns.where(F.col(id).isNotNull()).select(
        F.col(id).alias("conv_id"), F.struct(F.col(turn).alias("turn"), digest.alias("digest"), F.char_length(text).alias("length")).alias("t")
    )
    ordered = F.array_sort(F.collect_list("t"), _in_order)
    return found.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["digest"], t["length"])).alias("turns"))


def _in_order(a, b):
    """Smaller turn numbers first, null before all, then smaller digests."""

    def compare(x, y):
        return F.when(x < y, -1).when(x > y, 1)

    by_null = F.when(a["turn"].isNull() & b["turn"].isNotNull(), -1).when(a["turn"].isNotNull() & b["turn"].isNull(), 1)
    return F.coalesce(by_null, compare(a["turn"], b["turn"]), compare(a["digest"], b["digest"]), F.lit(0))


def beginnings(conversations: DataFrame) -> DataFrame:
    """(conv_id, keys, lengths): a hash of each beginning of every conversation, from `sequences`."""

    @F.arrow_udf("array<binary>")
    def chained(digests: pa.Array) -> pa.Array:
        found = []
        for turns in digests:
            key, keys = ROOT, []
            for digest in turns.as_py():
                key = blake2b(key + digest, digest_size=16).digest()
                keys.append(key)
            found.append(keys)
        return pa.array(found, pa.list_(pa.binary()))

    return conversations.select("conv_id", chained(F.col("turns.digest")).alias("keys"), F.col("turns.length").alias("lengths"))


def _nodes(rows: DataFrame) -> DataFrame:
    """(key, parent, depth, length, n_convs, conv_id) of every beginning of `rows` from `beginnings`."""
    schema = f"key binary, parent binary, depth int, length int, n_convs long, conv_id {rows.schema['conv_id'].dataType.simpleString()}"

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def emptied(trie: Trie) -> Iterator[pa.RecordBatch]:
            part = []
            for node in trie.expanded():
                part.append(node)
                if len(part) == SLICE:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names)
                    part = []
            if part:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part, strict=True), types, strict=True)], names)

        names, trie = ["key", "parent", "depth", "length", "n_convs", "conv_id"], Trie()
        types = [pa.binary(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), None]
        for batch in batches:
            types[-1] = batch.schema.field("conv_id").type
            for id, keys, lengths in zip(*(batch.column(c) for c in ("conv_id", "keys", "lengths")), strict=True):
                trie.insert(keys.as_py(), lengths.as_py(), id.as_py())
                if trie.turns >= HELD:
                    yield from emptied(trie)
                    trie = Trie()
        yield from emptied(trie)

    partial = rows.mapInArrow(grow, schema)
    same = [F.min(c).alias(c) for c in ("parent", "depth", "length")]
    return partial.groupBy("key").agg(*same, F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))


def prefix_tree(rows: DataFrame) -> DataFrame:
    """One row for each different beginning of the conversations in `rows`, which come from `beginnings`.

    key and parent name a node and the one above it (null for the root).
    conv_id is its smallest conversation and parent_conv_id its parent's;
    depth counts its turns and n_convs the conversations that start with them.
    n_children are the nodes right below, n_leaves those without children in its
    subtree, itself included, and saved_tokens the characters that a cache of
    beginnings saves there: each node's last turn for all conversations but one.

    A node's subtree is summed without visiting it from above: every node is
    counted on the path of its smallest conversation, and each path passes its
    sum on to the nodes that it started from.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    nodes = _nodes(rows).checkpoint()
    below = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(below, "key", "left").fillna(0, ["n_children"])
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    saved = F.sum((F.col("n_convs") - 1) * F.col("length")).over(upwards)
    leaves = F.sum((F.col("n_children") == 0).cast("long")).over(upwards)
    own = nodes.select("*", saved.alias("saved"), leaves.alias("leaves"), F.lead("depth").over(upwards).isNull().alias("first")).checkpoint()

    paths = own.where("first AND depth > 0").select("conv_id", F.col("depth").alias("first_depth"), "saved", "leaves")
    above = F.slice(F.concat(F.array(F.lit(ROOT)), "keys"), F.lit(1), F.col("first_depth"))
    passed = rows.select("conv_id", "keys").join(paths, "conv_id").select(F.explode(above).alias("key"), "saved", "leaves")
    passed = passed.groupBy("key").agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"))

    parents = own.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    firsts = join_groups(own.where("first AND depth > 0").select("key", "parent"), parents, "parent", "n_children").select("key", "parent_conv_id")
    whole = own.join(passed, "key", "left").join(firsts, "key", "left").fillna(0, ["more_saved", "more_leaves"])
    return whole.select(
        "key",
        "parent",
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        (F.col("leaves") + F.col("more_leaves")).alias("n_leaves"),
        (F.col("saved") + F.col("more_saved")).alias("saved_tokens"),
    )


def ends(rows: DataFrame) -> DataFrame:
    """(key, conv_id): the node at which each conversation ends."""
    return rows.select(F.coalesce(F.try_element_at("keys", F.lit(-1)), F.lit(ROOT)).alias("key"), "conv_id")


def id_digests(members: DataFrame, name: str = "ids_sha256") -> DataFrame:
    """(key, digest): the SHA-256 in hex of each key's whole-number conv_ids in ascending order, joined by commas.

    Ids are joined in runs of bounded length in all tasks, and only these texts
    pass the task that hashes them, one after another.
    """
    run = F.col("conv_id") - F.pmod("conv_id", F.lit(JOINED))
    joined = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    runs = members.groupBy("key", run.alias("run")).agg(joined.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, whole = None, None
        for batch in batches:
            keys, found = [], []
            for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if k == key:
                    whole.update(b"," + ids.encode())
                    continue
                if whole:
                    keys.append(key)
                    found.append(whole.hexdigest())
                key, whole = k, sha256(ids.encode())
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(found, pa.string())], ["key", name])
        if whole:
            yield pa.record_batch([pa.array([key], pa.binary()), pa.array([whole.hexdigest()])], ["key", name])

    return runs.repartition("key").sortWithinPartitions("key", "run").mapInArrow(digest, f"key binary, {name} string")
