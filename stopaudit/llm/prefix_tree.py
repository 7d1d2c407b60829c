"""The prefix tree of conversations: which openings are shared, by how many, and what storing them once would save."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopaudit.session import fresh_path, stored

WORD = "[^\x20\x09-\x0D]+"
#: What a part of the tree tells: nodes ready for output, nodes that other parts may share, and where conversations end.
PART = ("kind string, shard int, node int, step int, code binary, words bigint, conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, up int, up_conv_id bigint")
COLUMNS = tuple(x.split()[0] for x in PART.split(", "))
TYPES = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}
ARROW = pa.schema([(x.split()[0], TYPES[x.split()[1]]) for x in PART.split(", ")])


class PrefixTree(NamedTuple):
    """``nodes``: one row per distinct opening; ``ends``: the node (node_conv_id, depth) at which each conv_id ends."""

    nodes: DataFrame
    ends: DataFrame


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Each conversation as one row (conv_id, path), without its texts.

    ``turns`` has conv_id, turn, role and text. A path lists the turns in order (null first; turns with the same number by
    role and text), each as a digest of role and text with the text's number of words. Null roles and texts are
    empty; rows without conv_id belong to no conversation; a repeated row is a further turn.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    code = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    coded = turns.filter("conv_id is not null").select("conv_id", F.struct(
        "turn", role.alias("role"), F.left(text, F.lit(64)).alias("start"), code.alias("code"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("turn"))
    return coded.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["code"].alias("code"), t["words"].alias("words"))).alias("path"))


class TernaryTree:
    """A ternary search tree over paths of numbers. Node 0 is the empty path; a node has a higher number than its parent."""

    def __init__(self):
        self.code, self.parent, self.low, self.high, self.down = [-1], [-1], [0], [0], [0]

    def add(self, parent: int, code: int) -> int:
        for values, value in ((self.code, code), (self.parent, parent), (self.low, 0), (self.high, 0), (self.down, 0)):
            values.append(value)
        return len(self.code) - 1

    def insert(self, path: list[int]) -> int:
        """The node of a path, made with all nodes on the way where they are missing."""
        at = 0
        for code in path:
            links, link = self.down, at
            while (found := links[link]) and self.code[found] != code:
                links, link = self.low if code < self.code[found] else self.high, found
            if not found:
                found = links[link] = self.add(at, code)
            at = found
        return at

    def way(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        nodes = [node]
        while nodes[-1]:
            nodes.append(self.parent[nodes[-1]])
        return nodes[::-1]


def medians_first(n: int) -> Iterator[int]:
    """0 to n-1 so that each number halves the range left around it, which keeps a search tree of sorted entries level."""
    ranges = [(0, n)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


def tree_rows(shard: int, rows: pa.Table) -> Iterator[dict]:
    """The tree of one range of sorted paths, as rows of ``PART``.

    The nodes on the way to the first and to the last path may go on in the ranges beside this one: these leave open what
    they have in common with each other and are told in the order in which ``joined_rows`` takes them up.
    """
    paths = rows["path"].combine_chunks()
    turns = paths.flatten()
    coded = turns.field("code").dictionary_encode()
    rank = np.empty(len(coded.dictionary), np.int64)
    rank[pc.sort_indices(coded.dictionary).to_numpy()] = np.arange(len(rank))
    codes = rank[coded.indices.to_numpy()]
    words, names = np.zeros(len(rank), np.int64), dict(zip(rank.tolist(), coded.dictionary.to_pylist()))
    words[codes] = turns.field("words").to_numpy()
    words, codes = words.tolist(), codes.tolist()
    cuts = np.cumsum([0, *paths.value_lengths().to_pylist()]).tolist()
    convs = rows["conv_id"].to_pylist()
    starts = [i for i in range(len(convs)) if not i or codes[cuts[i]:cuts[i + 1]] != codes[cuts[i - 1]:cuts[i]]]
    tree, ends = TernaryTree(), [0] * len(starts)
    for k in medians_first(len(starts)):
        ends[k] = tree.insert(codes[cuts[starts[k]]:cuts[starts[k] + 1]])

    size = len(tree.code)
    first, members, children, leaves, saved, depth = [None] * size, [0] * size, [0] * size, [0] * size, [0] * size, [0] * size
    for k, (start, end) in enumerate(zip(starts, [*starts[1:], len(convs)])):
        first[ends[k]], members[ends[k]] = min(convs[start:end]), end - start
    for node in range(1, size):
        depth[node] = depth[tree.parent[node]] + 1
    left, right = tree.way(ends[0]), tree.way(ends[-1])
    shared = dict.fromkeys([*left, *right])
    for node in range(size - 1, 0, -1):
        if node not in shared:
            up = tree.parent[node]
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * words[tree.code[node]]
            first[up] = first[node] if first[up] is None else min(first[up], first[node])
            members[up] += members[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]

    def known(node: int) -> int | None:
        return None if node in shared else first[node]

    for node in range(size):
        if node not in shared:
            up = tree.parent[node]
            yield {"kind": "node", "shard": shard, "conv_id": first[node], "depth": depth[node], "n_convs": members[node], "n_children": children[node],
                   "n_leaves": leaves[node], "saved_tokens": saved[node], "up": up, "up_conv_id": known(up)}
    for step, node in enumerate(shared):
        code = tree.code[node]
        yield {"kind": "open", "shard": shard, "node": node, "step": step, "code": names.get(code), "words": words[code] if node else 0, "conv_id": first[node],
               "depth": depth[node], "n_convs": members[node], "n_children": children[node], "n_leaves": leaves[node], "saved_tokens": saved[node]}
    for k, (start, end) in enumerate(zip(starts, [*starts[1:], len(convs)])):
        for conv in convs[start:end]:
            yield {"kind": "end", "shard": shard, "conv_id": conv, "depth": depth[ends[k]], "up": ends[k], "up_conv_id": known(ends[k])}


def joined_rows(rows: Iterator[dict]) -> Iterator[dict]:
    """Join the open nodes of all ranges, in order of shard and step, and close them.

    Only the nodes of the current path are held. A closed node is told once as a ``node``, and for each range that had
    a part of it as a ``name``, by which its children and ends there find its conv_id.
    """
    way: list[dict] = []

    def closed(depth: int) -> Iterator[dict]:
        while len(way) > depth:
            node = way.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
            up = way[-1] if way else None
            if up:
                up["conv_id"] = min(x["conv_id"] for x in (up, node) if x["conv_id"] is not None)
                up["n_children"] += 1
                for x in ("n_convs", "n_leaves", "saved_tokens"):
                    up[x] += node[x]
            shard, above = up["parts"][0] if up else (None, None)
            yield {"kind": "node", "shard": shard, "up": above} | {x: node[x] for x in ("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens")}
            for shard, part in node["parts"]:
                yield {"kind": "name", "shard": shard, "node": part, "conv_id": node["conv_id"]}

    for row in rows:
        depth = row["depth"]
        if depth < len(way) and way[depth]["code"] == row["code"]:
            node = way[depth]
            node["conv_id"] = min((x["conv_id"] for x in (node, row) if x["conv_id"] is not None), default=None)
            for x in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                node[x] += row[x]
            node["parts"].append((row["shard"], row["node"]))
        else:
            yield from closed(depth)
            way.append(row | {"parts": [(row["shard"], row["node"])]})
    yield from closed(0)


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pydict({x: [r.get(x) for r in part] for x in COLUMNS}, ARROW)


def prefix_tree(paths: DataFrame, turns_per_shard: int = 200_000) -> PrefixTree:
    """The prefix tree of conversations given as (conv_id, path); see ``conversation_paths``.

    ``nodes`` has one row per distinct opening, the empty one included: conv_id (the smallest of the conversations that start
    with it) and depth name it; parent_conv_id names its parent, one turn shorter; n_convs, n_children, n_leaves (openings
    below that nothing continues, or itself); saved_tokens, the words not stored again in this opening and all below it. An
    empty path ends at the root. No conversations give no nodes. conv_id must be unique.

    The paths are sorted into ranges of about ``turns_per_shard`` turns, equal paths by conv_id, so that copies spread over many
    tasks. Each task builds a ternary search tree of its range. Only the nodes on the ways to a range's first and
    last path can be shared by ranges: one task joins these, in order, holding one path at a time.
    """
    spark = paths.sparkSession
    folder = fresh_path(spark, "prefix_tree")
    paths = stored(paths.select("conv_id", "path"), f"{folder}/paths")
    total = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, -(-total // turns_per_shard))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [x for x in batches if x.num_rows]:
            rows = pa.Table.from_batches(held)
            yield from _batches(tree_rows(rows["shard"][0].as_py(), rows))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(joined_rows(row for batch in batches for row in batch.to_pylist()))

    ranges = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = stored(ranges.select(F.spark_partition_id().alias("shard"), "conv_id", "path").mapInArrow(build, PART), f"{folder}/parts")
    merged = stored(parts.filter("kind = 'open'").repartition(1).sortWithinPartitions("shard", "step").mapInArrow(join, PART), f"{folder}/joined")
    names = merged.filter("kind = 'name'").select("shard", F.col("node").alias("up"), F.col("conv_id").alias("name"))
    rows = parts.filter("kind <> 'open'").union(merged.filter("kind = 'node'")).join(names, ["shard", "up"], "left")
    above = F.coalesce("up_conv_id", "name")
    nodes = rows.filter("kind = 'node'").select("conv_id", "depth", above.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens")
    return PrefixTree(nodes, rows.filter("kind = 'end'").select("conv_id", above.alias("node_conv_id"), "depth"))


def with_end_digests(tree: PrefixTree, block: int = 1 << 16) -> DataFrame:
    """The nodes with ends_sha256: the SHA-256 of the conv_ids that end there, ascending and joined by commas.

    The ids are joined by blocks of numbers first, so that no task collects all copies of a frequent conversation one by one.
    """
    key = ["node_conv_id", "depth"]
    blocks = tree.ends.groupBy(*key, F.floor(F.col("conv_id") / block).alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "ids"))), lambda x: x["ids"]), ",")
    digests = blocks.groupBy(*key).agg(F.sha2(joined, 256).alias("digest")).withColumnRenamed("node_conv_id", "conv_id")
    return tree.nodes.join(digests, ["conv_id", "depth"], "left").select(*tree.nodes.columns, F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
