"""Exact deduplication: equal texts are found by their bytes.

1. Every input task inserts its texts into a Patricia trie, so copies inside a
   task become one node before anything is shuffled.
2. The distinct texts of all tasks are dealt by length and content hash. Each
   partition inserts them, whole, into a trie of its own, whose terminal nodes
   hold the first identifier and the number of copies.
3. A trie that outgrows its memory gives up its heaviest subtree: those texts,
   and all that arrive for it later, are dealt again in the next pass.

Rows find their group by the number of their node, never by a hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.llm.common import settle, text_bytes
from layerwise.sources.tables import read_source

#: Bytes of texts that one trie holds, with the cost of a node.
TRIE_BYTES = 64 << 20
NODE_BYTES = 600
#: Bytes of texts dealt to one partition.
PARTITION_BYTES = 32 << 20


class Node:
    """A place in the trie. ``key[:depth]`` is the path from the root; ``key``
    is a text below this node, so edges hold no bytes of their own. A node with
    ``children`` None is closed: its subtree was given up."""

    __slots__ = ("children", "depth", "entry", "key")

    def __init__(self, key: bytes, depth: int, children: dict[int, Node] | None, entry: list | None = None):
        self.key, self.depth, self.children, self.entry = key, depth, children, entry


def _agree(a: bytes, b: bytes, start: int, stop: int) -> int:
    """Where a and b first differ from ``start`` on, ``stop`` at most."""
    step = 64
    while start < stop and a[start : min(start + step, stop)] == b[start : min(start + step, stop)]:
        start, step = min(start + step, stop), step * 2
    stop = min(start + step, stop)
    while start < stop:  # a difference lies in [start, stop)
        middle = (start + stop) // 2
        if a[start : middle + 1] == b[start : middle + 1]:
            start = middle + 1
        else:
            stop = middle
    return start


class Trie:
    """Compressed radix trie from byte strings to entries."""

    def __init__(self):
        self.root, self.bytes, self.texts = Node(b"", 0, {}), 0, 0

    def find(self, text: bytes) -> Node | None:
        """The node of ``text``, made if absent; None in a closed subtree."""
        node, n = self.root, len(text)
        while node.children is not None:
            if n == node.depth:
                if node.entry is None:
                    self._count(text, 1)
                return node
            child = node.children.get(text[node.depth])
            if child is None:
                child = node.children[text[node.depth]] = Node(text, n, {})
                self._count(text, 1)
                return child
            same = _agree(text, child.key, node.depth, min(n, child.depth))
            if same < child.depth:
                child = node.children[text[node.depth]] = Node(child.key, same, {child.key[same]: child})
            node = child
        return None

    def _count(self, text: bytes, sign: int) -> None:
        self.bytes += sign * (len(text) + NODE_BYTES)
        self.texts += sign

    def give_up(self, close: bool) -> Iterator[tuple[bytes, list]]:
        """Remove the heaviest subtree below the first fork and yield its texts
        with their entries. A closed subtree takes no texts from then on."""
        node = self.root
        while node.entry is None and len(node.children) == 1 and (only := next(iter(node.children.values()))).children:
            node = only
        found = {byte: list(_entries(child)) for byte, child in node.children.items() if child.children is not None}
        byte = max(found, key=lambda x: sum(len(text) + NODE_BYTES for text, _ in found[x]))
        child = node.children.pop(byte)
        if close:
            node.children[byte] = Node(child.key[: child.depth], child.depth, None)
        for text, entry in found[byte]:
            self._count(text, -1)
            yield text, entry

    def entries(self) -> Iterator[tuple[bytes, list]]:
        return _entries(self.root)


def _entries(top: Node) -> Iterator[tuple[bytes, list]]:
    left = [top]
    while left:
        node = left.pop()
        if node.entry is not None:
            yield node.key[: node.depth], node.entry
        left.extend((node.children or {}).values())


def _first(a: tuple, b: tuple, largest: bool) -> tuple:
    """The row that stays, of two (id, row number)."""
    if a[0] == b[0]:
        return min(a, b, key=lambda x: x[1])
    if a[0] is None or b[0] is None:
        return a if b[0] is None else b
    return a if (a[0] > b[0]) == largest else b


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size from rows whose last value is a text."""
    kept, size = [], 0
    for row in rows:
        kept.append(row)
        size += len(row[-1] or b"") + 100
        if size >= most:
            yield pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(zip(*kept, strict=True), schema, strict=True)], schema=schema)
            kept, size = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(x, t.type) for x, t in zip(zip(*kept, strict=True), schema, strict=True)], schema=schema)


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", trie_bytes: int = TRIE_BYTES, partition_bytes: int = PARTITION_BYTES
) -> DataFrame:
    """One row per input row: (id, keep_id, group_size, kept, text_sha256).

    Of rows with equal texts the one with the smallest (or ``keep="largest"``)
    id stays. Null texts count as empty, and empty texts equal one another. A
    null id comes after all others; of rows that share text and id exactly one
    is kept. An empty table gives an empty result."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    largest = keep == "largest"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def insert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, number = Trie(), TaskContext.get().partitionId() << 40
        schema = None
        # an entry: number of the node, digest, (id, row) that stays, copies
        as_rows = lambda found: ((*e[2], None, None, [e[0]], e[3], text) for text, e in found)
        for batch in batches:
            schema = pa.schema([
                ("id", batch.schema.field("id").type), ("row", pa.int64()), ("node", pa.int64()), ("sha", pa.string()),
                ("nodes", pa.list_(pa.int64())), ("copies", pa.int64()), ("text", pa.binary()),
            ])
            out = []
            for i, text in zip(batch.column("id").to_pylist(), text_bytes(batch, "text"), strict=True):
                node, own = trie.find(text), (i, number)
                if node.entry is None:
                    node.entry = [number, hashlib.sha256(text).hexdigest(), own, 1]
                else:
                    node.entry[2] = _first(node.entry[2], own, largest)
                    node.entry[3] += 1
                out.append((i, number, node.entry[0], node.entry[1], None, None, None))
                number += 1
                while trie.bytes > trie_bytes and trie.texts > 1:
                    yield from _batches(as_rows(trie.give_up(close=False)), schema)
            yield from _batches(iter(out), schema)
        if schema:
            yield from _batches(as_rows(trie.entries()), schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, schema = Trie(), None
        for batch in batches:
            schema = batch.schema
            again = []
            columns = [batch.column(x).to_pylist() for x in ("id", "row", "nodes", "copies", "text")]
            for i, row, nodes, copies, text in zip(*columns, strict=True):
                node = trie.find(text)
                if node is None:
                    again.append((i, row, nodes, copies, text))
                elif node.entry is None:
                    node.entry = [(i, row), nodes, copies]
                else:
                    node.entry[0] = _first(node.entry[0], (i, row), largest)
                    node.entry[1].extend(nodes)
                    node.entry[2] += copies
                while trie.bytes > trie_bytes and trie.texts > 1:
                    yield from _batches(((*e[0], *e[1:], text) for text, e in trie.give_up(close=True)), schema)
            yield from _batches(iter(again), schema)
        if schema:
            yield from _batches(((*e[0], *e[1:], None) for _, e in trie.entries()), schema)

    inserted = settle(
        rows.mapInArrow(insert, f"id {id_type}, row long, node long, sha string, nodes array<long>, copies long, text binary"), "exact"
    )
    texts = inserted.where("text is not null").select("id", "row", "nodes", "copies", "text")
    settled, turn = [], 0
    while True:
        size = texts.agg(F.sum(F.octet_length("text") + NODE_BYTES)).first()[0]
        if turn and not size:
            break
        dealt = texts.repartition(-(-(size or 1) // partition_bytes), F.octet_length("text"), F.xxhash64("text", F.lit(turn)))
        merged = settle(dealt.mapInArrow(merge, texts.schema), "exact")
        settled.append(merged.where("text is null").select(F.explode("nodes").alias("node"), F.col("id").alias("keep_id"), F.col("row").alias("keep_row"), "copies"))
        texts, turn = merged.where("text is not null"), turn + 1
    groups = reduce(DataFrame.union, settled)
    return inserted.where("text is null").select("id", "row", "node", "sha").join(groups, "node").select(
        F.col("id").alias(id_col), "keep_id", F.col("copies").alias("group_size"), (F.col("row") == F.col("keep_row")).alias("kept"), F.col("sha").alias("text_sha256")
    )


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal documents, of which the newest (largest doc_id) stays:
    doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_duplicates(read_source(spark, root, "documents"), keep="largest")
