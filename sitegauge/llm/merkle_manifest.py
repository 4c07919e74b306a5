"""A Merkle tree over a document table, and the version of it that each changed document makes.

A leaf is the digest of a document's fields.  The leaves of one language, in the order of
their ids, make a tree: every two neighbours are replaced by their digest, a last one
without a neighbour by its own, until one node is left.  The trees' roots, in the order
of the languages, make the tree above them, whose root stands for the whole table.

The trees are persistent: a changed leaf makes a new version that has its own copies of
the nodes above that leaf and shares all others, so versions need no table of their own.
Blocks of neighbouring leaves are built in one task each.  The blocks' roots are the
leaves of the next blocks up, and so on; a version begins in its leaf's block and goes on
through the upper ones.  No task holds more than a block and its way to the root.

Digests are SHA-256 in lower-case hexadecimal text.  Null fields, ids and languages
count as values of their own and come first.  Rows with equal ids are ordered by their digests.
Other columns than the named fields are ignored.  A table without rows has no tree.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.llm import tables

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK = 1024  # leaves of a block, a power of two
STEP = "struct<left:string,right:string>"
LIST = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def leaf(**changed: Column) -> Column:
    """The digest of a document's fields, some of them ``changed``."""
    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*(part(changed.get(name, F.col(name))) for name in FIELDS)), 256)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``position`` in their ``tree``, in the order of some columns, and its ``size``.

    Rows are sorted by range, and only the number of rows in each range goes further.
    """
    nodes = tables.cut(nodes).repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    nodes = tables.cut(nodes.withColumn("range", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    ranges = nodes.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    ranges = ranges.select("tree", "range", F.sum("n").over(tree).alias("size"), (
        F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"))
    return (nodes.join(ranges, ["tree", "range"]).withColumn("position", F.col("row") + F.col("shift"))
            .drop("range", "row", "shift"))


def grow(digests: list[str], height: int) -> list[list[str]]:
    """All levels of the tree over ``digests``, up to ``height`` levels above them."""
    levels = [digests]
    for _ in range(height):
        below = levels[-1]
        levels.append([sha256("".join(below[k:k + 2]).encode()).hexdigest() for k in range(0, len(below), 2)])
    return levels


def way_up(levels: list[list[str]], position: int) -> list[dict[str, str]]:
    """What stands left and right of a leaf's ancestors, from the leaf to below the top; one of both or neither."""
    way = []
    for level in levels[:-1]:
        left = level[position - 1] if position % 2 else ""
        right = "".join(level[position + 1:position + 2]) if not position % 2 else ""
        way.append({"left": left, "right": right})
        position //= 2
    return way


def copied(digest: str, way: list[dict[str, str]]) -> list[str]:
    """The new nodes of the version in which a leaf has ``digest``: its ancestors, from below."""
    nodes = []
    for step in way:
        digest = sha256(f"{step['left']}{digest}{step['right']}".encode()).hexdigest()
        nodes.append(digest)
    return nodes


def _height(size: Column) -> Column:
    """Levels above the leaves in a block of a tree: those of a whole block, fewer if it is the only one."""
    last = F.least(size, F.lit(BLOCK)) - 1
    return F.when(last > 0, F.length(F.bin(last))).otherwise(0)


def blocks(nodes: DataFrame) -> DataFrame:
    """Neighbouring nodes gathered: ``tree, block, size, height, nodes, digest``, the last that of the block's root."""
    def roots(batches):
        for batch in batches:
            tops = [grow([node["digest"] for node in nodes], height)[-1][0] for nodes, height in zip(
                batch.column("nodes").to_pylist(), batch.column("height").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tops, pa.string())],
                                             names=[*batch.schema.names, "digest"])

    fields = [c for c in nodes.columns if c not in ("tree", "size", "position")]
    gathered = (nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block"), "size",
                              _height(F.col("size")).alias("height"))
                .agg(F.array_sort(F.collect_list(F.struct("position", *fields))).alias("nodes")))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in gathered.schema)
    return tables.cut(gathered.mapInArrow(roots, f"{kinds}, digest string"))


def _ways(batches):
    """The nodes of blocks, each with its way to the root and the new nodes of its version."""
    for batch in batches:
        for block in batch.to_pylist():
            nodes = block["nodes"]
            levels = grow([node["digest"] for node in nodes], block["height"])
            ways = [way_up(levels, k) + block["above"] for k in range(len(nodes))]
            versions = [copied(node["changed"], way) if node["changed"] else None for node, way in zip(nodes, ways)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([block["tree"]] * len(nodes)), pa.array([node["position"] for node in nodes], pa.int64()),
                 pa.array([node["id"] for node in nodes], pa.int64()), pa.array([node["digest"] for node in nodes]),
                 pa.array([node["changed"] for node in nodes], pa.string()), pa.array(ways, LIST),
                 pa.array(versions, pa.list_(pa.string())), pa.array([block["roots"]] * len(nodes), pa.list_(pa.string()))],
                names=["tree", "position", "id", "digest", "changed", "way", "copies", "roots"])


def ways(gathered: DataFrame, above: DataFrame) -> DataFrame:
    """All nodes of some blocks with their ``way`` up and the ``roots`` on it, given those of the blocks."""
    above = above.select("tree", F.col("position").alias("block"), F.col("way").alias("above"), "roots")
    return gathered.drop("digest").join(above, ["tree", "block"]).mapInArrow(_ways, (
        f"tree string, position long, id long, digest string, changed string, way array<{STEP}>, "
        "copies array<string>, roots array<string>"))


def upper(gathered: DataFrame) -> DataFrame:
    """For every block, its root's way to the root of its tree: ``tree, position, way, roots``."""
    nodes = gathered.select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest")
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "position", F.array().cast(f"array<{STEP}>").alias("way"),
                            F.array("digest").alias("roots"))
    above = blocks(_bare(nodes))
    return tables.cut(ways(above, upper(above)).select("tree", "position", "way", "roots"))


def _bare(nodes: DataFrame) -> DataFrame:
    """Nodes that are no documents and make no version of their own."""
    return nodes.select("*", F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("changed"))


def manifest(docs: DataFrame, changed: Column) -> DataFrame:
    """Every document's leaf, its way to the root, and the version in which the leaf is ``changed``.

    ``changed`` is the leaf's new digest, null if the document stays as it is.  Returns
    ``doc_id, leaf, changed, way`` (what stands left and right of each ancestor, from
    the leaf up), ``copies`` (the version's new nodes from below, the last one its root;
    null without a change), ``subroot`` (the root of the language) and ``root``.
    """
    tree = F.coalesce(F.concat(F.lit(":"), F.col("lang").cast("string")), F.lit(""))  # null comes first
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("id"), leaf().alias("digest"),
                         changed.alias("changed"))
    gathered = blocks(numbered(leaves, ["id", "digest"]))
    within = upper(gathered)
    languages = within.groupBy(F.col("tree").alias("language")).agg(F.first(F.col("roots")[0]).alias("digest"))
    languages = tables.cut(numbered(languages.withColumn("tree", F.lit("")), ["language"]))
    joined = blocks(_bare(languages.drop("language")))
    top = ways(joined, upper(joined)).select("position", F.col("way").alias("last"), F.col("roots")[0].alias("root"))
    top = languages.select(F.col("language").alias("tree"), "position", "digest").join(top, "position").drop("position")
    above = within.join(top, "tree").select("tree", "position", F.concat("way", "last").alias("way"),
                                            F.array("digest", "root").alias("roots"))
    return ways(gathered, above).select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "changed", "way", "copies",
        F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"))


def folded(start: Column, way: Column) -> Column:
    """The root that a leaf and what stands beside its ancestors give."""
    return F.aggregate(way, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def audited_documents(spark: SparkSession, root: str, every: int = 7) -> DataFrame:
    """Whether each document's proof leads to the root of all, after some documents were tampered with.

    Tampering adds one to ``n_chars`` of the documents whose id's CRC-32 ``every`` divides.
    The folded root of those is the root of their version; the others' is computed from
    the leaf and the nodes beside its way.
    """
    hit = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % every == 0) & F.col("n_chars").isNotNull()
    more = F.col("n_chars").cast("decimal(20,0)") + 1
    found = manifest(tables.read(spark, root, "documents"), F.when(hit, leaf(n_chars=more)))
    beside = F.concat_ws("", F.transform("way", lambda step: F.concat(step["left"], step["right"])))
    found = found.withColumn("folded_root", F.coalesce(F.element_at("copies", -1), folded(F.col("leaf"), F.col("way"))))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
