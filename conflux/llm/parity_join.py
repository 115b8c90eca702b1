"""Near-duplicate documents by a join of parity sketches over word shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at least
0.75. Shingles are dealt to cells by hash, and a cell is the exclusive or of its shingles' hashes.
A shingle that only one of two documents has changes one cell, so the number of cells that differ
never exceeds the symmetric difference of the sets, and linked documents agree in a large part of
their cells. Documents are joined on equal cells within bands of set size and every candidate pair
is then verified on the whole sets.

A document shows 96 cells to its band, and 96 to the next one if a partner may be that large. At a
similarity of exactly 0.75 a cell agrees, and is not empty, with a probability above 0.4. Linked documents
agree in fewer than 10 cells with a probability below 1e-10, and only then is a link missed. Sets of up to 16
shingles show enough single shingles to make a miss impossible.

Documents with equal sets are one node from the start. Before whole sets are compared, candidates must
pass a bit sketch with one parity bit per place, whose Hamming distance bounds the symmetric difference
from below as well. Where many nodes share a cell, they meet in their rarest shingles instead, so documents that
merely share a common passage rarely meet. Each is first compared with one leader, on whole sets.
Nodes that are linked by then need no further comparison among themselves. All others meet in blocks of
bounded size, spread over many tasks. A block compares whole sets itself and gives only links that join
two groups, so it never gives more links than it has nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conflux.llm.stored import stored
from conflux.llm.words import SPACES, gram_hashes, hashed_words, in_parts, mixed
from conflux.operators.components import components
from conflux.session import read_table

SHINGLE_WORDS = 5
#: Cells shown per band, shingles per cell in the largest sets of a band, and sets shown by shingle.
CELLS, PER_CELL, TINY = 96, 1.9, 16
#: Cells in which linked sets agree at least.
AGREEING = 10
#: Nodes that share a cell and are all compared with each other at once.
NARROW = 16
#: Nodes of a widely shared cell, and shingles of them, that are compared with as many others at once.
BLOCK, BLOCK_SHINGLES = 1000, 2_000_000
#: Leaders are chosen anew as long as more than one in so many nodes links to its leader.
FEW = 16


def shingles(words: np.ndarray) -> np.ndarray:
    """The set of shingle hashes, sorted; a shorter text is one shingle, an empty one has none."""
    return np.unique(gram_hashes(words, min(SHINGLE_WORDS, len(words)) or 1))


def similar(common, size_a, size_b):
    """Whether sets with these sizes and this intersection link."""
    return 100 * common >= 75 * (size_a + size_b - common)


def bands(size: int) -> list[int]:
    """Upper ends of the size bands where a set of this size may meet a partner at least as large."""
    own = TINY if size <= TINY else 1 << (size - 1).bit_length()
    partner = size * 4 // 3
    largest = TINY if partner <= TINY else 1 << (partner - 1).bit_length()
    return [own] if own == largest else [own, largest]


def cells(found: np.ndarray) -> np.ndarray:
    """The keys on which a set of shingles meets others."""
    keys = []
    for band in bands(len(found)):
        if band == TINY:
            keys.append(found[: len(found) // 4 + 1])
            continue
        n_cells = int(band / PER_CELL)
        for deal in range(-(-CELLS // n_cells)):
            dealt = mixed(found + np.uint64((band << 8) + deal))
            cell = (dealt >> np.uint64(32)) * np.uint64(n_cells) >> np.uint64(32)
            shown = cell < CELLS
            order = np.argsort(cell[shown], kind="stable")
            cell, value = cell[shown][order], dealt[shown][order]
            if len(cell):
                first = np.flatnonzero(np.diff(cell, prepend=cell[0] + np.uint64(1)))
                keys.append(mixed(np.bitwise_xor.reduceat(value, first) + cell[first]))
    return np.concatenate(keys)


def parity(found: np.ndarray) -> np.ndarray:
    """A bit per place, set if an odd number of shingles fall there; at least eight places per shingle."""
    places = max(256, 1 << (8 * len(found) - 1).bit_length())
    odd = np.bincount((found % np.uint64(places)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(np.uint8))


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of equal length: places of the longer ones are joined as a shorter one has them."""
    words = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(each, np.uint64).reshape(-1, words)) for each in sketches])


def shingle_nodes(documents: DataFrame) -> DataFrame:
    """Describe each document's set: (id, text_hash, n_shingles, node, parity, cells).

    node is a hash of the whole set, null if it is empty. Cells are given once per task and node,
    so a large group of copies adds little to the join.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in in_parts(batches, 2, 2000):
            words = hashed_words(batch.column(2), SPACES)
            sizes, nodes, parities, keys = [], [], [], []
            for i in range(batch.num_rows):
                found = shingles(words.of(i))
                node = int(mixed(found).sum().astype(np.int64)) if len(found) else None
                new = node is not None and node not in seen
                seen.add(node)
                sizes.append(len(found))
                nodes.append(node)
                parities.append(parity(found).tobytes() if new else None)
                keys.append(cells(found).view(np.int64) if new else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                    pa.array(parities, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                ],
                ["id", "text_hash", "n_shingles", "node", "parity", "cells"],
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.select("id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        described,
        f"id {kind}, text_hash bigint, n_shingles bigint, node bigint, parity binary, cells array<bigint>",
    )


def candidates(described: DataFrame) -> DataFrame:
    """Nodes that share a cell: pairs (a, b), a < b, or rows (b, cell, n) where more than NARROW share it."""

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, members = None, []
        for batch in batches:
            cells, nodes, sizes = (column.to_numpy() for column in batch.columns)
            a, b, shared, n = [], [], [], []
            changes = np.flatnonzero(np.diff(cells)) + 1
            for begin, end in zip([0, *changes], [*changes, len(cells)], strict=True):
                if cells[begin] != cell:
                    cell, members = cells[begin], []
                for node, size in zip(nodes[begin:end], sizes[begin:end], strict=True):
                    if members and members[-1][0] == node:
                        continue
                    if len(members) == NARROW:
                        a += [None] * NARROW
                        b += [other for other, _ in members]
                        shared += [cell] * NARROW
                        n += [other_size for _, other_size in members]
                    if len(members) >= NARROW:
                        a.append(None)
                        b.append(node)
                        shared.append(cell)
                        n.append(size)
                        # From here on only the last member is needed, to pass over its repetitions.
                        members = [*[(None, 0)] * NARROW, (node, size)]
                        continue
                    for other, other_size in members:
                        if similar(min(size, other_size), size, other_size):
                            a.append(other)
                            b.append(node)
                            shared.append(None)
                            n.append(None)
                    members.append((node, size))
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, pa.int64()) for values in (a, b, shared, n)], ["a", "b", "cell", "n"]
            )

    shown = described.where("cells is not null").select(F.explode("cells").alias("cell"), "node", "n_shingles")
    return shown.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(
        paired, "a bigint, b bigint, cell bigint, n bigint"
    )


def rare_shingles(shared: DataFrame, described: DataFrame, documents: DataFrame) -> DataFrame:
    """Nodes (node, cell, n) of widely shared cells by those of their shingles in which linked nodes meet.

    With all shingles in one order, rarest first, linked sets share one of the first quarter and one more of each. So
    these take the place of the cells, except shingles that no other node has.
    """
    wanted = shared.groupBy("node").agg(F.count("*").alias("cells"), F.min("n").alias("n")).where(f"n <= {TINY} or cells >= {AGREEING}")
    sets = stored(whole_sets(wanted.select("node"), described, documents), "shared-sets")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, found in zip(*batch.columns, strict=True):
                cell = np.frombuffer(found.as_buffer(), np.int64)
                columns = [np.full(len(cell), node.as_py()), cell, np.full(len(cell), len(cell))]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["node", "cell", "n"])

    shown = sets.mapInArrow(each, "node bigint, cell bigint, n bigint")
    counted = shown.groupBy("cell").agg(F.count("*").alias("nodes")).where("nodes > 1")
    # Repeated rows of a document give its set again, which takes no further rank.
    order = Window.partitionBy("node").orderBy(F.desc("nodes"), "cell")
    ranked = shown.join(stored(counted, "shared-shingles"), "cell").withColumn("rank", F.dense_rank().over(order))
    return ranked.where("rank >= n - n div 4").select("node", "cell", "n").distinct()


def agreeing(narrow: DataFrame, wide: DataFrame, sketches: DataFrame) -> DataFrame:
    """The different pairs of `narrow` (a, b), one row per shared cell, that can agree in enough cells for a link.

    Cells in `wide` may be shared as well, so a pair needs fewer others by as many as both nodes have there. Pairs of
    tiny sets need one cell only.
    """
    common = wide.groupBy("node").agg(F.count("*").alias("wide"))
    nodes = sketches.select("node", "n").join(common, "node", "left").selectExpr("node", f"if(n <= {TINY}, {AGREEING}, coalesce(wide, 0)) as wide")
    counted = narrow.groupBy("a", "b").agg(F.count("*").alias("cells"))
    for end in ("a", "b"):
        counted = counted.join(nodes.selectExpr(f"node as {end}", f"wide as wide_{end}"), end)
    return counted.where(F.col("cells") + F.least("wide_a", "wide_b") >= AGREEING).select("a", "b")


def plausible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sketches differ in no more places than linked sets can."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            apart = []
            for both in zip(batch.column(4).to_pylist(), batch.column(5).to_pylist(), strict=True):
                one, other = folded(list(both))
                apart.append(int(np.bitwise_count(one ^ other).sum()))
            keep = pa.array(7 * np.array(apart, np.int64) <= size, pa.bool_())
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(keep)

    def end(name: str) -> DataFrame:
        return sketches.selectExpr(f"node as {name}", f"n as n_{name}", f"parity as parity_{name}")

    return pairs.join(end("a"), "a").join(end("b"), "b").select("a", "b", "n_a", "n_b", "parity_a", "parity_b").mapInArrow(
        compared, "a bigint, b bigint"
    )


def in_blocks(wide: DataFrame, trees: DataFrame) -> DataFrame:
    """Groups of bounded size in which the nodes (node, n, cell) of shared cells meet: (shared, node, tree, side).

    A cell's nodes are dealt to blocks, and every two blocks meet in a group of their own, so the nodes of
    a hot cell spread over many tasks. Nodes of the largest tree only meet those outside of it. Within a
    group, nodes of different sides are to be compared, and all of side -1.
    """
    placed = wide.join(trees, "node", "left").withColumn("tree", F.coalesce("tree", "node"))
    # A tree counts as many times a block as its nodes or its shingles fill.
    fill = F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES)
    per_cell = placed.groupBy("cell", "tree").agg(fill.alias("fill")).groupBy("cell").agg(
        F.max_by("tree", "fill").alias("main"), F.max("fill").alias("main_fill"), F.sum("fill").alias("fill"), F.count("*").alias("n_trees")
    )
    # Blocks of the largest tree are numbered after those of the rest; a small cell is one block.
    cells = stored(
        per_cell.where("n_trees > 1").selectExpr(
            "cell", "main", "if(fill <= 1, 1, ceil(fill - main_fill)) as n_rest", "if(fill <= 1, 0, ceil(main_fill)) as n_blocks",
        ),
        "undecided-cells",
    )
    block = "if(tree = main and n_blocks > 0, n_rest + pmod(xxhash64(node), n_blocks), pmod(xxhash64(node), n_rest))"
    return (
        placed.join(cells, "cell").withColumn("block", F.expr(block))
        .withColumn("met", F.expr("explode(sequence(0L, n_rest - 1 + if(block < n_rest, n_blocks, 0L)))"))
        .selectExpr(
            "xxhash64(cell, least(block, met), greatest(block, met)) as shared", "node", "tree",
            "if(block = met, -1L, block) as side",
        )
    )


def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each value of the first column, by which they are sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        groups = batch.column(0).to_numpy()
        changes = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(groups)]
        for begin, end in zip(changes, changes[1:], strict=False):
            if begin < end:
                if held and held[0].column(0)[0].as_py() != groups[begin]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def partners(i: int, size: np.ndarray, bits: np.ndarray, tree: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Which of the nodes before node i may link to it, by size and sketch, and aren't in its tree yet."""
    other = np.flatnonzero((tree[:i] != tree[i]) & ((side[:i] != side[i]) | (side[i] < 0)))
    other = other[similar(np.minimum(size[other], size[i]), size[other], size[i])]
    apart = np.bitwise_count(bits[other] ^ bits[i]).sum(axis=1, dtype=np.int64)
    return other[7 * apart <= size[other] + size[i]]


def undecided(wide: DataFrame, trees: DataFrame, sketches: DataFrame) -> DataFrame:
    """The nodes of in_blocks() that may link to a node of another tree in their group."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in by_group(batches):
            size, tree, side = (members.column(name).to_numpy() for name in ("n", "tree", "side"))
            bits = folded(members.column("parity").to_pylist())
            found = np.zeros(len(size), bool)
            for i in range(1, len(size)):
                other = partners(i, size, bits, tree, side)
                found[other] = True
                found[i] |= len(other) > 0
            yield from members.select(["shared", "node", "tree", "side"]).filter(pa.array(found)).combine_chunks().to_batches()

    members = in_blocks(wide, trees).join(sketches, "node").select("shared", "node", "n", "parity", "tree", "side")
    return members.repartition("shared").sortWithinPartitions("shared").mapInArrow(
        compared, "shared bigint, node bigint, tree bigint, side bigint"
    )


def joining_links(members: DataFrame, described: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a, b) between nodes of undecided(), found on whole sets: in each group just enough to join its trees."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_group(batches):
            node, tree, side = (group.column(name).to_numpy() for name in ("node", "tree", "side"))
            sets = [np.frombuffer(found.as_buffer(), np.uint64) for found in group.column("found")]
            size, bits = np.array(list(map(len, sets))), folded([parity(found).tobytes() for found in sets])
            tree, links = tree.copy(), []
            for i in range(1, len(sets)):
                other = partners(i, size, bits, tree, side)
                while len(other):
                    if linked(sets[i], sets[other[0]]):
                        links.append((node[i], node[other[0]]))
                        tree[tree == tree[other[0]]] = tree[i]
                        other = other[tree[other] != tree[i]]
                    else:
                        other = other[1:]
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.min(axis=1)), pa.array(pairs.max(axis=1))], ["a", "b"])

    found = whole_sets(members.select("node").distinct(), described, documents)
    return (
        members.join(found, "node").select("shared", "node", "tree", "side", "found")
        .repartition("shared").sortWithinPartitions("shared").mapInArrow(compared, "a bigint, b bigint").distinct()
    )


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of shingles, each sorted, are similar enough."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return bool(similar(int((both[1:] == both[:-1]).sum()), len(a), len(b)))


def whole_sets(wanted: DataFrame, described: DataFrame, documents: DataFrame) -> DataFrame:
    """(node, found) with the whole set of each wanted node, from one of its documents."""
    sources = (
        described.where("node is not null").groupBy("node").agg(F.min(F.struct("id", "text_hash")).alias("source"))
        .join(wanted, "node", "left_semi").select("source.*")
    )
    texts = documents.withColumn("text_hash", F.xxhash64("text")).alias("d").join(
        sources.alias("s"), F.expr("d.text_hash = s.text_hash and d.id <=> s.id"), "left_semi"
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 0, 1000):
            words = hashed_words(batch.column(0), SPACES)
            found = [shingles(words.of(i)) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(mixed(each).sum().astype(np.int64)) for each in found], pa.int64()),
                    pa.array([each.tobytes() for each in found], pa.binary()),
                ],
                ["node", "found"],
            )

    return texts.select("text").mapInArrow(sets, "node bigint, found binary")


def verified(pairs: DataFrame, described: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs of nodes (a, b) whose whole sets are similar enough."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                linked(*(np.frombuffer(each.as_buffer(), np.uint64) for each in both))
                for both in zip(batch.column(2), batch.column(3), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    found = whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), described, documents)
    both = (
        pairs.join(found.select(F.col("node").alias("a"), F.col("found").alias("found_a")), "a")
        .join(found.select(F.col("node").alias("b"), F.col("found").alias("found_b")), "b")
    )
    return both.select("a", "b", "found_a", "found_b").mapInArrow(compared, "a bigint, b bigint").distinct()


def leader_links(
    wide: DataFrame, sketches: DataFrame, described: DataFrame, documents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) that join most near copies among nodes (node, cell) of shared cells, and their trees.

    In each pass a node meets one other: the leader of one of its cells. Pairs are verified on whole sets
    before they count, and passes end when few of them link.
    """
    links = described.sparkSession.createDataFrame([], "a bigint, b bigint")
    trees = described.sparkSession.createDataFrame([], "node bigint, tree bigint")
    turn = 0
    while True:
        one = wide.groupBy("node").agg(F.min_by("cell", F.xxhash64("cell", F.lit(turn))).alias("cell"))
        one = stored(one.join(trees, "node", "left").withColumn("tree", F.coalesce("tree", "node")), "one-cell")
        leaders = one.groupBy("cell").agg(
            F.min_by(F.struct("node", "tree"), F.xxhash64("node", F.lit(turn))).alias("leader")
        )
        met = one.join(stored(leaders, "leaders"), "cell").where("tree <> leader.tree")
        met = stored(met.selectExpr("least(node, leader.node) as a", "greatest(node, leader.node) as b"), "met")
        found = stored(verified(stored(plausible(met, sketches), "plausible"), described, documents), "leader-links")
        n_found = found.count()
        if n_found:
            links = links.union(found)
            trees = stored(components(links).withColumnRenamed("component", "tree"), "trees")
        if FEW * n_found <= met.count():
            return links, trees
        turn += 1


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others.

    Returns one row per document: the id column, n_shingles, component_id (the smallest id in its
    group), text_hash (xxhash64 of its text) and group (the group's number, null for a document
    without words, which links with nothing). Null ids count as ids only where no other is in the
    group. Repeated rows stay and link with each other. Other columns are ignored.
    """
    documents = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    described = stored(shingle_nodes(documents), "shingle-nodes")
    sketches = described.where("parity is not null").groupBy("node").agg(
        F.min("n_shingles").alias("n"), F.min("parity").alias("parity")
    )
    met = stored(candidates(described), "candidates")
    shared = met.where("a is null").select(F.col("b").alias("node"), "cell", "n")
    narrow = plausible(stored(agreeing(met.where("a is not null"), shared, sketches), "agreeing"), sketches)
    wide = stored(rare_shingles(shared, described, documents), "shared-cells")
    links, trees = leader_links(wide, sketches, described, documents)
    joining = joining_links(stored(undecided(wide, trees, sketches), "undecided"), described, documents)
    links = links.union(joining).union(verified(stored(narrow, "pairs"), described, documents))
    found = stored(components(links), "components")
    nodes = described.where("node is not null").groupBy("node").agg(F.min("id").alias("low"))
    groups = nodes.join(found, "node", "left").select("node", "low", F.coalesce("component", "node").alias("group"))
    lowest = groups.groupBy("group").agg(F.min("low").alias("component_id"))
    named = groups.select("node", "group").join(lowest, "group")
    return described.select("id", "text_hash", "n_shingles", "node").join(named, "node", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        "text_hash", "group",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")
