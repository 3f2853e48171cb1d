"""Exact Jaccard self-join of documents on their word n-grams, by vertical partitioning.

All n-grams have one global order, from rare to frequent. Two sets that are
similar enough must share one of their first n-grams in that order, so only
those become postings. A sketch of each set then rules out most pairs that share
little else. The sets of the pairs left are cut into fragments of the n-gram
space; overlaps are counted fragment by fragment and summed per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelake.llm.components import components
from estatelake.llm.memory import freed_after
from estatelake.llm.scratch import stored
from estatelake.llm.wordhash import GOLDEN, mix, text_blocks, words_of

FRAGMENTS = 8
#: Bits of a set's sketch, at least and at most; in between, it has one or two for each n-gram.
SKETCH_BITS = 256, 32768
#: Two sets and their sizes; ``a`` is the smaller name.
PAIR = ["a", "a_size", "b", "b_size"]
#: Sets that may share an n-gram and still all make pairs at once.
FEW = 16
#: Sets of a larger crowd that one task compares with as many others.
BLOCK = 4096
#: Text that a task cuts into n-grams at once; its arrays take many times that.
BLOCK_BYTES = 1_000_000
#: N-grams seen at once when frequent ones are counted, and how many of the most frequent are ranked.
COUNTED_TOGETHER = 1_500_000
RANKED = 200_000


def ngram_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Each text's distinct n-gram hashes, sorted; a shorter text is one n-gram, an empty one has none."""
    words = words_of(texts, lower=True)
    runs, _ = words.runs(length)
    sets = []
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if end - first >= length:
            found = np.sort(runs[first:end - length + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif end > first:
            alone = words.hashes[first:end] * mix(np.arange(end - first, dtype=np.uint64) + GOLDEN)
            sets.append(mix(alone.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - first)))
        else:
            sets.append(runs[:0])
    return sets


def set_digest(grams: np.ndarray) -> int:
    """A signed 64-bit name of a set; equal sets have equal names."""
    total = mix(grams + GOLDEN).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(grams))
    return int(mix(total).view(np.int64)[0])


def set_sketch(grams: np.ndarray) -> bytes:
    """For each class of n-grams, whether the set has an odd number of them.

    An n-gram that only one of two sets has changes one bit, so the sets differ
    in at least as many n-grams as their sketches differ in bits. There are more
    classes for a larger set, always a power of two.
    """
    classes = min(max(SKETCH_BITS[0], 1 << len(grams).bit_length()), SKETCH_BITS[1])
    times = np.bincount((grams % np.uint64(classes)).astype(np.int64), minlength=classes)
    return np.packbits((times & 1).astype(np.uint8)).tobytes()


class Sketches:
    """Compares sketches by their place in a list; the longer of two is folded to the length of the other."""

    def __init__(self, sketches: list[bytes]):
        self.lengths = np.array([len(s) // 8 for s in sketches], np.int64)
        self.folded = {n: np.zeros((len(sketches), n), np.uint64) for n in np.unique(self.lengths).tolist()}
        for own in self.folded:
            rows = np.flatnonzero(self.lengths == own)
            whole = np.frombuffer(b"".join(sketches[i] for i in rows), np.uint64)
            for n, table in self.folded.items():
                if n <= own:
                    table[rows] = np.bitwise_xor.reduce(whole.reshape(len(rows), own // n, n), axis=1)

    def apart(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Number of bits in which the sketches at places ``one`` and ``other`` differ, pair by pair."""
        common, bits = np.minimum(self.lengths[one], self.lengths[other]), np.zeros(len(one), np.int64)
        for n in np.unique(common).tolist():
            at = common == n
            bits[at] = np.bitwise_count(self.folded[n][one[at]] ^ self.folded[n][other[at]]).sum(1, dtype=np.int64)
        return bits


def least_overlap(size: int, percent: int) -> int:
    """N-grams that a set of ``size`` must share with any set similar enough."""
    return -(-percent * size // 100)


def linked_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by similar texts.

    A text's words are runs without ASCII white space, with A-Z in lower case;
    its set holds its distinct runs of ``words`` words, or all of its words as
    one run if they are fewer. Two documents link when the shared n-grams are at
    least ``percent`` percent of all that the two have. Null, empty and blank
    texts have an empty set and link with nothing. Repeated ids, and rows with a
    null id, take part like any other row. Other columns are ignored.

    Returns ``id_column``, ``n_shingles`` and ``component_id``, the smallest id
    in the row's group. Equal sets are handled as one, and a set is compared
    with others only until it is known to belong to their group, so large groups
    of copies cost no quadratic work; no link between different groups is lost.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    sets = stored(texts.mapInArrow(freed_after(_digests(words)), f"id {kind}, n_shingles bigint, node bigint, sketch binary"))
    nodes = sets.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("id"), F.min("sketch").alias("sketch"))
    order = _global_order(texts, words)
    near, crowded = _first_pairs(_rare_postings(texts, words, percent, order), percent)

    def similar(likely: DataFrame) -> DataFrame:
        return _similar(likely, _fragments_of(likely, nodes, texts, words, order), percent)

    groups = _groups(stored(_alike(near, nodes, percent)), crowded, nodes, similar, percent)
    named = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    found = named.join(least, "component").select("node", "component_id")
    return sets.join(found, "node", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each group of ``linked_documents``, the smallest id stays.

    Rows with a null id all stay. An id that several rows share goes only if all of its rows would.
    """
    found = linked_documents(docs, words, percent, id_column, text_column)
    gone = found.groupBy(F.col(id_column).alias("gone")).agg(F.bool_and(F.col("component_id") < F.col(id_column)).alias("all")).where("all").select("gone")
    # Stored, its size is known before the join, so that documents aren't moved if few of them go.
    gone = stored(gone)
    return docs.join(gone, docs[id_column] == gone["gone"], "left_anti")


def _first_pairs(postings: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of sets to compare first, and the crowds of sets that share an n-gram with more than ``FEW``.

    Where few sets share an n-gram, all of them that could be similar make
    pairs. In a larger crowd each is only paired with the most typical one,
    whose first shared n-gram comes earliest, which joins nearly all copies.
    """
    typical = F.min(F.struct((F.col("at") / F.col("size")).alias("depth"), "node", "size", "at")).alias("hub")
    shared = stored(postings.join(postings.groupBy("gram").agg(F.count("*").alias("n"), typical, F.min("node").alias("first")), "gram"))
    few, crowded = shared.where(F.col("n") <= FEW), shared.where(F.col("n") > FEW)
    one = few.select("gram", F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("at").alias("a_at"))
    other = few.select("gram", F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("at").alias("b_at"))
    pairs = one.join(other, "gram").where((F.col("a") < F.col("b")) & _possible(percent))
    star = crowded.select(F.col("hub.node").alias("a"), F.col("hub.size").alias("a_size"), F.col("hub.at").alias("a_at"),
                          F.col("node").alias("b"), F.col("size").alias("b_size"), F.col("at").alias("b_at"))
    star = star.where((F.col("a") != F.col("b")) & _possible(percent))
    swapped = F.col("a") > F.col("b")
    star = star.select(*(F.when(swapped, F.col(other)).otherwise(F.col(own)).alias(own) for own, other in zip(PAIR, PAIR[2:] + PAIR[:2])))
    return pairs.select(PAIR).union(star).distinct(), stored(_crowds(crowded))


def _crowds(crowded: DataFrame) -> DataFrame:
    """The sets of each crowd, as ``crowd``, ``node``, ``size`` and the earliest place ``at`` of a shared n-gram.

    Texts with a passage in common share many n-grams, each with nearly the same
    crowd. Those with the same ``first`` set become one crowd, so that their sets
    are compared once, unless that takes more comparisons than one n-gram after
    the other.
    """
    members = crowded.groupBy("first", "node").agg(F.sum("n").alias("apart"))
    joined = members.groupBy("first").agg((F.count("*") * F.count("*") <= F.sum("apart")).alias("joined"))
    crowd = F.when(F.col("joined"), F.col("first")).otherwise(F.col("gram")).alias("crowd")
    return crowded.join(joined, "first").groupBy(crowd, "node", "size").agg(F.min("at").alias("at"))


def _groups(near: DataFrame, crowded: DataFrame, nodes: DataFrame, similar: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Components of all sets that are similar enough, as ``node`` and ``component``.

    Of the ``near`` pairs, one for each set is counted out first, which joins
    most groups, and then those that are still in different ones. Sets of a crowd
    that aren't in the group of its most typical one yet are compared with every
    set of another group that they could be similar to. At first only as many of
    these pairs are counted out as could join the groups; then all that are still
    in different ones.
    """
    first = stored(_one_each(near))
    links = stored(similar(first))
    rest = near.join(first, ["a", "b"], "left_anti").select(PAIR)
    for joining in (True, False):
        groups = stored(components(links))
        placed = stored(crowded.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
        likely = _apart(placed, nodes, percent, joining)
        if joining:
            a, b = (groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group")) for side in "ab")
            split = F.coalesce("a_group", "a") != F.coalesce("b_group", "b")
            likely = likely.union(rest.join(a, "a", "left").join(b, "b", "left").where(split).select(PAIR))
        links = stored(links.union(similar(stored(likely.distinct()))))
    return components(links)


def _one_each(pairs: DataFrame) -> DataFrame:
    """For each set of ``pairs``, the one with the smallest other set."""
    ends = pairs.union(pairs.select("b", "b_size", "a", "a_size"))
    least = ends.groupBy("a", "a_size").agg(F.min("b").alias("b"))
    chosen = least.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs.join(chosen, ["a", "b"], "left_semi").select(PAIR)


def _apart(placed: DataFrame, nodes: DataFrame, percent: int, joining: bool) -> DataFrame:
    """Pairs of sets in a crowd that are in different groups and whose sketches allow them to be similar.

    A crowd is dealt over a grid: its sets outside the main group in columns,
    all of its sets in rows, and each cell compares its sketches at once. So the
    pairs that are ruled out, nearly all, never become rows. With ``joining``, a
    cell leaves out pairs whose groups other pairs of the cell would join.
    """
    depth = F.struct((F.col("at") / F.col("size")).alias("depth"), "node", "component")
    hubs = placed.groupBy("crowd").agg(F.min(depth).alias("hub"), F.count("*").alias("n"))
    outside = F.col("component") != F.col("hub.component")
    sets = placed.join(hubs, "crowd").select("crowd", "node", "size", "at", "component", outside.alias("outside"), "n")
    columns = sets.where("outside").groupBy("crowd").agg(F.count("*").alias("n_outside"))
    blocks = [F.ceil(F.col(n) / BLOCK).cast("int") for n in ("n", "n_outside")]
    sets = sets.join(columns, "crowd").withColumns({"rows": blocks[0], "columns": blocks[1]}).join(nodes.drop("id"), "node")

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(n)).cast("int")

    def cells(row: Column, column: Column, side: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col("columns" if side else "rows") - 1),
                           lambda k: F.struct((row if side else k).alias("row"), (k if side else column).alias("column"), F.lit(side).alias("side")))

    places = F.when(F.col("outside"), F.concat(cells(own("rows"), own("columns"), 1), cells(own("rows"), own("columns"), 0)))
    places = F.coalesce(places, cells(own("rows"), own("columns"), 1))
    dealt = sets.select("crowd", "node", "size", "at", "component", "sketch", F.explode(places).alias("cell"))
    cut = dealt.select("crowd", "cell.row", "cell.column", "cell.side", "node", "size", "at", "component", "sketch")
    return cut.groupBy("crowd", "row", "column").applyInArrow(_compared(percent, joining), "a bigint, a_size int, b bigint, b_size int")


def _compared(percent: int, joining: bool) -> Callable[[pa.Table], pa.Table]:
    def run(cell: pa.Table) -> pa.Table:
        node, size, at, component, side = (cell[c].to_numpy() for c in ("node", "size", "at", "component", "side"))
        sketches = Sketches(cell["sketch"].to_pylist())
        every, found = np.flatnonzero(side == 1), []
        for one in np.flatnonzero(side == 0):
            both = size[every] + size[one]
            most = np.minimum(size[every] - at[every], size[one] - at[one])
            others = every[(component[every] != component[one]) & (100 * most >= percent * (both - most))]
            apart = sketches.apart(others, np.full(len(others), one))
            likely = (100 + percent) * apart <= (100 - percent) * (size[others] + size[one]).astype(np.int64)
            near = others[likely]
            if joining and len(near):
                near = near[np.argsort(apart[likely], kind="stable")]
                groups, nearest = np.unique(component[near], return_index=True)
                near, component = near[nearest], np.where(np.isin(component, groups), component[one], component)
            found.append(np.stack([np.full(len(near), one), near]))
        a, b = np.concatenate(found, 1) if found else np.zeros((2, 0), np.int64)
        a, b = np.where(node[a] < node[b], a, b), np.where(node[a] < node[b], b, a)
        return pa.table({"a": node[a], "a_size": size[a], "b": node[b], "b_size": size[b]})

    return run


def _possible(percent: int) -> Column:
    """Whether two sets can be similar if they share no n-gram before places ``a_at`` and ``b_at``."""
    most = F.least(F.col("a_size") - F.col("a_at"), F.col("b_size") - F.col("b_at"))
    return 100 * most >= percent * (F.col("a_size") + F.col("b_size") - most)


def _alike(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs without those whose sketches differ in more bits than similar sets have n-grams apart."""
    a, b = (nodes.select(F.col("node").alias(side), F.col("sketch").alias(f"{side}_sketch")) for side in "ab")
    return pairs.join(a, "a").join(b, "b").select(*PAIR, "a_sketch", "b_sketch").mapInArrow(
        freed_after(_likely(percent)), "a bigint, a_size int, b bigint, b_size int")


def _likely(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                pairs = batch.slice(start, 2000)
                one = np.arange(pairs.num_rows)
                apart = Sketches(pairs["a_sketch"].to_pylist() + pairs["b_sketch"].to_pylist()).apart(one, one + len(one))
                sizes = pairs["a_size"].to_numpy().astype(np.int64) + pairs["b_size"].to_numpy()
                yield pairs.select(PAIR).filter(pa.array((100 + percent) * apart <= (100 - percent) * sizes))

    return run


def _fragments_of(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, words: int, order) -> DataFrame:
    """The sets of ``pairs`` in fragments, from one text of each."""
    compared = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    # Stored, its size is known before the join, so that texts aren't moved if few of them are wanted.
    wanted = stored(nodes.join(compared, "node", "left_semi").select("id").distinct())
    chosen = texts.join(wanted, texts.id.eqNullSafe(wanted.id), "left_semi")
    return stored(chosen.mapInArrow(freed_after(_fragments(words, order)), "node bigint, part int, grams array<bigint>"))


def _similar(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that are similar enough: partial overlaps by fragment, summed per pair."""
    a = fragments.select(F.col("node").alias("a"), "part", F.col("grams").alias("a_grams"))
    b = fragments.select(F.col("node").alias("b"), "part", F.col("grams").alias("b_grams"))
    partial = pairs.join(a, "a").join(b, ["b", "part"]).select(
        "a", "a_size", "b", "b_size", "part", F.size(F.array_intersect("a_grams", "b_grams")).alias("shared"))
    once = partial.groupBy("a", "a_size", "b", "b_size", "part").agg(F.max("shared").alias("shared"))
    total = once.groupBy("a", "a_size", "b", "b_size").agg(F.sum("shared").alias("shared"))
    return total.where(100 * F.col("shared") >= percent * (F.col("a_size") + F.col("b_size") - F.col("shared"))).select("a", "b")


def _global_order(texts: DataFrame, words: int):
    """The most frequent n-grams with their counts over all texts, sorted by hash and sent to all tasks.

    They come last in the global order, by count; the others are in the order of
    their hashes. The order only decides how much has to be compared, not what is found.
    """
    counted = texts.select("text").mapInArrow(freed_after(_frequent(words)), "gram bigint, n bigint")
    top = counted.groupBy("gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram").limit(RANKED).toArrow().to_pandas()
    frequent = top["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    return texts.sparkSession.sparkContext.broadcast((frequent[order], top["n"].to_numpy(np.int64)[order]))


def _times(grams: np.ndarray, order) -> np.ndarray:
    """How often each n-gram stands in the texts if it is among the most frequent; else 0."""
    frequent, counts = order.value
    if not len(frequent):
        return np.zeros(len(grams), np.int64)
    at = np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)
    return np.where(frequent[at] == grams, counts[at], 0)


def _rare_postings(texts: DataFrame, words: int, percent: int, order) -> DataFrame:
    """N-grams among the rarest of at least two different sets: ``gram``, ``node``, ``size``, ``at``."""
    rows = texts.select("text").mapInArrow(freed_after(_prefixes(words, percent, order)), "key bigint, settled_gram bigint, node bigint, size int, left int")
    same = Window.partitionBy("key")
    # Where a block of texts has a gram several times, one of its rows is enough to tell the others
    # and the rest lie under keys of their own, so no key has more rows than there are blocks.
    totals = {"low": F.min("node"), "high": F.max("node"), "n": F.count("*"), "settled": F.count("settled_gram"), "most": F.min("left"), "sizes": F.sum("size")}
    shared = rows.select("*", *(total.over(same).alias(name) for name, total in totals.items()))
    # Most n-grams that are shared at all stand in two sets, which are often too different in size or place.
    alone = (F.col("n") == 2) & (F.col("settled") == 0) & (100 * F.col("most") < percent * (F.col("sizes") - F.col("most")))
    shared = shared.where(F.col("settled_gram").isNotNull() | ((F.col("low") < F.col("high")) & ~alone))
    return stored(shared.select(F.coalesce("settled_gram", "key").alias("gram"), "node", "size", (F.col("size") - F.col("left")).alias("at")))


def _digests(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text", BLOCK_BYTES):
                sets = ngram_sets(block["text"], words)
                yield pa.RecordBatch.from_arrays(
                    [block["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([set_digest(s) for s in sets], pa.int64()),
                     pa.array([set_sketch(s) for s in sets], pa.binary())],
                    ["id", "n_shingles", "node", "sketch"])

    return run


def _frequent(words: int):
    def counts(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(held), return_counts=True)
        often = n > 2
        return pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(n[often].astype(np.int64))], ["gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, seen = [], 0, set()
        for batch in batches:
            for block in text_blocks(batch, "text", BLOCK_BYTES):
                for grams in ngram_sets(block["text"], words):
                    name = set_digest(grams)
                    if name not in seen:
                        seen.add(name)
                        held.append(grams)
                        total += len(grams)
                if total >= COUNTED_TOGETHER:
                    yield counts(held)
                    held, total, seen = [], 0, set()
        if held:
            yield counts(held)

    return run


def _prefixes(words: int, percent: int, order):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text", BLOCK_BYTES):
                grams, names, sizes, places, seen = [], [], [], [], set()
                for found in ngram_sets(block["text"], words):
                    name = set_digest(found)
                    if not len(found) or name in seen:
                        continue
                    seen.add(name)
                    found = found[np.argsort(_times(found, order), kind="stable")]
                    first = len(found) - least_overlap(len(found), percent) + 1
                    grams.append(found[:first])
                    names.append(name)
                    sizes.append(len(found))
                    places.append(first)
                if grams:
                    found, node = np.concatenate(grams), np.repeat(np.array(names, np.int64), places)
                    _, first, group, times = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
                    settled = times[group] > 1
                    spread = settled & (first[group] != np.arange(len(found)))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.where(spread, mix(found ^ node.view(np.uint64)), found).view(np.int64)),
                        pa.array(np.where(settled, found, 0).view(np.int64), mask=~settled),
                        pa.array(node),
                        pa.array(np.repeat(np.array(sizes, np.int32), places)),
                        pa.array(np.concatenate([np.arange(size, size - n, -1, dtype=np.int32) for size, n in zip(sizes, places)])),
                    ], ["key", "settled_gram", "node", "size", "left"])

    return run


def _fragments(words: int, order):
    """Sets cut into fragments of the global order; the most frequent n-grams make up the last one."""
    cuts = np.arange(1, FRAGMENTS - 1, dtype=np.uint64) * np.uint64(2**64 // (FRAGMENTS - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text", BLOCK_BYTES):
                names, parts, grams = [], [], []
                for found in ngram_sets(block["text"], words):
                    name, rare = set_digest(found), _times(found, order) == 0
                    for part, piece in enumerate([*np.split(found[rare], np.searchsorted(found[rare], cuts)), found[~rare]]):
                        if len(piece):
                            names.append(name)
                            parts.append(part)
                            grams.append(piece.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(parts, pa.int32()), pa.array(grams, pa.list_(pa.int64()))],
                    ["node", "part", "grams"])

    return run
