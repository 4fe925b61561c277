"""Documents whose sets of word shingles are similar: a Jaccard join by equal parts of sets.

First, candidates are grouped without looking at pairs. Hash ranges split each set into
more parts than two similar sets have differences, so some parts of both are equal
(the pigeonhole principle). A part has several shingles. Phrases that many texts
share fill whole parts only where most of a text is shared, so they don't chain unrelated documents, however many there are.
The parts that most sets have can go, as similar sets have more equal parts than that. A part that few documents have links only
those pairs of them that share enough parts in all. Documents connected by such parts make a group.

Then the groups' texts meet in tasks. There, a pair must share one of the first shingles under
each of several orders that all documents share (the prefix filter), and only pairs that pass all filters are verified, unless
they are connected already. Large groups are split into blocks, so a task's memory is bounded. A few documents of
the group, its pilots, go to every block and connect near copies across blocks. What is not
connected to most of the group by then is compared with all other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import written
from .grouped import map_groups
from .marks import with_mark
from .shingles import mix, shingles

#: What a block of a group holds at most, on average: documents and shingles.
BLOCK_DOCUMENTS = 1500
BLOCK_SHINGLES = 1_500_000
#: Parts that at most so many different texts have are rare: they link only pairs that share enough of them. Others link all their texts.
PAIRED = 16
#: Documents of a large group that go to each of its blocks.
PILOTS = 8
#: Orders under which a pair must share a prefix token: shingles by hash after scrambling with each of these.
ORDERS = (0, 0x5851F42D4C957F2D, 0x14057B7EF767814F)


def _misses(size, percent: int):
    """Shingles of a set of ``size`` that a similar one may lack: size - ceil(size * percent / 100)."""
    return size - -(-size * percent // 100)


def _differences(largest: int, percent: int) -> int:
    """How many shingles at most only one of two similar sets has, neither being larger than ``largest``."""
    return (100 - percent) * 2 * largest // (100 + percent)


@cache
def _classes(size: int, percent: int) -> list[int]:
    """The largest sizes of those size classes where a set of ``size`` meets similar ones: its own class, and larger ones within reach.

    Similar sets meet in the class of the larger one. Classes whose similar sets are equal are left out, as equal sets are compared once.
    """
    found, first, last = [], 1, 1
    while first * percent <= 100 * size:
        if last >= size and _differences(last, percent):
            found.append(last)
        first, last = last + 1, max(last + 1, last * 4 // 3)
    return found


@cache
def _ranges(largest: int, percent: int) -> tuple[int, np.ndarray, np.ndarray]:
    """For a size class: how many parts can go, where each part's hashes begin, and a number that names the part.

    Two similar sets have more equal parts than can go.
    """
    differences = _differences(largest, percent)
    spare = 1 + differences // 8
    places = np.arange(differences + spare + 1, dtype=np.uint64)
    return spare, places * np.uint64(2**64 // len(places)), mix(places + np.uint64(largest << 32))


def _parts(hashes: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Hashes of the parts of a set of ascending ``hashes``, for each of its size classes, and how many parts can go."""
    classes = [_ranges(largest, percent) for largest in _classes(len(hashes), percent)]
    if not classes:
        return np.array([], np.uint64), 0
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=sums[1:])
    # What a part holds is the sum up to the next part's beginning, less that up to its own.
    contents = [np.diff(sums[np.searchsorted(hashes, begins)], append=sums[-1:]) + names for _, begins, names in classes]
    return mix(np.concatenate(contents)), min(spare for spare, _, _ in classes)


def _sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, row, n_shingles, set_id (equal for equal sets; null without shingles), its parts and how many of them can go."""
    names = ["doc_id", "row", "n_shingles", "set_id", "spare", "parts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                sets = [shingles(t.as_py(), width) for t in batch.column("text")]
                ids = [int((mix(s) * np.arange(1, 2 * len(s), 2, dtype=np.uint64)).sum(dtype=np.uint64).view(np.int64))
                       if len(s) else None for s in sets]
                parts, spare = zip(*[_parts(s, percent) for s in sets])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("row"), pa.array([len(s) for s in sets], pa.int64()), pa.array(ids, pa.int64()),
                    pa.array(spare, pa.int32()), pa.array([p.view(np.int64) for p in parts], pa.list_(pa.int64()))], names)

    return docs.select("doc_id", "row", "text").mapInArrow(
        run, "doc_id long, row long, n_shingles long, set_id long, spare int, parts array<long>")


def _pairs(links: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that share as many of the rare parts in ``links`` (a, need, part) as either needs."""
    # Near copies share many parts, so equal lists of sets are counted before pairs are made of them.
    lists = links.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("a", "need"))).alias("sets")).where(
        F.size("sets") > 1).groupBy("sets").agg(F.count(F.lit(1)).alias("shared"))
    pairs = F.flatten(F.transform("sets", lambda x, i: F.transform(F.slice("sets", i + 2, F.size("sets")), lambda y: F.struct(
        x["a"].alias("a"), y["a"].alias("b"), F.greatest(x["need"], y["need"]).alias("need")))))
    return lists.select("shared", F.inline(pairs)).groupBy("a", "b", "need").agg(F.sum("shared").alias("shared")).where(
        "shared >= need").select("a", "b")


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """set_id and candidates, a number that all sets share that might be similar; sets without any are left out."""
    # Parts are dealt out once, for counting and for joining the counts; a very common part's rows only stream by.
    parts = sketches.select("set_id", "spare", F.explode("parts").alias("part")).repartition("part")
    # The count names all columns: were some pruned here, Spark would make the sets and deal out the parts a second time.
    rows = F.call_function("count", F.col("set_id"), F.col("spare"))
    common = parts.groupBy("part").agg(rows.cast("int").alias("n")).where("n > 1")
    shared = parts.join(common.hint("merge"), "part")
    # Parts that no other set has are the rarest; they need no row, only their number.
    chosen = shared.groupBy("set_id").agg(
        F.first("spare").alias("spare"), F.sort_array(F.collect_list(F.struct("n", "part"))).alias("by_rarity"))
    left = F.size("by_rarity") - F.col("spare")
    frequent = F.size(F.filter("by_rarity", lambda p: p["n"] > PAIRED))
    # Similar sets share more parts than can go. What the frequent ones can't make up for must be rare ones.
    picked = chosen.where(left > 0).select(
        "set_id", F.greatest(F.col("spare") + 1 - frequent, F.lit(1)).alias("need"),
        F.explode(F.slice("by_rarity", 1, F.greatest(left, F.size("by_rarity") - frequent))).alias("p"))
    links = written(picked.select(F.col("set_id").alias("a"), "need", "p.part", "p.n"), "candidates")
    frequent_ones = links.where(F.col("n") > PAIRED)
    first = written(frequent_ones.groupBy("part").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("sets")).where("sets > 1"), "candidates")
    found = connected_components(frequent_ones.join(first, "part").select("a", "b").unionByName(_pairs(links.where(F.col("n") <= PAIRED))))
    roots = found.select(F.col("component").alias("set_id"), F.col("component").alias("candidates")).distinct()
    return found.select(F.col("node").alias("set_id"), F.col("component").alias("candidates")).unionByName(roots)


class _Sets:
    """Sets of tokens in one array, to count how many tokens of each are marked."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.r_[0, np.cumsum(self.sizes)]
        self.tokens = np.concatenate(sets)
        self._marks = np.zeros(int(self.tokens.max()) + 1, np.int32)

    def shared(self, i: int, others: np.ndarray) -> np.ndarray:
        """How many tokens set ``i`` has in common with each of ``others``."""
        own = self.tokens[self.starts[i]:self.starts[i + 1]]
        self._marks[own] = 1
        sizes = self.sizes[others]
        begins = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[others] - begins, sizes)
        found = np.add.reduceat(self._marks[self.tokens[at]], begins)
        self._marks[own] = 0
        return found


def _similar(group: pa.Table, width: int, percent: int) -> pa.RecordBatch:
    """Links (a, b) that connect the similar documents of a block or of two blocks."""
    ids, block = group.column("row").to_numpy(), group.column("block").to_numpy()
    one_block = group.column("low")[0] == group.column("high")[0]
    hashed = [shingles(t.as_py(), width) for t in group.column("text")]
    sizes = np.array([len(s) for s in hashed])
    flat = np.unique(np.concatenate(hashed), return_inverse=True)[1]
    parts = np.split(flat, np.cumsum(sizes)[:-1])
    full = _Sets(parts)
    prefixes = [_Sets([p[np.argsort(mix(s ^ np.uint64(order)))[:_misses(len(s), percent) + 1]]
                       for s, p in zip(hashed, parts)]) for order in ORDERS]
    root, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        others = np.arange(i + 1, len(ids))
        small, large = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
        others = others[(100 * small >= percent * large) & (root[others] != root[i]) & (one_block | (block[others] != block[i]))]
        for prefix in prefixes:
            if len(others):
                others = others[prefix.shared(i, others) > 0]
        if not len(others):
            continue
        common = full.shared(i, others)
        for j in others[100 * common >= percent * (sizes[i] + sizes[others] - common)]:
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
                links.append((ids[i], ids[j]))
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _blocks() -> Column:
    """Into how many blocks the documents of a group are split."""
    return F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("row"), blocks).cast("int")


def _texts(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """``placed`` with the texts of its rows, one for each."""
    return with_mark(docs.select("row", "text"), placed).where("marked").drop("marked").join(placed, "row").dropDuplicates(["row"])


def _compared(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links within each combination of candidates, low and high; where low and high differ, only between blocks."""
    return map_groups(texts.select("candidates", "low", "high", "block", "row", "text"), ["candidates", "low", "high"],
                      lambda g: _similar(g, width, percent), "a long, b long")


def _with_links_between_blocks(docs: DataFrame, placed: DataFrame, links: DataFrame, width: int, percent: int) -> DataFrame:
    """The components of ``links`` as links, and those between the documents outside a group's largest component and all others of the group.

    Within the largest component nothing is left to connect. So near copies, however many, aren't sent to each other's blocks.
    """
    connected = connected_components(links)
    components = connected.withColumnRenamed("node", "row")
    labelled = written(placed.join(components, "row", "left").withColumn("component", F.coalesce("component", "row")), "labelled")
    largest = labelled.groupBy("candidates", "component").count().groupBy("candidates").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"))
    outside = written(labelled.join(largest, "candidates").where("component != largest"), "outside")
    parts = written(outside.groupBy("candidates").agg(_blocks().alias("parts")), "blocks")
    texts = _texts(docs, placed.join(parts, "candidates")).join(outside.select("row", F.lit(True).alias("outside")), "row", "left")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    # A part of those outside meets a block of all; block now tells the two sides apart, and high is never equal to low.
    sides = F.array(F.struct(F.lit(1).alias("side"), every("parts").alias("lows"), F.array("block").alias("others")), F.struct(
        F.lit(0).alias("side"), F.array(_block("parts")).alias("lows"), F.when(F.col("outside"), every("blocks")).alias("others")))
    met = texts.select("candidates", "row", "text", F.inline(sides)).where("others IS NOT NULL").select(
        "candidates", "row", "text", F.col("side").alias("block"), F.explode("lows").alias("low"), "others")
    between = _compared(met.withColumn("other", F.explode("others")).withColumn("high", -1 - F.col("other")), width, percent)
    return connected.toDF("a", "b").unionByName(between)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``docs`` (doc_id, text).

    Documents are linked if the Jaccard similarity of their sets of distinct shingles of ``width``
    words is at least ``percent`` / 100. component_id is the smallest doc_id reachable over links. A
    text with fewer words has one shingle; a null text or one without words has none
    and is linked with nothing. Equal sets are compared once. Rows count by themselves: a doc_id may be null or repeated.
    component_id is null only where no reachable row has an id.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))  # names a row without storing the texts again
    # Parts are most of the data, so they aren't stored: reading the texts twice costs less than a table of hashes.
    full = _sketches(docs, width, percent)
    sketches = written(full.drop("parts"), "shingles")
    # Copies collapse before the shuffle, in each task.
    distinct = full.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("spare").alias("spare"), F.first("parts").alias("parts"))
    equal = written(sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles")), "distinct-sets")
    groups = written(equal.join(_candidate_groups(distinct), "set_id").select("row", "n_shingles", "candidates"), "groups")

    blocks = written(groups.groupBy("candidates").agg(_blocks().alias("blocks")), "blocks")
    by_row = Window.partitionBy("candidates").orderBy("row")
    pilots = groups.join(blocks.where("blocks > 1"), "candidates", "left_semi").withColumn("place", F.row_number().over(by_row)).where(
        F.col("place") <= PILOTS).select("row", F.lit(True).alias("pilot"))
    placed = written(groups.join(blocks, "candidates").join(pilots, "row", "left").withColumn("block", _block("blocks")), "placed")
    own = F.when(F.col("pilot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    inside = _texts(docs, placed).withColumn("low", F.explode(own)).withColumn("high", F.col("low"))
    links = written(_compared(inside, width, percent), "document-links")
    if blocks.where("blocks > 1").take(1):
        links = _with_links_between_blocks(docs, placed.where("blocks > 1"), links, width, percent)

    components = connected_components(links).withColumnRenamed("node", "row")
    rooted = written(equal.join(components, "row", "left").select(
        "set_id", "doc_id", F.coalesce("component", "row").alias("component")), "rooted-sets")
    names = rooted.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = written(rooted.join(names, "component").select("set_id", "component_id"), "components")
    return sketches.join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
