"""Groups of texts that share at least nine tenths of their word shingles.

Equal shingle sets are one class from the start. The others meet in prefix trees: sets are
ordered by how often their shingles occur, so that near copies share most of their way from
the root. A set walks a tree once, adding up the overlap that the sets below a branch have in
common, and leaves a branch when what remains below it can't reach the required overlap.

Three steps keep that work small without losing a link:

1. Linked sets must share about half of their fifth with the smallest hashes. Sets that share
   fewer of these with any others are alone.
2. Among the rest, linked sets share one of their rarest shingles. This deals them into groups.
3. Each group's most ordinary set is compared with all others. Those linked to it need no
   comparison with each other, so only the others walk the trees, which hold a bounded part
   of a group each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from kiln.llm.components import connected_components
from kiln.llm.storage import stored

# Two sets are linked if 19 * overlap >= 9 * (sum of their sizes): a Jaccard similarity of 0.9.
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                     0x85EBCA77C2B2AE63], np.uint64)

Entry = tuple[tuple[int, ...], int, int, int]  # shingles, size of the whole set, node, label


def shingle_set(text: str | None, shingle: int = 3) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles of up to five words.

    Words are runs of non-white-space with A-Z lower-cased. A text of fewer words than a
    shingle is one shingle; one without words, or null, has none.
    """
    own = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not own:
        return np.zeros(0, np.int64)
    words = np.fromiter(map(xxh64_intdigest, own), np.uint64, len(own))
    size = min(shingle, len(own))
    grams = np.zeros(len(own) - size + 1, np.uint64)
    for i in range(size):
        grams += words[i:i + len(grams)] * _FACTORS[i]
    return np.unique((grams ^ (grams >> np.uint64(29))).view(np.int64))


def _sketch(text: Column, shingle: int) -> Column:
    """Size and identity of the text's set, and its least fifth, which decides whether it can have partners."""
    kind = pa.struct([("n", pa.int64()), ("set", pa.binary()), ("least", pa.list_(pa.int64()))])

    @F.arrow_udf("n long, set binary, least array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for text in texts:
                own = shingle_set(text.as_py(), shingle)
                out.append({"n": len(own), "set": xxh3_128_digest(own.tobytes()) if len(own) else None,
                            "least": own[:2 * (len(own) // 10) + 1]})
            yield pa.array(out, kind)
    return sketch(text)


def _whole_sets(texts: DataFrame, shingle: int) -> DataFrame:
    """The shingles of each node's text; ``wanted`` tells it from others of the same row hash."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), shingle) for text in batch["text"]]
            right = [xxh3_128_digest(s.tobytes()) == w.as_py() for s, w in zip(sets, batch["wanted"])]
            found = pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])
            yield found.filter(pa.array(right, pa.bool_()))
    return texts.select("node", "wanted", "text").mapInArrow(read, "node long, shingles array<long>")


class _Branch:
    """The sets that start with the same shingles, as a node of the prefix tree."""

    __slots__ = ("shared", "depth", "reach", "least", "label", "entries", "below")

    def __init__(self, entries: list[Entry], start: int):
        first, last = entries[0][0], entries[-1][0]
        depth, end = start, min(len(first), len(last))
        while depth < end and first[depth] == last[depth]:
            depth += 1
        self.shared, self.depth = frozenset(first[start:depth]), depth
        self.reach = max(19 * len(e[0]) - 9 * e[1] for e in entries)
        self.least = min(e[1] for e in entries)
        self.label = entries[0][3] if len({e[3] for e in entries}) == 1 else None
        self.entries: list[Entry] = []
        self.below: list[_Branch] = []


def prefix_tree(entries: list[Entry]) -> _Branch:
    """A tree over the entries' shingles, which must be in one order common to all sets."""
    entries = sorted(entries)
    root = _Branch(entries, 0)
    work = [(root, entries)]
    while work:
        branch, held = work.pop()
        i = 0
        while i < len(held) and len(held[i][0]) == branch.depth:
            i += 1
        branch.entries = held[:i]
        while i < len(held):
            start, token = i, held[i][0][branch.depth]
            while i < len(held) and held[i][0][branch.depth] == token:
                i += 1
            branch.below.append(_Branch(held[start:i], branch.depth))
            work.append((branch.below[-1], held[start:i]))
    return root


def tree_links(tree: _Branch, asking: list[Entry]) -> list[tuple[int, int]]:
    """Links (node, node) that connect all asking sets with the linked sets of the tree.

    Sets of one label count as connected. Links between sets that earlier ones connect are left out.
    """
    leader: dict[int, int] = {}

    def root(label: int) -> int:
        while label in leader:
            label = leader[label]
        return label

    links = []
    for shingles, size, node, label in asking:
        own, me = frozenset(shingles), root(label)
        work = [(tree, 0)]
        while work:
            branch, overlap = work.pop()
            if 19 * len(own) < 9 * (size + branch.least) or (branch.label is not None and root(branch.label) == me):
                continue
            overlap += len(own & branch.shared)
            if 19 * (overlap - branch.depth) + branch.reach < 9 * size:
                continue
            for _, other_size, other, other_label in branch.entries:
                if 19 * overlap >= 9 * (size + other_size) and (found := root(other_label)) != me:
                    leader[found] = me
                    links.append((node, other))
            work.extend((b, overlap) for b in branch.below)
    return links


def _join_block(rows: pd.DataFrame) -> pd.DataFrame:
    entries = list(zip((tuple(s.tolist()) for s in rows["shingles"]), rows["n"].tolist(), rows["node"].tolist(),
                       rows["label"].tolist()))
    asking = rows["asks"].to_numpy()
    held = [e for e, a in zip(entries, asking) if not a]
    links = tree_links(prefix_tree(held), [e for e, a in zip(entries, asking) if a]) if held else []
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _with_partners(classes: DataFrame) -> DataFrame:
    """Classes whose least shingles occur in others often enough for a link."""
    posts = classes.select("node", F.explode("least").alias("shingle"))
    often = posts.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    met = posts.join(often, "shingle").groupBy("node").agg(F.count("*").alias("met"))
    # A partner has at least ceil(0.9 n) shingles, and shares a tenth of these and one more.
    return classes.join(met, "node").where("met >= floor((n - floor(n / 10)) / 10) + 1").drop("least", "met")


def _members(sets: DataFrame) -> DataFrame:
    """Sets that may have partners, without the shingles that no other set has, the most frequent first."""
    posts = sets.select("node", F.explode("shingles").alias("shingle"))
    often = posts.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    order = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "shingle")))
    shared = posts.join(often, "shingle").groupBy("node").agg(order["shingle"].alias("shingles"))
    return sets.select("node", F.size("shingles").cast("long").alias("n")).join(shared, "node").where(
        10 * F.size("shingles") >= 9 * F.col("n"))


def _grouped(members: DataFrame) -> DataFrame:
    """Members with their group: those that share one of their rarest shingles, directly or through others."""
    rare = (F.floor(F.col("n") / 10) + 1 - F.col("n") + F.size("shingles")).cast("int")
    posts = members.select("node", F.explode(F.slice("shingles", F.size("shingles") - rare + 1, rare)).alias("shingle"))
    first = posts.groupBy("shingle").agg(F.min("node").alias("a"))
    groups = connected_components(posts.join(first, "shingle").select("a", F.col("node").alias("b")))
    return members.join(groups, "node").withColumnRenamed("component", "group")


def _links(members: DataFrame, block: int) -> DataFrame:
    """Links (a, b) that connect all linked members of each group. A tree holds about ``block`` shingles."""
    usual = members.groupBy("group").agg(F.min(F.struct(F.col("n") - F.size("shingles"), "node"))["node"].alias("node"))
    # What the members are joined with is stored first, so that the joins are free to split a large group.
    usual = stored(members.join(usual.select("node"), "node").select(
        "group", F.col("node").alias("usual"), F.col("n").alias("usual_n"), F.col("shingles").alias("usual_shingles")), "usual")
    overlap = F.size(F.array_intersect("shingles", "usual_shingles"))
    near = 19 * overlap >= 9 * (F.col("n") + F.col("usual_n"))
    # Sets of nearly equal size share trees, so that most trees are ruled out by size.
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(1.02)))
    rows = stored(members.join(usual, "group").select("group", "node", "n", "shingles", "usual", near.alias("near"),
                                                      band.alias("band")), "members")
    size = F.sum(F.size("shingles"))
    parts = F.ceil(size / block).cast("int")
    others = rows.where("not near")
    asked = others.groupBy("group").agg(parts.alias("calls"))
    trees = stored(rows.groupBy("group", "band").agg(
        parts.alias("trees"), F.min("n").alias("low"), F.max("n").alias("high")).join(asked, "group"), "trees")
    held = (rows.join(trees, ["group", "band"])
            .withColumn("tree", F.pmod(F.xxhash64("node"), F.col("trees")).cast("int"))
            .withColumn("call", F.explode(F.sequence(F.lit(0), F.col("calls") - 1))))
    reached = ((19 * F.size("shingles") >= 9 * (F.col("n") + F.col("low"))) & (10 * F.col("high") >= 9 * F.col("n"))
               & (9 * F.col("low") <= 10 * F.col("n")))
    asking = (others.drop("band").join(trees, "group").where(reached)
              .withColumn("call", F.pmod(F.xxhash64("node"), F.col("calls")).cast("int"))
              .withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1))))
    label = F.when(F.col("near"), F.col("usual")).otherwise(F.col("node")).alias("label")
    columns = ["group", "band", "tree", "call", "node", "n", "shingles", label]
    both = held.select(*columns, F.lit(False).alias("asks")).unionByName(asking.select(*columns, F.lit(True).alias("asks")))
    found = both.groupBy("group", "band", "tree", "call").applyInPandas(_join_block, "a long, b long")
    return rows.where("near and node <> usual").select(F.col("usual").alias("a"), F.col("node").alias("b")).unionByName(found)


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                  block: int = 200_000) -> DataFrame:
    """Group the texts of ``docs`` whose shingle sets have a Jaccard similarity of at least 0.9.

    Returns key, ``n_shingles`` (distinct shingles) and ``component_id``, the smallest key that
    can be reached through links. Null, empty and blank texts have no shingles and are linked
    with nothing. Repeated rows are each returned; an empty table gives no rows; further columns
    are left out. ``block`` is the number of shingles that a task compares at once.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).withColumn(
        "row", F.xxhash64("key", "text"))
    sketches = stored(rows.select("key", "row", _sketch(F.col("text"), shingle).alias("s")).select("key", "row", "s.*"), "sketches")
    classes = stored(sketches.where("n > 0").groupBy("set").agg(
        F.min("key").alias("key"), F.min("row").alias("row"), F.first("n").alias("n"), F.first("least").alias("least"))
        .withColumn("node", F.monotonically_increasing_id()), "classes")
    wanted = stored(_with_partners(classes).select("node", "row", "set"), "wanted")
    texts = rows.join(wanted.withColumnRenamed("set", "wanted"), "row")
    sets = stored(_whole_sets(texts, shingle).dropDuplicates(["node"]), "sets")
    members = stored(_grouped(stored(_members(sets), "ordered")), "grouped")
    groups = connected_components(_links(members, block))
    named = classes.select("set", "node", "key").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("key").alias("component_id"))
    labels = named.join(least, "component").select("set", "component_id")
    return sketches.join(labels, "set", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))
