"""Near-duplicate groups of documents by an LSH forest over MinHash signatures.

Texts with equal shingle sets form one node. Each tree of the forest sorts the
nodes by another order of their signature. Nodes that agree in its first values
share a region; within it, a node's candidates are the neighbours in sorted
order, which are those with the longest common prefix: all others in a small
region, ever more similar ones in a crowded region. Candidates become links only
if their full sets are similar enough, and links form groups. Crowded regions
that still hold several groups are then compared in full, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.components import compose, connected_components, relabel
from quotelake.llm.tables import arrow_stage, distributed, key_filter, may_hold
from quotelake.llm.words import Words, mix, slices, spans_hash, split_words
from quotelake.session import cut_lineage, ship_package

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
TREES = 24
PREFIX = 5
NEIGHBOURS = 4
BLOCK_NODES = 256


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts and the offsets of each text's.

    A text with fewer than ``size`` words has its whole sequence as one shingle.
    """
    starts = words.grams(size)
    lengths = np.diff(words.first)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    text = np.concatenate([words.text[starts], short])
    values = np.concatenate([spans_hash(words.hash, starts, starts + size),
                             spans_hash(words.hash, words.first[short], words.first[short + 1])])
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[new], np.searchsorted(text[new], np.arange(len(lengths) + 1))


def set_ids(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One id for each set, equal for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)])
    return mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def forest_labels(values: np.ndarray, first: np.ndarray, trees: int, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """For each non-empty set and tree, the region (first ``prefix`` signature values) and the order within it."""
    n = trees * prefix
    seeds = np.random.default_rng(7).integers(0, 2**63, (2, n), dtype=np.uint64)
    signature = np.empty((n, len(first) - 1), np.uint64)
    for k in range(n):
        signature[k] = np.minimum.reduceat((values ^ seeds[0, k]) * (seeds[1, k] | np.uint64(1)), first[:-1])
    signature = mix(signature)
    region = np.zeros((trees, signature.shape[1]), np.uint64)
    order = np.zeros_like(region)
    for t in range(trees):
        for k in range(prefix):
            region[t] = mix(region[t] + signature[t * prefix + k])
        for k in range(4):
            order[t] = (order[t] << np.uint64(16)) | (signature[(t * prefix + prefix + k) % n] >> np.uint64(48))
    return region.T.view(np.int64), order.T.view(np.int64)


def tree_pairs(nodes: DataFrame, neighbours: int) -> DataFrame:
    """Pairs of nodes (``a``, ``b``) from all trees, with their groups (``p``, ``q``).

    With 0 ``neighbours``, each node is paired with the first of its region;
    ``fits`` tells whether their sizes allow the similarity. Otherwise it is
    paired with as many before it in sorted order, where sizes allow and both
    are not in one group (``label``) already.
    """
    names = ["tree", "region", "node", "n_shingles", "label"]
    rows = nodes.select("node", "n_shingles", "label", F.posexplode(F.arrays_zip("regions", "orders")).alias("tree", "at")).select(
        "tree", F.col("at.regions").alias("region"), F.col("at.orders").alias("order"), *names[2:])
    crowded = rows.groupBy("tree", "region").count().where(F.col("count") > NEIGHBOURS + 1).select("tree", "region", F.lit(True).alias("crowded"))
    rows = rows.join(crowded, ["tree", "region"], "left")
    keys = ["tree", "region", "order", "node"]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, hub = np.zeros((5, 0), np.int64), np.full((5, 1), -1)
        for batch in batches:
            new = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in names])
            if not new.shape[1]:
                continue
            if neighbours:
                rows = np.concatenate([before, new], axis=1)
                first = before.shape[1]
                found = [(rows[:, max(first, k) - k:rows.shape[1] - k], rows[:, max(first, k):]) for k in range(1, min(neighbours, rows.shape[1] - 1) + 1)]
                before = rows[:, -neighbours:]
            else:
                starts = (new[:2] != np.concatenate([hub, new[:, :-1]], axis=1)[:2]).any(axis=0)
                at = np.maximum.accumulate(np.where(starts, np.arange(len(starts)) + 1, 0))
                found = [(np.concatenate([hub, new], axis=1)[:, at], new)]
                hub = found[0][0][:, -1:]
            for left, right in found:
                sizes = np.sort([left[3], right[3]], axis=0)
                fits = 100 * sizes[0] >= SIMILARITY_PERCENT * sizes[1]
                wanted = (left[:2] == right[:2]).all(axis=0) & (left[2] != right[2]) & (left[4] != right[4])
                wanted &= fits | (neighbours == 0)
                a, b = left[:, wanted], right[:, wanted]
                yield pa.record_batch({"a": a[2], "b": b[2], "p": a[4], "q": b[4], "fits": fits[wanted]})

    # Only crowded regions, whose groups meet again later, may be cut where one task's rows end.
    dealt = rows.repartitionByRange("tree", "region", *(F.when(F.col("crowded"), F.col(c)) for c in keys[2:]))
    return arrow_stage(dealt.sortWithinPartitions(*keys), pair, "a long, b long, p long, q long, fits boolean").distinct()


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets reach the similarity."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * common >= SIMILARITY_PERCENT * (F.size("set_a") + F.size("set_b") - common)).drop("set_a", "set_b")


def block_links(rows: pa.Table) -> pa.Table:
    """Similar pairs that join the groups (``label``) of two blocks, one for each two groups that meet.

    Rows of block ``low`` are compared with all rows until one group is left.
    """
    label, block, low = (rows[c].to_numpy() for c in ("label", "block", "low"))
    sets = rows["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    first = np.cumsum(sizes) - sizes
    shingles = np.unique(sets.flatten().to_numpy(), return_inverse=True)[1]
    held = np.zeros(len(shingles), np.int64)
    group, links = label.copy(), []
    for row in np.flatnonzero(block == low):
        if (group == group[0]).all():
            break
        own = shingles[first[row]:first[row] + sizes[row]]
        held[own] = 1
        common = np.add.reduceat(held[shingles], first)
        held[own] = 0
        near = 100 * common >= SIMILARITY_PERCENT * (sizes[row] + sizes - common)
        met = np.unique(group[near & (group != group[row])])
        links += [(group[row], other) for other in met]
        group[np.isin(group, met)] = group[row]
    return pa.table(dict(zip("ab", np.array(links, np.int64).reshape(-1, 2).T)))


def crowded_links(nodes: DataFrame, sets: DataFrame, most: int, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Links (``a``, ``b``) between groups (``label``) that share a region of more than ``most`` nodes.

    Every two nodes of such a region that are in different groups are compared.
    A region is dealt out as a grid of blocks. Its largest group comes last and
    its blocks meet only those of the others.
    """
    ship_package(nodes.sparkSession)
    keys = ["tree", "region"]
    rows = nodes.select("node", "label", F.posexplode("regions").alias(*keys))
    several = (rows.groupBy(*keys).agg(F.count("*").alias("n"), F.min("label").alias("least"), F.max("label").alias("last"))
               .where((F.col("n") > most) & (F.col("least") < F.col("last"))).select(*keys))
    rows = cut_lineage(rows.join(several, keys), "crowded-regions")
    sizes = (rows.groupBy(*keys, "label").count().groupBy(*keys)
             .agg(F.sum("count").alias("n"), F.max(F.struct("count", "label")).alias("main"))
             .select(*keys, F.col("main.label").alias("main"), F.ceil((F.col("n") - F.col("main.count")) / block_nodes).alias("others"),
                     F.ceil(F.col("main.count") / block_nodes).alias("mains")))
    place, is_main = F.xxhash64("node"), F.col("label") == F.col("main")
    dealt = rows.join(sizes, keys).select(
        *keys, "node", "label",
        F.when(is_main, F.col("others") + F.pmod(place, "mains")).otherwise(F.pmod(place, "others")).alias("block"),
        F.when(is_main, F.col("others")).otherwise(F.col("others") + F.col("mains")).alias("meets"))
    blocks = dealt.join(sets, "node").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("meets") - 1))).select(
        *keys, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "label", "shingles")
    return blocks.groupBy(*keys, "low", "high").applyInArrow(block_links, "a long, b long")


def linked_nodes(nodes: DataFrame, hubs: DataFrame, sets: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Groups (``node``, ``component``) of nodes joined by similar candidate pairs.

    All pairs that share a region are candidates. A pair is compared unless its
    nodes are connected already. To spare large groups most comparisons, first
    each node meets one hub of its regions; then its neighbours in other groups
    count, each two groups first through one pair; then all that is left of
    regions too crowded for neighbours to cover.
    """

    def grouped() -> DataFrame:
        return nodes.drop("label").join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")

    def merged() -> DataFrame:
        fresh = joined.join(labels.select("node"), "node", "left_anti")
        return cut_lineage(compose([labels, joined]).union(fresh.select("node", "component")), "groups")

    first = hubs.where("fits").groupBy("b").agg(F.min("a").alias("a"))
    labels = joined = connected_components(similar(first, sets))
    left = cut_lineage(tree_pairs(grouped(), neighbours).select(
        F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b"), F.struct("a", "b").alias("pair")), "open-pairs")
    for one_each in (True, False):
        chosen = left.groupBy("a", "b").agg(F.min("pair").alias("pair")) if one_each else cut_lineage(
            relabel(left, joined).where("a <> b"), "open-pairs")
        ends = chosen.select(F.col("a").alias("p"), F.col("b").alias("q"), "pair.*")
        joined = connected_components(similar(ends, sets).select(F.col("p").alias("a"), F.col("q").alias("b")))
        labels = merged()
    joined = connected_components(crowded_links(grouped(), sets, neighbours + 1))
    return merged()


def near_duplicate_groups(df: DataFrame, shingle_words: int = SHINGLE_WORDS, trees: int = TREES, prefix: int = PREFIX) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Words are compared with A-Z in lower case. Documents are linked if their
    sets of ``shingle_words``-word shingles have a Jaccard similarity of 80 % or
    more; a group is named by its smallest ``doc_id``, whose document is kept.
    Null and blank texts have no shingles, are linked with nothing and kept.
    Rows that share an id are judged by their own texts. Rows without an id
    take part and are kept only where no row of their group has one.
    """
    texts = df.select(F.col("doc_id").cast("long"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, first = shingle_sets(split_words(batch.column("text"), lower=True), shingle_words)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            node = pa.array(set_ids(values, first), mask=sizes == 0)
            if len(full):
                region, order = forest_labels(values, np.append(first[full], len(values)), trees, prefix)
            else:
                region = order = np.zeros((0, trees), np.int64)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes > 0)]) * trees, pa.int32())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": sizes.astype(np.int64), "node": node,
                                   "regions": pa.ListArray.from_arrays(offsets, region.ravel()),
                                   "orders": pa.ListArray.from_arrays(offsets, order.ravel())})

    signed = cut_lineage(arrow_stage(texts, sign, "doc_id long, n_shingles long, node long, regions array<long>, orders array<long>"),
                         "signatures")
    classes = signed.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("doc_id").alias("smallest"), F.max("n_shingles").alias("n_shingles"), F.max("regions").alias("regions"),
        F.max("orders").alias("orders"))
    classes = cut_lineage(classes, "nodes")
    hubs = cut_lineage(tree_pairs(classes.withColumn("label", F.col("node")), 0), "hub-pairs")
    wanted = distributed(df, key_filter(hubs.select(F.explode(F.array("a", "b")).alias("node")), "node"))

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values, first = shingle_sets(split_words(batch.column("text"), lower=True), shingle_words)
            node, rows = np.unique(set_ids(values, first), return_index=True)
            rows = np.sort(rows[may_hold(wanted.value, node) & (np.diff(first)[rows] > 0)])
            lists = pa.LargeListArray.from_arrays(pa.array(first), pa.array(values.view(np.int64)))
            yield pa.record_batch({"node": set_ids(values, first)[rows],
                                   "shingles": lists.take(pa.array(rows)).cast(pa.list_(pa.int64()))})

    sets = cut_lineage(arrow_stage(texts, collect_sets, "node long, shingles array<long>").dropDuplicates(["node"]), "sets")
    groups = classes.select("node", "smallest").join(linked_nodes(classes, hubs, sets), "node", "left").select(
        "node", "smallest", F.coalesce("component", "node").alias("component"))
    names = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
    groups = cut_lineage(groups.join(names, "component").select("node", "component_id"), "groups")
    return signed.select("doc_id", "n_shingles", "node").join(groups, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), kept().alias("kept"))


def kept() -> Column:
    return F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id"))
