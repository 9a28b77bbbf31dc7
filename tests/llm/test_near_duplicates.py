"""Near-duplicate groups against a comparison of all pairs, on small made-up texts."""

import random

from quotelake.llm.components import connected_components
from quotelake.llm.near_duplicates import linked_nodes, near_duplicate_groups, tree_pairs


def groups(texts, size):
    sets = {}
    for doc_id, text in texts:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    name = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    name[a] = name[b] = min(name[a], name[b])
    return {d: (len(sets[d]), name[d], name[d] == d) for d in sets}


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    vocabulary = [f"w{k}" for k in range(300)]
    texts = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "one two"), (906, "x " * 5000)]
    for family in range(8):
        base = rng.choices(vocabulary, k=80)
        for copy in range(5):
            words = list(base)
            for _ in range(copy * 2):
                words[rng.randrange(80)] = rng.choice(vocabulary)
            texts.append((family * 10 + copy, " ".join(words)))
    rng.shuffle(texts)
    for size in (2, 5):
        found = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups(texts, size)


def test_copies_edited_separately_join_their_original(spark):
    # Each copy is similar to the original (0.82), but not to the other copies (0.68).
    rng = random.Random(3)
    original = [f"w{k}" for k in range(200)]
    texts = [(5000, " ".join(original))]
    for copy in range(1000):
        words = list(original)
        for place in rng.sample(range(200), 19):
            words[place] = f"edit{copy}x{place}"
        texts.append((copy, " ".join(words)))
    found = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), 1).collect()
    assert {r.component_id for r in found} == {0} and [r.doc_id for r in found if r.kept] == [0]


def test_a_node_meets_the_first_of_each_of_its_regions(spark):
    # Node 30 is unlike the first of region 7 and equal to the first of region 8, with six others between them.
    rows = [(1, [7, 101], [0, 0]), (2, [102, 8], [0, 0]), *((k, [200 + k, 8], [0, k]) for k in range(10, 16)), (30, [7, 8], [1, 99])]
    nodes = spark.createDataFrame([(n, 10, n, r, o) for n, r, o in rows],
                                  "node long, n_shingles long, label long, regions array<long>, orders array<long>")
    sets = spark.createDataFrame([(n, [100 * (2 if n == 30 else n) + k for k in range(10)]) for n, _, _ in rows], "node long, shingles array<long>")
    found = linked_nodes(nodes, tree_pairs(nodes, 0), sets).where("node in (2, 30)")
    assert {r.node: r.component for r in found.collect()} == {2: 2, 30: 2}


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).collect() == []
    twice = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in near_duplicate_groups(twice).collect()) == [(1, 1), (1, 1), (2, 1)]


def test_components_of_a_path(spark):
    ids = list(range(20))
    random.Random(2).shuffle(ids)
    found = connected_components(spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long"))
    assert {r.component for r in found.collect()} == {0} and found.count() == 20


def test_more_partitions_than_rows(spark):
    # Without adaptive execution every partition stays, most with one row or none.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "60"}
    before = {name: spark.conf.get(name) for name in settings}
    base = [f"w{k}" for k in range(100)]
    texts = [(k, " ".join([*base[:96], *(f"x{k}y{j}" for j in range(4))])) for k in range(4)]
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r.component_id for r in found} == {0} and len(found) == 4
