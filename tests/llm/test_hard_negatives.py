"""The split tree and hard negatives against plain comparisons."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from tuneframe.llm.hard_negatives import Mining, hard_negatives
from tuneframe.llm.split_tree import SplitTree, distances

VECTORS = "vec_id long, embedding array<float>, label int"


def clusters(count, seed, size=8, groups=20):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(groups, size))
    rows = centres[random.integers(groups, size=count)] + random.normal(scale=0.05, size=(count, size))
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def test_a_tree_never_leaves_out_a_row_and_leaves_out_most_leaves():
    rows, queries = clusters(5000, 1), clusters(60, 1)
    tree = SplitTree(rows[:1000], width=6, least=60)
    leaves = tree.assign(rows)
    tree.learn({int(leaf): tree.reach(leaf, rows[leaves == leaf]) for leaf in np.unique(leaves)})
    gaps = distances(queries, rows)
    inner = np.sort(gaps, axis=1)[:, 5]
    outer = inner + 0.1
    reached = tree.reachable(queries, inner - 1e-6, outer + 1e-6)
    wanted = (gaps >= inner[:, None]) & (gaps <= outer[:, None])
    assert wanted.any() and all(reached[q, leaves[row]] for q, row in zip(*np.nonzero(wanted)))
    assert tree.leaves > 10 and reached.mean() < 0.5


def test_equal_rows_make_one_leaf():
    tree = SplitTree(np.ones((900, 3)))
    assert tree.leaves == 1 and tree.assign(np.zeros((2, 3))).tolist() == [0, 0]


@pytest.fixture
def rows():
    """Made-up vectors: clusters with mixed labels, copies, other dimensions and null ids."""
    vectors = clusters(900, 4).tolist()
    found = [(i, vector, i * 7 % 3) for i, vector in enumerate(vectors)]
    found += [(1000 + i, vectors[0], i % 2) for i in range(30)]  # one vector many times
    found += [(50, vectors[50], 2), (50, vectors[3], 2), (None, vectors[0], 1), (None, vectors[7], 0)]
    return found + [(2000 + i, [0.5, 0.25 * (i % 3)], i % 2) for i in range(12)] + [(3000, [-1.0, 0.0], 0), (3001, [0.0] * 8, 1)]


def test_negatives_equal_those_of_all_comparisons(spark, rows, monkeypatch):
    monkeypatch.setattr("tuneframe.llm.hard_negatives.BLOCK_BYTES", 8 * 8 * 16)  # blocks of 16 rows
    odd = [(10, None, 1), (20, [1.0, None], 1), (30, [float("nan")] * 8, 1), (40, [float("inf")] * 8, 1), (60, [0.1] * 8, None), (70, [], 1)]
    # A further column, with a name that the job also uses.
    table = spark.createDataFrame(rows + odd, VECTORS).withColumn("row", F.lit("x"))
    got = hard_negatives(table, F.col("vec_id") % 10 == 0, Mining(sample=400)).collect()
    want = brute.hard_negatives(rows, lambda vec_id: vec_id is not None and vec_id % 10 == 0)
    assert len(want) > 300 and Counter(map(tuple, got)) == Counter(want)


def test_long_components_stay_exact(spark):
    rows = [(i, [float(2 ** 20 + i), float(i)], i % 2) for i in range(20)]
    got = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") < 3, Mining(scale=512, positives=2, negatives=3)).collect()
    assert Counter(map(tuple, got)) == Counter(brute.hard_negatives(rows, lambda i: i < 3, 2, 3, scale=512))


def test_empty_tables(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0
    assert hard_negatives(spark.createDataFrame([(1, [1.0], 1)], VECTORS), F.lit(True)).count() == 0
