"""Manifests against a plain tree, with odd rows and more than one superblock."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

import brute
from tuneframe.llm import merkle

DOCS = "doc_id long, source string, lang string, n_chars int, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain(rows, changed):
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root) of each row; texts pass through `changed`."""
    def leaf(row, text):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))

    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0] is not None, row[0] or 0, leaf(row, row[4]), leaf(row, changed(row[4])), row[0]))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [brute.merkle_tree([r[2] for r in sorted(sources[name])], merkle.RUN) for name in names]
    root, above = brute.merkle_tree([subroot for subroot, _ in trees], merkle.RUN)
    for name, (subroot, proofs), upper in zip(names, trees, above):
        for (*_, own, node, doc_id), proof in zip(sorted(sources[name]), proofs):
            for front, behind in proof + upper:
                node = digest("".join([*front, node, *behind]))
            yield doc_id, own, subroot, root, digest("".join("".join(a + b) for a, b in proof + upper)), node


def test_every_row_folds_to_the_root_unless_it_changed(spark):
    # Made-up rows: sources of 5,000, 17, 16 and single rows, and odd ones.
    rows = [(i, "large", "en", i % 7, f"Row {i}") for i in range(5000)]
    rows += [(i, f"s{k}", None, 1, "x" * i) for k, n in enumerate((17, 16, 1, 1)) for i in range(n)]
    rows += [(None, None, None, None, None), (2**62 + 1, None, "de", 0, ""), (3, "É", "de", 0, "Long " * 50_000), (3, "É", "de", 0, "same id"), (3, "É", "de", 0, "same id")]
    # Further columns, with names that the job also uses.
    table = spark.createDataFrame(rows, DOCS).withColumns({"tree": F.lit("x"), "node": F.lit(1), "size": F.lit(1)})
    got = merkle.verify(table, {"text": F.lower("text")}, proofs=True).collect()
    want = set(plain(rows, lambda text: text and text.lower()))
    assert len(got) == len(rows) and {tuple(r)[:6] for r in got} == want
    assert all(r.verified == (r.folded_root == r.root) == (merkle.fold(r.leaf, r.sides, r.others) == r.folded_root) for r in got)
    assert sum(r.verified for r in got) == sum(1 for row in rows if not row[4] or row[4] == row[4].lower())


def test_the_root_does_not_depend_on_the_order_of_rows(spark, prose):
    rows = [(i, "a" if i else None, "en", 3, text) for i, text in enumerate(t for _, t in prose)] + [(7, "a", "en", 3, "twice")]
    roots = {merkle.verify(spark.createDataFrame(order, DOCS), {}).first().root for order in (rows, rows[::-1])}
    assert len(roots) == 1


def test_small_tables(spark):
    one = merkle.verify(spark.createDataFrame([(1, "a", "en", 1, "x")], DOCS), {}).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == digest("")
    assert merkle.verify(spark.createDataFrame([], DOCS), {}).count() == 0
