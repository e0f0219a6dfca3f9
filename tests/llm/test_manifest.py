from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vendra.llm import manifest as m


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(*values):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, at=None, new=None):
    """The top over all nodes, and with ``at`` the siblings on the way and the top with another leaf there."""
    siblings = []
    while len(nodes) > 1:
        if at is not None:
            run = nodes[at - at % 16 : at - at % 16 + 16]
            k = at % 16
            siblings += run[:k] + run[k + 1 :]
            new = h("".join(run[:k] + [new] + run[k + 1 :]))
            at //= 16
        nodes = [h("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings, new


def by_definition(rows, changed):
    """The whole manifest from two levels of lists in memory."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [(r[0], leaf(*r)) for r in sorted(rows) if r[1] == s] for s in sources}
    tops = [climb([d for _, d in leaves[s]])[0] for s in sources]
    out = {}
    for k, s in enumerate(sources):
        digests = [d for _, d in leaves[s]]
        for i, (doc, digest) in enumerate(leaves[s]):
            subroot, below, new = climb(digests, i, changed.get(doc, digest))
            root, above, new = climb(tops, k, new)
            out[doc] = (digest, subroot, root, "".join(below + above), new)
    return out


@pytest.mark.parametrize("sizes", [{"web": 700, None: 17, "": 1, "é": 16, "book": 33}, {"web": 4097, "b": 2}])
def test_manifest_equals_its_definition(spark, sizes):
    texts = [None, "", "Plain Text", "Élan VITAL", "x" * 3000]
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7919 % 100_003, source, texts[n % 5]))
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(6).withColumn("pos", F.lit(1))
    cols = ("doc_id", "source", "text")
    altered = m.leaf_digest([m.lower_ascii(F.col(c)) if c == "text" else F.col(c) for c in cols])
    got = m.manifest(df, cols, changed=F.when(F.col("doc_id") % 3 == 0, altered))
    flat = F.array_join(F.transform("proof", lambda p: F.concat(p["before"], p["after"])), "")
    got = got.withColumn("folded", m.fold(F.col("leaf"), F.col("proof"))).withColumn("flat", flat).collect()
    lower = lambda t: t and t.translate({c: c + 32 for c in range(65, 91)})
    want = by_definition(rows, {d: leaf(d, s, lower(t)) for d, s, t in rows if d % 3 == 0})
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.flat, r.version_root) for r in got} == want
    assert all(r.folded == r.root for r in got) and len(got) == len(rows)


def test_a_version_copies_only_the_nodes_above_its_leaf():
    leaves = [h(str(i)) for i in range(300)]
    tree = m.Tree(leaves, inner=False)
    path = m.version("new", tree.siblings(77))
    other = m.Tree([*leaves[:77], "new", *leaves[78:]], inner=False)
    differ = [(k, i) for k, (a, b) in enumerate(zip(tree.levels, other.levels, strict=True)) for i in range(len(a)) if a[i] != b[i]]
    assert differ == [(0, 77), (1, 4), (2, 0), (3, 0)]
    assert path == [other.levels[k][i] for k, i in differ]


def test_odd_tables(spark):
    assert m.manifest(spark.createDataFrame([], "doc_id long, source string"), ["doc_id"]).collect() == []
    alone = m.manifest(spark.createDataFrame([(5, None)], "doc_id long, source string"), ["doc_id", "source"]).first()
    assert alone.leaf == alone.subroot == alone.root == alone.version_root == leaf(5, None) and alone.proof == []
    twice = m.manifest(spark.createDataFrame([(None, "a")] * 2 + [(1, "a")], "doc_id long, source string"), ["doc_id", "source"])
    rows = sorted(twice.collect(), key=lambda r: r.doc_id or 0)
    assert {r.root for r in rows} == {h(leaf(None, "a") * 2 + leaf(1, "a"))} and {r.version_root for r in rows} == {rows[0].root}
