"""The manifest, the web archives and the vector clusters against plain calculations.

All rows are made up for the tests: NULLs, repeated rows, equal and very long values, and columns whose
names clash with those that the operators use inside.
"""

from __future__ import annotations

import hashlib
import io
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import centroids, manifest, warc


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


# --- manifest ---------------------------------------------------------------------------------


def test_addresses_fill_a_tree_and_keep_parts_together():
    for levels in range(1, 8):
        places = [manifest.address(depth, i, levels) for depth in range(levels) for i in range(3 ** depth)]
        assert sorted(places) == list(range(len(places)))
    # four levels: two upper ones, then nine lower parts of two levels each
    assert [manifest.address(2, i, 4) for i in range(9)] == [4 + 4 * i for i in range(9)]
    assert [manifest.address(3, i, 4) for i in range(3)] == [5, 6, 7]


def climb(nodes, below, paths):
    """The root over ``nodes``; every leaf in ``below`` gets its siblings on the way added to ``paths``."""
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append(([nodes[i] for i in run if i < k], [nodes[i] for i in run if i > k]))
        nodes, below = [sha256(*[nodes[i] for i in run]) for run in runs], [sum((below[i] for i in run), []) for run in runs]
    return nodes[0]


def test_proofs_match_plain_trees(spark):
    sources = [None, "", "é", "z", "a"]
    rows = [(i, sources[0 if i < 800 else i % 5], f"text {i}\n", "x", 1) for i in range(1000)]
    rows += [(None, "z", "no id", "x", 1), (5, None, None, "x", 1), (5, None, None, "x", 1), (2000, "long", "w " * 500_000, "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string, at int").repartition(5)
    changed = F.when(F.col("doc_id") % 3 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = manifest.prove_rows(df, F.col("source"), "doc_id", manifest.row_digest([F.col("doc_id"), F.col("text")]),
                              manifest.row_digest([F.col("doc_id"), changed])).collect()

    def leaf(row, text):
        return sha256(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], text)])

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[2]))):
        groups.setdefault(row[1], []).append(row)
    members = [groups[s] for s in sorted(groups, key=lambda s: (s is not None, (s or "").encode()))]
    flat, paths, first = sum(members, []), [[] for _ in rows], 0
    subroots, below = [], []
    for group in members:
        ids = list(range(first, first := first + len(group)))
        subroots.append(climb([leaf(r, r[2]) for r in group], [[i] for i in ids], paths))
        below.append(ids)
    root = climb(subroots, below, paths)
    want = []
    for i, row in enumerate(flat):
        now = row[2].replace("\n", "") if row[2] and row[0] is not None and row[0] % 3 == 0 else row[2]
        folded = leaf(row, now)
        for before, after in paths[i]:
            folded = sha256(*before, folded, *after)
        subroot = next(s for s, ids in zip(subroots, below) if i in ids)
        want.append((row[0], leaf(row, row[2]), subroot, root, sha256(*[x for pair in paths[i] for part in pair for x in part]),
                     folded, folded == root))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert {row.verified for row in got} == {True, False}


def test_manifest_of_one_row_and_of_none(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, source string")
    digest = manifest.row_digest([F.col("doc_id")])
    row = manifest.prove_rows(df, F.col("source"), "doc_id", digest, digest).first()
    assert row.leaf == row.subroot == row.root == sha256("1:1") and row.proof_sha256 == sha256("") and row.verified
    assert manifest.prove_rows(df.limit(0), F.col("source"), "doc_id", digest, digest).collect() == []


# --- web archives -----------------------------------------------------------------------------


def page_rows():
    same, near = "<p>shared</p>" * 100, "<p>shared</p>" * 99
    rows = [(i, f"http://site/{i} ü\r\nX: y", same, "x", 1) for i in range(40)]
    rows += [(40, None, None, "x", 1), (41, "u", "", "x", 1), (42, "u", "short", "x", 1), (43, "u", "short", "x", 1), (44, "u", near, "x", 1)]
    rows += [(39, "again", same, "x", 1), (7, "again", same, "x", 1), (None, "none", same, "x", 1), (None, "none", "é" * 600, "x", 1)]
    return rows + [(50, "long", "".join(map(str, range(600_000))), "x", 1)]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame(page_rows(), "page_id long, url string, html string, digest string, part int").repartition(3)
    listed = warc.archive_pages(pages)
    got = [tuple(r) for r in warc.read_archives(listed).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact").collect()]
    want = []
    for page_id, _, html, *_ in page_rows():
        payload = (html or "").encode()
        keeper = max((r[0] for r in page_rows() if r[0] is not None and r[2] == html), default=None)
        revisit = len(payload) >= 1000 and keeper is not None and keeper != page_id
        want.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response",
                     keeper if revisit else None, True))
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    payloads = {r.page_id: r.payload for r in warc.read_archives(listed, with_payload=True).where("record_type = 'response'").collect()}
    assert payloads[50].decode() == page_rows()[-1][2] and payloads[40] == b""
    assert warc.read_archives(warc.archive_pages(pages.limit(0))).collect() == []


def test_archives_are_closed_at_their_size(spark, tmp_path):
    noise = random.Random(1)
    rows = [(i, "u", bytearray(noise.randbytes(3000)), None) for i in range(50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary, refers_to long").coalesce(1)
    listed = warc.write_archives(pages, str(tmp_path / "small"), archive_bytes=20_000)
    sizes = sorted(row.bytes for row in listed.collect())
    assert len(sizes) > 5 and sizes[1] >= 20_000 and sizes[-1] < 24_000
    assert listed.agg(F.sum("records")).first()[0] == 50
    assert warc.read_archives(listed).where("intact").count() == 50


def test_broken_archives_are_noticed():
    good = io.BytesIO()
    for i in range(3):
        warc.write_record(good, i, "http://site", b"payload %d" % i, None, "2025-01-01T00:00:00Z")
    whole = good.getvalue()
    assert [r["page_id"] for r in warc.read_records(io.BytesIO(whole))] == [0, 1, 2]
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO(whole[:-30])))

    import gzip
    text = gzip.decompress(whole)
    changed = gzip.compress(text[:text.index(b"WARC/1.1", 1)].replace(b"payload 0", b"payload 9"))
    assert [r["intact"] for r in warc.read_records(io.BytesIO(changed))] == [False]
    longer = gzip.compress(text[:text.index(b"WARC/1.1", 1)].replace(b"payload 0", b"payload 00"))
    with pytest.raises(ValueError, match="longer"):
        list(warc.read_records(io.BytesIO(longer)))


# --- vector clusters --------------------------------------------------------------------------


def vector_rows(n=400):
    pick = random.Random(3)
    middles = [[pick.uniform(-1, 1) for _ in range(64)] for _ in range(9)]
    rows = [(i, [x + pick.gauss(0, 0.2) for x in middles[0 if i % 3 else i % 9]], "x", 1) for i in range(n)]
    rows += [(n + i, rows[0][1], "x", 1) for i in range(50)] + [rows[1], (None, rows[2][1], "x", 1)]
    bad = [None, [], [1.0] * 63, [1.0] * 63 + [None], [1.0] * 63 + [float("nan")], [1.0] * 63 + [float("inf")]]
    return rows + [(2 * n + i, v, "x", 1) for i, v in enumerate(bad)]


def plain_clusters(rows, k=16):
    rows = [r for r in rows if r[1] and len(r[1]) == 64 and all(x is not None and math.isfinite(x) for x in r[1])]
    vectors = np.array([[math.floor(64 * x) for x in r[1]] for r in rows]).reshape(len(rows), 64)
    if not rows:
        return []
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, sha256(f"1:{rows[i][0]}"), vectors[i].tolist()))
    middles = vectors[order[:k]].copy()
    for last in (False, False, False, True):
        distances = ((vectors[:, None, :] - middles[None]) ** 2).sum(2)
        cluster, distance = distances.argmin(1), distances.min(1)
        for c in set() if last else set(cluster.tolist()):
            middles[c] = vectors[cluster == c].sum(0) // (cluster == c).sum()
    return [(r[0], int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()), sha256(",".join(map(str, middles[c]))))
            for r, c, d in zip(rows, cluster, distance)]


@pytest.mark.parametrize("rows", [vector_rows(), vector_rows()[:5], [(i, [0.5] * 64, "x", 1) for i in range(30)], vector_rows()[-6:]],
                         ids=["mixed", "few", "equal", "unusable"])
def test_clusters_match_plain_distances(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string, cluster int").repartition(3)
    got = [tuple(r) for r in centroids.cluster_vectors(df).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, plain_clusters(rows)))


def test_bounds_hold_and_leave_few_candidates():
    noise = np.random.default_rng(5)
    points = noise.integers(-90, 90, (16, 64))
    vectors = points[noise.integers(0, 16, 3000)] + noise.integers(-9, 9, (3000, 64))
    simplex = centroids.Simplex(points)
    assert len(simplex.chosen) == centroids.PIVOTS
    tops, apexes = simplex.apexes(points), simplex.apexes(vectors)
    for point, top in zip(points, tops):
        exact = centroids.squared_distances(vectors, point)
        lower = centroids.squared_distances(apexes, top)
        assert (lower <= exact * (1 + 1e-9) + 1e-3).all()
        assert (lower + 4 * apexes[:, -1] * top[-1] >= exact * (1 - 1e-9) - 1e-3).all()
    cluster, distance = centroids.nearest(vectors, apexes, points, tops)
    distances = ((vectors[:, None, :] - points[None]) ** 2).sum(2)
    assert (cluster == distances.argmin(1)).all() and (distance == distances.min(1)).all()
