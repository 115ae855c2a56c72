"""Exact copies, clusters of vectors and conversation repair against brute force, on made-up rows."""

import hashlib
import itertools
import random
import re
from functools import lru_cache

import numpy as np
import pytest

from shelfwise.llm import clustering
from shelfwise.llm.clustering import candidates, cluster_vectors, hilbert_keys, nearest
from shelfwise.llm.conversations import cheapest_way, repair_conversations, ways_through
from shelfwise.llm.exact_dedup import find_copies


@pytest.mark.parametrize("digest", [None, lambda text: text[:1]], ids=["sha256", "often agrees by chance"])
def test_copies_match_a_comparison_of_all_texts(spark, digest):
    draw = random.Random(5)
    texts = [None, "", " \t\n", "é" * 100_000, "é " * 100_000, *("".join(draw.choice("ab \n") for _ in range(draw.randint(1, 5))) for _ in range(300)), *["a hot text"] * 200]
    rows = [(i, t, "web", i % 2 == 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, kept boolean").repartition(5)
    found = {r.doc_id: r for r in find_copies(docs, **({"digest": digest} if digest else {})).collect()}
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append((-len(text or ""), i))
    assert len(found) == len(rows)
    for bare, group in groups.items():
        keep = min(group)[1]
        for _, i in group:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(group), i == keep)
            assert found[i].text_sha256 == hashlib.sha256(bare.encode()).hexdigest()


def test_one_of_repeated_rows_is_kept(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "ab"), (None, "c"), (None, "c")], "doc_id long, text string")
    found = [tuple(r)[:4] for r in find_copies(docs).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, 3, True), (1, 1, 3, False), (None, 1, 3, False), (None, None, 2, True), (None, None, 2, False)], key=str)
    assert find_copies(docs.limit(0)).count() == 0


def clusters_by_comparing_all(vectors, clusters, rounds):
    """K-means on whole numbers, each vector compared with each centroid."""
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [list(vectors[i]) for i in ids[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {i: min(range(len(centroids)), key=lambda c: (apart(v, centroids[c]), c)) for i, v in vectors.items()}
    for _ in range(rounds):
        assigned = assign()
        for c in range(len(centroids)):
            if own := [vectors[i] for i in ids if assigned[i] == c]:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (c, apart(vectors[i], centroids[c]), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c in assign().items()}


@pytest.mark.parametrize("block", [3, 256])
def test_clusters_match_a_comparison_with_all_centroids(spark, block, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK", block)
    draw = random.Random(2)
    vectors = {i: [draw.randint(-9, 9) + 40 * (i % 3) for _ in range(4)] for i in range(240)}
    vectors |= {i: [1, 2, 3, 4] for i in range(240, 400)}
    odd = [(900, None, 0), (901, [1.0], 0), (902, [1.0, None, 2.0, 3.0], 0), (903, [float("nan")] * 4, 0), (904, [float("inf")] * 4, 0), (905, [], 0)]
    df = spark.createDataFrame([(i, [x / 8 + 0.01 for x in v], 1) for i, v in vectors.items()] + odd, "vec_id long, embedding array<double>, cluster int")
    found = cluster_vectors(df, dims=4, scale=8, clusters=5, rounds=3).collect()
    expected = clusters_by_comparing_all(vectors, 5, 3)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found} == expected
    assert {r.inertia for r in found} == {sum(d for _, d, _ in expected.values())}
    for c in range(5):
        assert {r.cluster_inertia for r in found if r.cluster == c} <= {sum(d for k, d, _ in expected.values() if k == c)}


def test_few_equal_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 1.0]) for i in (1, 1, None)], "vec_id long, embedding array<float>")
    assert {tuple(r)[1:5] for r in cluster_vectors(same, dims=2).collect()} == {(0, 0, 0, 0)}
    assert cluster_vectors(same.limit(0), dims=2).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_boxes_exclude_only_centroids_that_are_nearest_to_no_vector():
    draw = np.random.default_rng(1)
    axes = np.linalg.qr(draw.normal(size=(6, 2)))[0].T
    excluded = 0
    for _ in range(200):
        centroids, vectors = draw.integers(-30, 30, (5, 6)).astype(float), draw.integers(-30, 30, 6) + draw.integers(-3, 4, (20, 6)).astype(float)
        along = vectors @ axes.T
        rest = np.sqrt((vectors**2).sum(1) - (along**2).sum(1)).max(keepdims=True)
        possible = candidates(along.min(0)[None], along.max(0)[None], rest, axes, centroids)[0]
        assert possible[nearest(vectors, centroids, np.arange(5))[0]].all()
        excluded += (~possible).sum()
    assert excluded > 0


def cheapest_by_trying_all(codes):
    """Cost and initials of the cheapest repair of a conversation given by role initials; capitals are truncated, - must go."""
    keep = {"": "su", "s": "u", "u": "a", "a": "u"}

    @lru_cache(None)
    def rest(i, last, inserted):
        ways = [(0, "")] if i == len(codes) and last in ("", "a") else []
        fitted = "a" if last == "u" else "u"
        step = lambda cost, letter, way: ways.append((cost + way[0], letter + way[1]))
        if inserted < 2:
            step(2, "I", rest(i, fitted, inserted + 1))
        if i < len(codes):
            step(3, "D", rest(i + 1, last, 0))
            if codes[i].lower() in keep[last]:
                step(codes[i].isupper(), "K", rest(i + 1, codes[i].lower(), 0))
            if codes[i] != "-":
                step(2 + codes[i].isupper(), "R", rest(i + 1, fitted, 0))
        return min(ways, default=(1 << 30, ""))

    return rest(0, "", 0)


def test_cheapest_edits_in_segments_of_any_length():
    draw = random.Random(3)
    for _ in range(1000):
        codes = "".join(draw.choice("ssuuuaaaUASxX-") for _ in range(draw.randint(1, 12)))
        for length in (1, 2, 5, 12):
            parts = [codes[i : i + length] for i in range(0, len(codes), length)]
            assert cheapest_way([ways_through(p, i == 0, i == len(parts) - 1) for i, p in enumerate(parts)]) == cheapest_by_trying_all(codes)


def test_conversations_are_repaired(spark):
    # Made-up chats.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 5, "user", "Why?"),
        (2, 3, "user", " \n"), (2, None, None, None), (2, 4, "assistant", "So it is"), (2, 4, "assistant", "So it is"),
        (None, 1, "user", "Ünï?"), (None, 2, "user", "And?"),
        (3, 1, "user", "x"), *[(4, i, ("user", "assistant")[i % 2], f"{i}.") for i in range(101)],
    ]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, audit string").repartition(4)
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[1] == (2, 0, 0, 0, 0, 2, "KKKKI", sha("system:Be kind.", "user:Hi!", "assistant:Hello.", "user:Why?", "assistant:"))
    assert found[2] == (0, 2, 1, 1, 2, 12, "DDDD", sha())
    assert found[None] == (0, 0, 0, 0, 1, 2, "KR", sha("user:Ünï?", "assistant:And?"))
    assert found[3][5:7] == (3, "D")
    assert found[4][5:7] == (2, "K" * 101 + "I")
    assert repair_conversations(turns.limit(0)).count() == 0
