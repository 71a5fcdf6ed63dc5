"""Exact groups, spelling variants and hard negatives against brute force."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerwise.llm import exact, negatives, spelling


def expected_groups(rows, keep):
    """Per text: the id that stays, and the number of rows."""
    ids = defaultdict(list)
    for i, text in rows:
        ids[text or ""].append(i)
    known = {t: [i for i in x if i is not None] for t, x in ids.items()}
    return {t: (keep(known[t]) if known[t] else None, len(ids[t])) for t in ids}


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("limits", [{}, {"trie_bytes": 5000, "partition_bytes": 9000}])
def test_equal_texts_are_grouped_by_their_bytes(spark, odd_documents, keep, limits):
    long = "a long text that is repeated " * 3000
    docs = odd_documents([long, long, long + "x", "x" + long, *["prefix" * k for k in range(1, 30)] * 2, *["hot"] * 50])
    repeated = docs.union(docs.where("doc_id in (1, 4, 17)")).union(docs.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long"))).repartition(5)
    rows = [(r.doc_id, r.text) for r in repeated.collect()]
    groups = expected_groups(rows, min if keep == "smallest" else max)
    found = exact.exact_duplicates(repeated, keep=keep, **limits).collect()
    digest = {hashlib.sha256(t.encode()).hexdigest(): x for t, x in groups.items()}
    assert Counter((r.doc_id, r.text_sha256) for r in found) == Counter((i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows)
    assert all((r.keep_id, r.group_size) == digest[r.text_sha256] for r in found)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(list(digest))  # one row of each text stays
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_exact_groups_of_no_rows(odd_documents):
    assert exact.exact_duplicates(odd_documents().limit(0)).collect() == []


def test_a_trie_keeps_texts_apart():
    trie, texts = exact.Trie(), [b"", b"a", b"ab", b"abc", b"abd", b"b" * 500, b"b" * 499, b"b" * 499 + b"c"]
    for n, text in enumerate(texts):
        trie.find(text).entry = [n]
    assert sorted(trie.entries()) == sorted((t, [n]) for n, t in enumerate(texts))
    given = list(trie.give_up(close=True))
    assert given and trie.texts == len(texts) - len(given)
    assert all(trie.find(t) is None for t, _ in given)
    assert all(trie.find(t).entry for t in texts if t not in dict(given))


def one_change(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(counts):
    near = {w: [v for v in counts if one_change(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


@pytest.mark.parametrize("limits", [{}, {"list_words": 3, "shard_words": 20}])
def test_spelling_variants_equal_all_pairs(spark, limits):
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abé"), rng.integers(1, 8))) for _ in range(250)} | {"z" * 3000, "z" * 3001, "z" * 2999 + "y", "日本語", "日本", "😀abc", "abc"}
    counts = {w: int(rng.integers(1, 200)) for w in sorted(words)}
    rows = [*counts.items(), (None, 5), ("", 7)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long"), **limits).collect()
    assert len(found) == len(counts)
    assert set(map(tuple, found)) == expected_variants(counts)


def test_repeated_words_count_together_and_none_give_none(spark):
    rows = spark.createDataFrame([("colour", 3), ("colour", 4), ("color", 20)], "word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(rows).collect()} == {("colour", "color", "color", 7, 1, 20), ("color", None, "color", 20, 1, None)}
    assert spelling.spelling_variants(rows.limit(0)).collect() == []


def test_letter_runs_are_maximal(spark):
    docs = spark.createDataFrame([(1, "Don't ÄB-äb x1y", "old"), (2, None, "old"), (3, "", "old")], "doc_id long, text string, word string")
    assert [r.run for r in spelling.letter_runs(docs).collect()] == ["don", "t", "Äb", "äb", "x", "y"]


def expected_negatives(rows, positives=5, negatives_=10):
    rows = [(i, label, np.array([int(np.floor(x * 256)) for x in v], object)) for i, label, v in rows]
    out = []
    for i, label, v in rows:
        if i % 10:
            continue
        ranked = sorted(((-int(v @ w), j, other) for j, other, w in rows if j != i), key=lambda x: x[:2])
        for p, j, _ in [x for x in ranked if x[2] == label][:positives]:
            fit = [x for x in ranked if x[2] != label and 30 * -p <= 100 * -x[0] <= 90 * -p][:negatives_]
            out += [(i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"anchor_bytes": 2000, "part_bytes": 9000}])
@pytest.mark.parametrize("spread", [0.3, 3e5])
def test_hard_negatives_equal_brute_force(spark, limits, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, spread, (4, 24))
    rows = [(i, int(i % 3), (centres[i % 4] + rng.normal(0, spread / 3, 24)).tolist()) for i in range(160)]
    rows += [(200 + i, 1, rows[30][2]) for i in range(30)]  # ties
    odd = [(300, None, rows[0][2]), (310, 1, None), (320, 1, [*rows[0][2][:-1], None]), (330, 1, [float("nan")] * 24), (340, 1, [float("inf")] * 24), (None, 1, rows[0][2])]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, label int, embedding array<double>, row string, rank int").repartition(3)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, **limits)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = expected_negatives(rows)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_of_no_rows_and_of_huge_components(spark):
    table = spark.createDataFrame([(0, 1, [1e300]), (1, 1, [1.0])], "vec_id long, label int, embedding array<double>")
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []
    assert negatives.hard_negatives(table.where("vec_id = 1"), F.col("vec_id") % 10 == 0).collect() == []
    with pytest.raises(ValueError, match="62 bits"):
        negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)


def test_scores_are_exact_for_long_vectors():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(10**6), 10**6, (3, 5000)), rng.integers(-(10**6), 10**6, (4, 5000))
    primes = negatives.moduli(5000, float(5000 * 10**12))
    assert (negatives.signed_scores(negatives.residues(a, primes), negatives.residues(b, primes), primes) == a @ b.T).all()
