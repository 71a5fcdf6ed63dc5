"""Operators on document texts against brute-force versions."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from layerwise.llm import minhash, outliers, repeats, simhash
from layerwise.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def long_text(seed, n=120):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


def near_copies():
    base = long_text(1, 400)
    words = base.split()
    changed = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in (3, 50, 390)]
    passage = long_text(2, 60)
    carriers = [f"{long_text(10 + i, 30)} {passage}\n{long_text(20 + i, 30)}" for i in range(4)]
    lines = [f"{long_text(30 + i, 20)}\n" + "the same line of seven words again\n" * 40 + long_text(40 + i, 20) for i in range(3)]
    return [base, base, base.replace(" ", "  "), *changed, *carriers, *lines, passage, long_text(3, 49), long_text(3, 49), long_text(4, 50), long_text(4, 50)]


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_rules_count_as_brute_force(odd_documents, documents):
    repeated = ["a b c d e f g h i " * 5, long_text(5) + " " + long_text(5, 20)]
    for docs in (odd_documents(repeated), documents):
        texts = {r.doc_id: r.text for r in docs.collect()}
        rows = outliers.quality_rules(docs).collect()
        assert len(rows) == len(texts)
        for r in rows:
            expected = counts(texts[r.doc_id])
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, texts[r.doc_id]
            assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
            assert not (r.base_failed and r.kept)


def test_outliers_are_rejected_within_their_group(spark):
    rng = np.random.default_rng(0)
    usual = [" ".join("w" * int(x) for x in rng.integers(2, 9, 100)) for _ in range(150)]
    rows = [(i, t, "en", "web") for i, t in enumerate(usual)]
    rows += [(1000 + i, t.replace(" ", "## "), "en", "web") for i, t in enumerate(usual[:15])]
    # made-up source in which marks are usual
    rows += [(2000 + i, t.replace(" ", "## "), "en", "code") for i, t in enumerate(usual)]
    found = outliers.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id for r in found.where("kept").collect()}
    assert kept == {i for i, *_ in rows if not 1000 <= i < 2000}


def test_outliers_are_rejected_where_they_are_two_fifths_of_a_group(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join("w" * int(x) for x in rng.integers(2, 9, 100)) for _ in range(500)]
    # made-up spam: every word ends in marks
    rows = [(i, t.replace(" ", "## ") if i >= 300 else t, "en", "web") for i, t in enumerate(texts)]
    found = outliers.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.where("kept").collect()} == set(range(300))


def test_robust_estimate_equals_the_plain_one_of_the_core(spark):
    rng = np.random.default_rng(3)
    x = np.r_[rng.normal(1, 0.3, (300, 4)), rng.normal(9, 0.1, (40, 4))]
    rows = [("g", float(i % 2), *map(float, v)) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, ["g", "draw", *outliers.VECTOR])
    e = outliers.robust_estimates(vectors, ["g"]).first()
    means = [e[f"m_{a}"] for a in outliers.VECTOR]
    assert np.allclose(means, 1, atol=0.1)
    chol = np.zeros((4, 4))
    names = list(outliers.VECTOR)
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            chol[i, j] = e[f"l_{a}_{b}"]
    spread = chol @ chol.T - np.diag([v**2 for v in outliers.VECTOR.values()])
    assert np.allclose(np.diag(spread), 0.09, atol=0.04) and np.allclose(np.log(np.diag(chol)).sum(), e["determinant"])


def plain_simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    """Smallest member of every component, by repeated passes over all pairs."""
    least = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and least[a] < least[b]:
                    least[b], changed = least[a], True
    return least


@pytest.mark.parametrize("max_bits", [0, 3, 5])
def test_simhash_groups_equal_brute_force(odd_documents, max_bits):
    docs = odd_documents(near_copies())
    prints = {r.doc_id: plain_simhash(r.text) for r in docs.collect()}
    least = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= max_bits)
    rows = simhash.near_duplicates(docs, max_bits=max_bits).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{p:016x}", least[i]) for i, p in prints.items()}
    assert len(rows) == len(prints)


def test_fingerprint_links_connect_dense_and_sparse_groups(spark):
    rng = np.random.default_rng(5)
    centre = int(rng.integers(0, 2**63))
    prints = {centre ^ sum(1 << int(b) for b in rng.choice(64, int(k), replace=False)) for k in rng.integers(0, 7, 150)} | {int(x) for x in rng.integers(0, 2**63, 50)} | {0, 2**64 - 1}
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    ids = sorted(map(signed, prints))
    least = components(ids, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in ids], "fingerprint long"))
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert {i: found.get(i, i) for i in ids} == least


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(60)]
    hub = [(1000, 1001 + i) for i in range(50)]
    links = spark.createDataFrame([*chain, *hub, (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(61)}, **{1000 + i: 1000 for i in range(51)}}
    assert connected_components(links.limit(0), "a", "b").count() == 0


def plain_repeats(texts, window=50):
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    owner = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            owner.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if owner[tuple(w[k : k + window])] < i for j in range(window)}
        kept = [x for k, x in enumerate(w) if k not in gone]
        out[i] = (len(w), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest())
    return out


@pytest.mark.parametrize("shard_bytes", [500, 8 << 20])
def test_repeated_passages_equal_brute_force(odd_documents, documents, shard_bytes):
    for docs in (odd_documents(near_copies()), documents):
        expected = plain_repeats({r.doc_id: r.text for r in docs.collect()})
        rows = repeats.repeated_passages(docs, shard_bytes=shard_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected
        assert len(rows) == len(expected)
        assert all((r.kept_text is None) == (r.n_removed == 0) for r in rows)


def test_likeness_is_near_the_true_share(spark):
    def shingles(text):
        w = text.split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    base = long_text(1, 600).split()
    pairs = []
    for share in (0, 60, 150, 300, 600):
        other = " ".join([*base[:share], *long_text(share + 7, 600 - share).split()])
        pairs.append((" ".join(base), other))
    df = minhash.with_fingerprints(spark.createDataFrame(pairs, "a string, b string"), {"a": "p", "b": "q"})
    found = [r.s for r in df.select(minhash.likeness("p", "q").alias("s")).collect()]
    for (a, b), s in zip(pairs, found, strict=True):
        assert abs(s - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))) < 0.12
    assert found[-1] == 1


def test_short_and_empty_texts_have_defined_fingerprints():
    prints = [minhash.fingerprint(t) for t in (b"", b" \n", b"one", b"one  ", b"one two three four five six")]
    assert prints[0] == prints[1] == b"" and prints[2] == prints[3] and all(len(p) == 256 for p in prints[2:])


def test_likeness_of_empty_and_missing_fingerprints(spark):
    df = spark.createDataFrame([(b"", b""), (b"", b"x" * 256), (None, b"")], "p binary, q binary")
    assert [r[0] for r in df.select(minhash.likeness("p", "q")).collect()] == [1.0, 0.0, None]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert outliers.quality_rules(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert repeats.repeated_passages(none).count() == 0
    assert minhash.with_fingerprints(none, {"text": "p"}).count() == 0


def test_repeated_rows_stay_repeated(spark):
    text = long_text(1, 80)
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("web")})
    assert sorted(r.n_removed for r in repeats.repeated_passages(docs).collect()) == [0, 0, 0, 80]
    assert [r.component_id for r in simhash.near_duplicates(docs).collect()] == [1] * 4
    assert outliers.quality_rules(docs).count() == 4


def test_a_copied_text_does_not_hide_another_of_its_id(spark):
    copied, passage = long_text(60, 80), long_text(61, 60)
    rows = [(1, copied), (2, passage), (5, copied), (5, f"{long_text(62, 30)} {passage}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in repeats.repeated_passages(docs).collect()) == [(1, 0), (2, 0), (5, 60), (5, 80)]
