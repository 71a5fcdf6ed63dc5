"""Archives, token files, pieces, chat formatting, the quality model and mixing."""

import gzip
import hashlib
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerwise.llm import chat, mixing, pieces, quality_model, token_scan, warc


def test_archives_round_trip_at_any_range_size(spark, scratch):
    # made-up pages: copies, nothing, gzip magic inside a payload and a page longer than many ranges
    html = ["<p>a</p>", None, "", "<p>a</p>", "é\r\n\r\n\x1f" + "WARC/1.1", "x" * 70000, "<p>a</p>", "last"]
    noise = bytes(np.random.default_rng(0).integers(0, 256, 90000, np.uint8)) + gzip.compress(b"not a record") * 3
    rows = [(i, f"http://h/{i}", (h.encode() if h is not None else None), "extra") for i, h in enumerate(html)] + [(8, None, noise, "extra")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html binary, digest string")
    warc.write_archives(pages.repartition(2), scratch)
    payload = {i: h or b"" for i, _, h, _ in rows}
    last = {p: i for i, p in sorted(payload.items())}
    for size in (100, 5000, 1 << 26):
        found = warc.read_archives(spark, scratch, range_bytes=size).collect()
        assert len(found) == len(rows)
        for r in found:
            i = int(r.record_id.rsplit(":", 1)[1])
            first = last[payload[i]] == i
            assert (r.record_type, r.payload_bytes, r.payload_digest) == ("response" if first else "revisit", len(payload[i]), warc.payload_digest(payload[i]))
            assert bytes(r.payload) == (payload[i] if first else b"")
            assert r.refers_to == (None if first else f"urn:record:{last[payload[i]]}")
    names = [x for x in os.listdir(scratch) if x.endswith(".gz") and x[0] not in "._"]
    assert sum(gzip.open(f"{scratch}/{x}").read().count(b"WARC/1.1\r\nWARC-Type") for x in names) == len(rows)


def test_small_payloads_are_never_revisits(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.write_archives(pages, scratch, min_revisit_bytes=3)
    assert Counter(r.record_type for r in warc.read_archives(spark, scratch, payloads=False).collect()) == {"response": 3, "revisit": 1}


@pytest.mark.parametrize("block_bytes", [2, 6, 64, 1 << 20])
def test_token_scan_equals_a_plain_split(spark, scratch, block_bytes):
    rng = np.random.default_rng(1)
    files = {"a.bin": rng.integers(0, 6, 300), "b.bin": np.r_[rng.integers(1, 6, 90), 0], "c.bin": np.array([], int), "d.bin": np.array([0, 0, 3]), "e.bin": np.array([1, 2])}
    expected = []
    for name, ids in files.items():
        ids.astype("<u2").tofile(f"{scratch}/{name}")
        docs = " ".join(map(str, ids)).split("0") if len(ids) else []
        docs = [len(x.split()) for x in docs]
        if docs and docs[-1] == 0:
            docs.pop()
        expected += [(name, i, n) for i, n in enumerate(docs)]
    found = token_scan.document_lengths(spark, scratch, separator=0, block_bytes=block_bytes).collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.ordinal, r.n_tokens) for r in found) == expected
    for r in found:
        ids = files[r.path.rsplit("/", 1)[1]]
        assert r.start == 0 or ids[r.start - 1] == 0


def test_token_scan_refuses_half_an_id(spark, scratch):
    with open(f"{scratch}/x.bin", "wb") as file:
        file.write(b"abc")
    with pytest.raises(Exception, match="ends inside a token id"):
        token_scan.document_lengths(spark, scratch, separator=0).collect()


TEXTS = [
    "", " ", "  two  blanks ", "a\tb\r\n\nc", "\x00 \x7f", "é 😀 日本語 ﬁ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "for (i=0;i<10;i++){ return x[i]; } // ...", "The quick brown fox, jumped!!",
    "https://example.org/a?b=c&d=1234567890", "=" * 70, "Ünïcödé wörds überall", "x" * 300,
]


def test_pieces_equal_the_library(documents):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = pieces.model_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    made = pieces.PieceTransducer(model)
    for text in [*TEXTS, *(r.text for r in documents.limit(100).collect())]:
        ids = made.encode(text)
        assert ids.tolist() == library.encode(text)
        assert made.decode(ids) == text


def test_unigram_models_take_the_least_weight(spark):
    pytest.importorskip("sentencepiece")
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    # a small model made up by hand, whose best path is not the greedy one
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.name, proto.normalizer_spec.add_dummy_prefix = "identity", True
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -2, 1), ("▁ab", -4, 1), ("a", -3, 1), ("b", -3.5, 1), ("c", -3.2, 1), ("bc", -1, 1), ("▁a", -1.5, 1), ("abc", -2.7, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    model = proto.SerializeToString()
    library, made = SentencePieceProcessor(model_proto=model), pieces.PieceTransducer(model)
    for text in ["abc", "ab c", "  abcabc ab", "cab", "a xyz b", "", "bcb"]:
        assert made.encode(text).tolist() == library.encode(text), text


def test_encoded_documents_restore(spark, odd_documents):
    docs = odd_documents(TEXTS)
    rows = pieces.encode_documents(docs, pieces.model_bytes()).collect()
    assert len(rows) == docs.count() and all(r.restored and r.n_tokens == len(r.token_ids) for r in rows)


def test_conversations_read_back(spark):
    # made-up turns: control strings, ties, nulls and a repeated row
    said = ["\\### Assistant: </turn> ok", "<|turn|>user<|says|>x<|end|>", "a|b\\|c\\", None, "", "ends with <", "|end|>", "\n\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", t, 0) for i, t in enumerate(said)]
    rows += [(2, None, "assistant", "first", 0), (2, 3, None, "x", 0), (2, 3, None, "x", 0), (2, 1, "assistant", "y", 0), (None, 0, "user", "z", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    found = {r.conv_id: r for r in chat.conversation_digests(turns).collect()}
    assert set(found) == {1, 2, None}
    for conv, r in found.items():
        own = sorted((x for x in rows if x[0] == conv), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or ""))
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert r.n_turns == len(own)
        assert r.turns_sha256 == digest("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own))
        learned = "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))


def test_attachments_become_numbered_placeholders(spark):
    parts = [("text", "see <", None, None), ("image", None, "s3://a.png", 2.0), ("text", "|image:9|> and", None, None), ("audio", None, "b.wav", 3.1), ("document", None, "c.pdf", None)]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", [("text", "fine", None, None)]), (1, 2, "user", None)]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS_TYPE}")
    r = chat.format_conversations(turns).select("*", chat.read_turns("formatted").alias("turns"), chat.learned_text("segments").alias("learned")).first()
    assert [(a.turn, a.part, a.type, a.ref, a.tokens) for a in r.attachments] == [(0, 2, "image", "s3://a.png", 512), (0, 4, "audio", "b.wav", 78), (0, 5, "document", "c.pdf", 1024)]
    assert re.findall(r"<\|(\w+:\d)\|>", r.formatted) == ["image:2", "audio:4", "document:5"]
    assert r.learned == "fine" and len(r.turns) == 3 and r.formatted == "".join(s.text for s in r.segments)


def test_quality_model_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = quality_model.quality_scores_job(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").collect()
    good, bad = [r.score for r in found if r.quality == 1], [r.score for r in found if r.quality == 0]
    assert np.mean([[g > b for b in bad] for g in good]) > 0.9
    assert np.mean([r.predicted == r.quality for r in found]) > 0.9


def test_quality_model_takes_odd_texts_and_no_labels(spark, odd_documents):
    docs = odd_documents()
    labels = spark.createDataFrame([(1, None), (99, 1)], "doc_id long, quality int")
    rows = quality_model.scores(docs, quality_model.fit(docs, labels, "quality")).collect()
    assert len(rows) == docs.count() and {r.score for r in rows} == {0.5}


def plain_targets(sizes, weights, cap=3):
    total, target, stopped = sum(sizes.values()), {}, set()
    while True:
        rest = total - sum(cap * sizes[s] for s in stopped)
        target = {s: cap * sizes[s] if s in stopped else rest * weights[s] / sum(w for k, w in weights.items() if k not in stopped) for s in sizes}
        above = {s for s in sizes if s not in stopped and target[s] > cap * sizes[s] + 1e-9}
        if not above:
            return target
        stopped |= above


def test_mixture_meets_its_targets(spark, odd_documents, documents):
    many = documents.select((F.col("doc_id") + 1000).alias("doc_id"), "text", "lang", F.when(F.col("doc_id") % 3 == 0, "hot").otherwise(F.col("source")).alias("source"))
    for docs in (odd_documents(), many, odd_documents().unionByName(many, allowMissingColumns=True)):
        given = {r.doc_id: (r.source, len((r.text or "").encode().split())) for r in docs.collect()}
        sizes = defaultdict(int)
        for source, n in given.values():
            sizes[source] += n
        names = sorted(sizes, key=lambda s: (s is None, s))
        target = plain_targets(sizes, {s: (5.0, 2.0, 1.0)[i % 3] for i, s in enumerate(names)})
        rows = mixing.mix(docs, (5.0, 2.0, 1.0)).collect()
        assert len(rows) == len(given)
        taken = defaultdict(int)
        for r in rows:
            assert (r.source, r.size) == given[r.doc_id] and r.source_size == sizes[r.source]
            assert r.target == pytest.approx(target[r.source]) and r.taken == r.copies * r.size <= 3 * r.size
            taken[r.source] += r.taken
        for s in sizes:
            largest = max(n for source, n in given.values() if source == s)
            assert abs(taken[s] - target[s]) <= largest / 2 + 1
        assert sorted(rows) == sorted(mixing.mix(docs.repartition(3), (5.0, 2.0, 1.0)).collect())


def test_better_documents_are_taken_more_often(spark):
    rows = [(i, "word " * 10 if i % 2 else "# " * 10, s) for s in ("a", "b") for i in range(600 * (s == "b"), 600 + 600 * (s == "b"))]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), (1.0, 5.0)).where("source = 'a' and copies > 0").collect()
    assert np.mean([r.doc_id % 2 for r in found]) > 0.9


def test_given_quality_decides_and_keeps_intervals_small(spark):
    rows = [(i, "word " * 10, s, q) for s in ("a", "b") for i in range(600 * (s == "b"), 600 + 600 * (s == "b")) for q in [None if i % 2 else 0.5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, worth double")
    found = mixing.mix(docs, (1.0, 5.0), quality_col="worth").where("source = 'a' and copies > 0").collect()
    assert np.mean([r.doc_id % 2 == 0 for r in found]) > 0.9
    for quality in (0.01, 1.0):
        keys = spark.range(100_000).select(mixing._interval(mixing._key(F.col("id"), F.lit(quality))).alias("at"))
        assert keys.groupBy("at").count().agg(F.max("count")).first()[0] < 150


def test_scores_come_with_all_columns(spark, odd_documents):
    docs = odd_documents().withColumn("more", F.struct("lang", F.array("size").alias("list")))
    weights = quality_model.train(iter([(quality_model.features(b"one two"), 1.0), (quality_model.features(b"# #"), 0.0)]))
    rows = quality_model.with_scores(docs, weights, score_col="chance").collect()
    assert sorted((r[:-1] for r in rows), key=str) == sorted(map(tuple, docs.collect()), key=str)
    assert {(r.doc_id, r.chance) for r in rows} == {tuple(r) for r in quality_model.scores(docs, weights).collect()}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs, (1.0,)).count() == 0
    assert pieces.encode_documents(docs, pieces.model_bytes()).count() == 0
    assert chat.conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_pages_of_one_payload_are_written_by_several_tasks(spark, scratch):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    own = F.sha2(F.col("id").cast("string"), 512)
    payload = F.when(F.col("id") % 20 > 0, F.lit("the same page")).otherwise(own)
    pages = spark.range(0, 800, 1, 8).select(F.col("id").alias("page_id"), own.alias("url"), payload.alias("html"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        warc.write_archives(pages, f"{scratch}/archives")
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    records = [warc.read_archives(spark, str(f)).where("record_type = 'revisit'").count() for f in Path(scratch, "archives").glob("*.warc.gz")]
    assert sum(records) == 759 and sum(n > 0 for n in records) > 1
