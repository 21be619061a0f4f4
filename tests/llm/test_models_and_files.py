"""Packing, archives, vectors, quality and the language model on small tables made up for these tests."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagwise.llm import language_model, packing, quality, similar_vectors, web_archives
from tagwise.llm.subwords import subwords, vocabulary_file


def given(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"))


def test_packing_places_every_id_once(spark):
    odd = [(1000, None), (1001, ""), (1002, "  two  spaces\n\n don't "), (1003, "word " * 5000), (None, "x"), (1004, "x"), (1005, "x")]
    docs = given(spark, "documents").select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    rows = packing.pack(docs.withColumn("start", F.lit("x"))).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = {d: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for d, t in docs.collect()}
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
    for pieces, size in [(p, len(ids[d])) for d, p in by_doc.items()] + [(p, None) for p in by_sequence.values()]:
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] == (size or ends[-1]) and (size or ends[-1] <= 2048)
    assert sum(map(len, ids.values())) > 0.95 * 2048 * len(by_sequence)
    assert packing.pack(docs.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", f"<p>page é {i % 7}</p>" * (1 if i % 3 else 30)) for i in range(60)] + [(90, None, None), (None, "x y", "z" * 200)]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, range int")
    first = {}
    for page, _, html in pages:
        first.setdefault(html, page)
    want = []
    for page, _, html in pages:
        data = (html or "").encode()
        again = page is not None and len(data) >= 100 and first[html] != page
        want.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    sums = []
    for name in ("a", "b"):
        folder = str(tmp_path / name)
        sums.append(sorted((r.name, r.sha256) for r in web_archives.write_archives(table, folder, 2000, 1500).collect()))
        got = web_archives.read_archives(spark, folder, payloads=True).collect()
        assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == sorted(want, key=str)
        assert all(r.html == (dict((p, h) for p, _, h in pages)[r.page_id] or "") for r in got if r.record_type == "response")
    assert sums[0] == sums[1] and len(sums[0]) > 3


def test_vector_links_equal_comparing_all(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", 25)
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(6, 8))
    vectors = [(centres[i % 6] + draw.normal(size=8) * 0.3).tolist() for i in range(150)] + [centres[0].tolist()] * 40
    rows = list(enumerate(vectors)) + [(500, None), (501, [0.0] * 8), (502, [float("nan")] * 8), (503, [None] * 8), (504, [1.0])]
    got = {r.vec_id: r for r in similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    label = np.arange(len(unit))
    for _ in label:
        label = np.where(linked, label, 10**6).min(axis=1)
    for i in range(len(unit)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum() - 1, label[i], label[i] == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(500, 505))


def test_quality_of_held_out_documents(spark):
    labels = given(spark, "labels")
    docs = given(spark, "documents").select("doc_id", "text").union(spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    rows = quality.score_quality(docs, labels.where("doc_id % 2 = 0")).join(labels, "doc_id", "left").collect()
    held = [r for r in rows if r.quality is not None and r.doc_id % 2]
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.quality for r in held) > 0.85 * len(held)
    assert quality.score_quality(docs, labels.limit(0)).count() == docs.count()


def test_bad_documents_go_whatever_their_ids(spark):
    labels, docs = given(spark, "labels"), given(spark, "documents")
    good = {r.doc_id for r in quality.score_quality(docs, labels).where("predicted = 1").collect()}
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == good
    texts = docs.select("doc_id", "text")
    unnamed = texts.selectExpr("cast(null as long) doc_id", "text")
    assert quality.keep_good(texts.union(unnamed), labels).where("doc_id is null").count() == len(good) < docs.count()
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    docs = given(spark, "documents").select("doc_id", "text").union(spark.createDataFrame([(-1, None)], "doc_id long, text string"))
    rows = {r.doc_id: r for r in language_model.score_texts(docs.withColumn("train", F.col("doc_id") % 5 != 1)).collect()}
    texts = {d: [*(t or "").encode().lower().split(), 0] for d, t in docs.collect()}
    counts = Counter(w for d, words in texts.items() if math.fmod(d, 5) != 1 for w in words)
    total = sum(counts.values())
    for d, words in texts.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert abs(rows[d].base_score - base) < 1e-6 and rows[d].n_known == sum(counts[w] > 0 for w in words) and rows[d].train_tokens == total
    held = [rows[d] for d in rows if d % 5 == 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_word_probabilities_add_up_to_one_with_and_without_a_space_before():
    text = "the cat sat on the mat\nthe dog saw Zürich\n\nnobody's cat, 'tis 42 " * 3 + "unspaced\tunfold"
    encoder = subwords(vocabulary_file())
    ids = np.append(encoder.encoding.encode_to_numpy(text), packing.END)
    kind = language_model._classes(np.bincount(ids, minlength=1 << 16))
    words = pa.Table.from_batches(language_model._counted_words(vocabulary_file())(iter([pa.record_batch({"text": [text]})])))
    n, first = words.column("n").to_numpy(), words.column("first").to_numpy()
    assert n.sum() == len(text.split()) + 1
    forms = np.array([first & 0xFFFF, first >> 16])
    share = language_model._word_shares(np.concatenate([np.bincount(form, 2 * n + 1, 1 << 16) for form in forms]), kind)
    fits = language_model._fits(kind, *encoder.spaces())
    model = language_model.Attention(np.random.default_rng(0).integers(0, 50, (language_model.CLASSES,) * 2), fits)
    whole = n.sum() + 0.5 * (len(n) + 1)
    for before in (packing.END, *encoder.encoding.encode("\n"), *encoder.encoding.encode(" cat")):
        for form in (0, 1):
            chance = np.exp([model.score(np.array([kind[before], c]), np.ones(1, bool), np.array([form]), model.by_class())
                             for c in range(language_model.CLASSES)] - share[form])
            assert abs(((n + 0.5) * chance[kind[forms[form]]]).sum() / whole + 0.5 * chance[fits[:, form]].sum() / whole - 1) < 1e-4


def test_attention_learns_from_every_text_once():
    draw = np.random.default_rng(0)
    kind, blank, spaced = np.arange(1 << 16) % language_model.CLASSES, np.zeros(1 << 16, bool), np.ones(1 << 16, bool)
    texts = [np.append(draw.integers(2, 1 << 16, n), packing.END).astype(np.uint16) for n in [0, 1, 63, 64, 200, 5000] * 9]
    for ids in texts:
        kinds, begins, _ = language_model._windows(ids, kind, blank, spaced)
        assert kinds[:, 1:][begins[:, 1:]].tolist() == kind[ids].tolist()
    seen = 0
    for turn in range(language_model.ROUNDS):
        model = language_model.Attention(np.ones((language_model.CLASSES,) * 2), np.ones((language_model.CLASSES, 2)))
        batch = pa.record_batch({"ids": pa.array([ids.tobytes() for ids in texts], pa.binary())})
        seen += next(language_model._trained(model, kind, blank, spaced, turn, 2)(iter([batch]))).column("n")[-1].as_py()
    assert seen == sum(-(-len(ids) // 64) for ids in texts)


def test_attention_gradients_equal_differences_of_the_loss():
    draw = np.random.default_rng(0)
    model = language_model.Attention(draw.integers(0, 9, (language_model.CLASSES,) * 2), np.ones((language_model.CLASSES, 2)))
    model.load(draw.normal(0, 0.5, sum(w.size for w in model.weights.values())))
    kinds = draw.integers(0, language_model.CLASSES, (8, 65))
    kinds[0, :20] = -1
    begins = (kinds >= 0) & (draw.random(kinds.shape) < 0.7)
    begins[0, :21] = False

    def loss():
        logits, _ = model.forward(kinds[:, :-1], 64, begins[:, 1:], model.by_class())
        logits = logits.astype(float)
        return (np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(len(logits)), kinds[:, 1:][begins[:, 1:]]]).mean()
    for name, gradient in model.gradients(kinds, begins, begins).items():
        way, old = np.sign(gradient).astype(np.float32) * np.float32(1e-3), model.weights[name]
        ends = []
        for sign in (1, -1):
            model.weights[name] = old + sign * way
            ends.append(loss())
        model.weights[name] = old
        assert abs((ends[0] - ends[1]) / 2e-3 / np.abs(gradient).sum() - 1) < 0.03, name


def test_text_ends_count_though_other_words_are_more_frequent(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 1)
    row = language_model.score_texts(spark.createDataFrame([(1, "a a a b b", True)], "doc_id long, text string, train boolean")).first()
    assert (row.n_tokens, row.n_known) == (6, 6)
    assert abs(row.base_score - sum(math.log10((n + 0.5) / 8) for n in (3, 3, 3, 2, 2, 1))) < 1e-6
