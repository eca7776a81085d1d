"""Language, quality, repeated lines, personal data, packing, pieces and archives on small made-up rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxedges.llm import language, lines, packing, pieces, pii, quality, warc
from rxedges.llm.sampling import held_out

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def read(spark, folder, table):
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def test_language_on_held_out_documents(spark, medium_dir):
    docs = read(spark, medium_dir, "documents")
    model = language.train(docs.where(~held_out()))
    rows = language.identify(docs.where(held_out()), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 < r.score <= 1 for r in rows)
    # Frozen predictions are probabilities: over all next bytes they sum to one.
    sums = np.exp2(-model.bits.reshape(-1, model.n_symbols, len(model.languages))).sum(1)
    assert np.allclose(sums, 1, atol=1e-3)


def test_language_code_length_is_a_sum_over_bytes(spark):
    docs = spark.createDataFrame([(1, "abab abab", "x"), (2, "cdcd cdcd", "y")], "doc_id long, text string, lang string")
    model = language.train(docs)
    def bits(text):
        data = np.frombuffer((language.PAD + text).encode(), np.uint8)
        return model.code_lengths(data, np.array([0, len(data)]))[0]
    symbols = [int(model.symbol[b]) for b in (language.PAD + "abcd").encode()]
    n = model.n_symbols
    want = sum(model.bits[model.state[(a * n + b) * n + c] * n + d] for a, b, c, d in
               zip(symbols, symbols[1:], symbols[2:], symbols[3:]))
    assert np.allclose(bits("abcd"), want, atol=1e-4)
    odd = spark.createDataFrame([(1, None, 1), (2, "", 2), (3, "12 !", 3), (4, "abab", 4)], "doc_id long, text string, score int")
    assert [r.lang_pred for r in language.identify(odd, model).orderBy("doc_id").collect()] == ["und"] * 3 + ["x"]
    kept = language.keep_identified(odd, model)
    assert [tuple(r) for r in kept.collect()] == [(4, "abab", 4)]


def test_frequent_language_leaves_room_for_a_rare_one(spark):
    rows = [(k, "abab abab", "x") for k in range(50)] + [(99, "cdcd cdcd", "y")]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_grams=4)
    data = np.frombuffer((language.PAD + "cdcdcdcd").encode(), np.uint8)
    x, y = model.code_lengths(data, np.array([0, len(data)]))[0]
    assert y < x and y < 8 * np.log2(model.n_symbols) - 1


def test_contexts_of_a_rare_language_stay_in_a_full_table():
    rng = np.random.default_rng(2)
    often = np.unique((1 << 32) | rng.integers(10, 210, (20_000, 4)) @ np.array([1 << 24, 1 << 16, 1 << 8, 1]))
    rare = (2 << 32) | np.array([0x01020304, 0x05020306])
    model = language.compile_model(["x", "y"], np.r_[often, rare], np.r_[np.full(len(often), 100.0), 1, 1], table_mb=1)
    a, b, c, d = (int(model.symbol[k]) for k in (1, 2, 3, 4))
    n = model.n_symbols
    # Three bytes tell the next one; after the last two alone it would cost two bits.
    assert np.isclose(model.bits[model.state[(a * n + b) * n + c] * n + d][1], 1)


def test_quality_on_held_out_documents(spark, medium_dir):
    featured = quality.with_features(read(spark, medium_dir, "documents"))
    labels = read(spark, medium_dir, "labels")
    model = quality.train(featured.where(~held_out()), labels)
    rows = quality.score(featured.where(held_out()), model).join(labels, "doc_id").collect()
    assert np.mean([(r.score >= 0.7) == (r.quality == 1) for r in rows]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 100_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score(quality.with_features(odd), model).collect())


def without_later_runs(rows, words):
    """Every run of at least ``words`` words that occurs at an earlier place loses its lines."""
    seen, out = set(), {}
    for doc, text in sorted(rows):
        parts = text.split("\n")
        cut = set()
        for a in range(len(parts)):
            for b in range(a + 1, len(parts) + 1):
                run = tuple(parts[a:b])
                if sum(len(x.split()) for x in run) >= words:
                    cut |= set(range(a, b)) if run in seen else set()
                    seen.add(run)
        out[doc] = "\n".join(x for k, x in enumerate(parts) if k not in cut)
    return out


def test_repeated_line_runs(spark):
    rng = random.Random(3)
    pool = ["a b c d", "e f", "g", "", "h i j k l m", "n o p", "q r s t u"]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 14)))) for i in range(120)]
    docs = spark.createDataFrame([(i, t, "keep") for i, t in rows], "doc_id long, text string, cuts string")
    got = lines.remove_later_copies(docs, 8)
    assert {r.doc_id: r.text for r in got.collect()} == without_later_runs(rows, 8)
    assert got.columns == ["doc_id", "text", "cuts", "lines_removed"]


def test_repeated_lines_on_odd_rows(spark):
    long = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(1, long), (1, long), (2, f"new\n{long}\nend"), (3, None), (4, ""), (None, long)],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text, r.lines_removed) for r in lines.remove_later_copies(docs).where("text is not null").collect())
    assert got == [(0, long, 0), (1, "", 1), (1, "", 1), (2, "new\nend", 1), (4, "", 0)]
    assert lines.remove_later_copies(docs.limit(0)).count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, match):
        digits = [int(c) for c in match if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            doubled = [d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if valid(k, m.group())]


def test_personal_data(spark):
    # All addresses, numbers and credentials here are made up for the test.
    rng = random.Random(2)
    rows = ["".join(rng.choice("a1@.-+ ()4%b@é2\n") for _ in range(60)) for _ in range(800)]
    rows += [None, "", "4111 1111 1111 1111 or 4111-1111-1111-1112, +1 (222) 333-4444, 1.2.3.4.5.6.7.8 256.1.1.1 😀a@b.c_d@e.f",
             "1" * 20_000 + "a" * 20_000]
    rows += [f"the password={k:02d}ab56cd78ef90ab12 x" for k in range(30)] + [f"on 2020-01-{k:02d}/2021-01-01 we" for k in range(30)]
    docs = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")
    found = {r.doc_id: r for r in pii.find(docs).collect()}
    for k, text in enumerate(rows):
        assert [tuple(s) for s in found[k].base] == plain_spans(text), text
        secrets = [s for s in found[k].spans if s.kind == "secret"]
        assert len(secrets) == int("password=" in (text or ""))
    masked = {r.doc_id: r.text for r in pii.mask(docs).collect()}
    assert masked[802] == "[card] or 4111-1111-1111-1112, [phone], [ip].[ip] 256.1.1.1 😀[email][email]"
    assert masked[804] == "the password=[secret] x" and masked[800] is None
    assert pii.find(docs.limit(0)).count() == 0


def test_packing(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(path)
    rng = random.Random(4)
    texts = ["word " * rng.randint(0, 90) + "é  x\t\n<|endoftext|>!" * rng.randint(0, 3) for _ in range(150)] + [None, ""]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = packing.pack(docs, path, capacity=64).collect()
    for doc, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert all(r.length == 64 for r in own[1:]) and sum(r.length for r in own) == len(ids)
        assert all(zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    bins = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == bins.get(r.sequence_id, 0)
        bins[r.sequence_id] = r.offset + r.length
    assert max(bins.values()) <= 64 and len(bins) <= 1 + sum(bins.values()) // 62
    assert packing.pack(docs.limit(0), path).count() == 0


def test_plan_uses_every_piece():
    rng = random.Random(6)
    counts = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(40)}
    used = dict.fromkeys(counts, 0)
    for times, chosen in packing.plan_bins(counts, 100):
        assert sum(n * k for n, k in chosen.items()) <= 100
        for n, k in chosen.items():
            used[n] += times * k
    assert used == counts


def test_pieces_follow_the_best_path(spark, tmp_path):
    import sentencepiece
    pb = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    scores = {i: s for _, i, s in pieces.load_pieces(path).pieces}
    model = pb.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # the same pieces, split by the best path instead of merges
    for i, piece in enumerate(model.pieces):
        piece.score = scores.get(i, 0.0)
    (tmp_path / "best_path.model").write_bytes(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "best_path.model"))
    table = pieces.load_pieces(str(tmp_path / "best_path.model"), ranked=False)
    texts = ["Hello  world ", " lead", "a\nb\tc", "é Ａ😀𝄞 x²3.", "", None, "international " * 40, "ab" * 300]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for r in pieces.decode(pieces.encode(docs, table), table).collect():
        assert r.text == (texts[r.doc_id] or "")
        got, want = (sum(scores.get(i, 0.0) for i in ids) for ids in (r.ids, library.encode(texts[r.doc_id] or "")))
        assert got == pytest.approx(want, abs=1e-3)


def test_texts_are_encoded_where_they_are_read(spark):
    table = pieces.load_pieces(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    # Made-up texts for more than one slice, with a long word, and every row twice.
    texts = [None, "", "x" * 20_000, *(f"word{i} Other{i % 7}, same" for i in range(pieces.SLICE))]
    rows = [*enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = pieces.decode(pieces.encode(docs, table), table)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.doc_id, r.text) for r in found.collect()) == sorted((i, t or "") for i, t in rows)


def test_archives_round_trip(spark, tmp_path):
    # Made-up pages; one holds the marks of a record inside its payload.
    same, forged = "<p>" + "same " * 40, "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5
    rows = [(3, "http://a", same), (1, "http://b\r\nX: y", same), (2, None, same), (4, "u", "short"), (5, "u", "short"),
            (6, "u", None), (7, "u", ""), (8, "u", forged), (9, "u", "é" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    records = warc.restore_revisits(warc.read_archives(spark, str(tmp_path / "archives"), payloads=True)).collect()
    assert {r.page_id: bytes(r.payload).decode() for r in records} == {i: h or "" for i, _, h in rows}
    assert {r.page_id: r.refers_to for r in records if r.record_type == "revisit"} == {2: 1, 3: 1}
    assert all(r.payload_bytes == len(r.payload) for r in records)
