"""The corpus jobs and the pipeline over whole tables against plain versions, and on empty and odd tables."""

import gzip
import hashlib
import os
import re
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from rxedges.llm import language, pii, queries, simhash, warc

TABLES = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
          "embeddings": "vec_id long, label string, embedding array<float>", "pages": "page_id long, url string, html string"}


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def rule_spans(text):
    return [(kind, m.start(), m.end()) for kind, (pattern, valid) in RULES.items() for m in re.finditer(pattern, text or "") if valid(m[0])]


def test_personal_data(spark, medium_dir):
    docs = {r.doc_id: r.text for r in table(spark, medium_dir, "documents").collect()}
    got = queries.document_personal_data(spark, medium_dir).collect()
    assert len(got) == len(docs)
    for r in got:
        spans = rule_spans(docs[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in RULES]
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_many_spans_in_one_text(spark):
    # Made-up addresses and numbers, among letters of two and four bytes.
    text = "é😀 ".join(f"a{k}@b.com {k} 10.0.0.{k % 300}" for k in range(3000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = pii.find(docs).first()
    assert [tuple(s) for s in found.base] == rule_spans(text) and len(found.base) > 5000
    want, at = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in found.spans):
        if start >= at:
            want += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    assert pii.mask(docs).first().text == "".join(want) + text[at:]


def test_nearest_vectors(spark, medium_dir):
    vectors = {r.vec_id: np.floor(1024 * np.array(r.embedding, np.float64)) for r in table(spark, medium_dir, "embeddings").collect()}
    ids = np.array(sorted(vectors))
    values = np.stack([vectors[i] for i in ids]).astype(np.int64)
    want = {}
    for query in ids[ids % 100 == 0]:
        scores = values @ vectors[query].astype(np.int64)
        ranked = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:10]
        want |= {(query, rank): (ids[k], scores[k]) for rank, k in enumerate(ranked, 1)}
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in queries.nearest_vectors(spark, medium_dir).collect()} == want


def test_packed_sequences(spark, small_dir):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    tokenizer.encode_special_tokens = True
    docs = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in table(spark, small_dir, "documents").collect()}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, small_dir).collect():
        ids = docs[r.doc_id][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) and r.length == len(ids)
        pieces[r.doc_id].append((r.piece, r.start, r.length))
        places[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == docs.keys()
    for doc_id, found in pieces.items():
        starts = [start for _, start, _ in sorted(found)] + [len(docs[doc_id])]
        assert starts[0] == 0 and all(b - a == n for a, b, (*_, n) in zip(starts, starts[1:], sorted(found)))
        assert len(found) == -(-len(docs[doc_id]) // 2048)
    for found in places.values():
        ends = np.cumsum([n for _, n in sorted(found)])
        assert [a for a, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_archived_pages(spark, small_dir):
    pages = {r.page_id: (r.html or "").encode() for r in table(spark, small_dir, "pages").collect()}
    first = {}
    for page_id in sorted(pages):
        first.setdefault(pages[page_id], page_id)
    for r in queries.archived_pages(spark, small_dir).collect():
        payload = pages.pop(r.page_id)
        again = len(payload) >= 100 and first[payload] != r.page_id
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (
            len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[payload] if again else None)
    assert not pages


def test_archive_of_another_writer(spark, tmp_path):
    # A made-up record as common crawlers write them.
    body = b"HTTP/1.1 200 OK\r\n\r\n<p>hi</p>"
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1b2c>\r\nWARC-Target-URI: http://a\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record) * 2)
    got = warc.read_archives(spark, str(tmp_path), payloads=True).collect()
    assert [(r.page_id, r.url, bytes(r.payload)) for r in got] == [(None, "http://a", b"<p>hi</p>")] * 2


@pytest.fixture
def empty_dir(spark, tmp_path):
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_empty_tables(spark, empty_dir):
    for job in (queries.document_languages, queries.document_quality, queries.document_personal_data, queries.packed_sequences,
                queries.archived_pages, queries.documents_without_repeated_lines, queries.near_duplicate_documents, corpus_pipeline.run):
        assert job(spark, empty_dir).count() == 0, job


def test_documents_without_labels(spark, empty_dir, tmp_path):
    rows = [(1, "good text", None, "a", 9), (2, "12", None, "a", 2), (3, None, None, None, None)]
    spark.createDataFrame(rows, TABLES["documents"]).write.mode("append").parquet(f"{empty_dir}/documents.parquet")
    assert {(r.doc_id, r.lang_pred, r.score) for r in queries.document_languages(spark, empty_dir).collect()} == {(k, "und", 0.0) for k in (1, 2, 3)}
    assert {(r.doc_id, r.score) for r in queries.document_quality(spark, empty_dir).collect()} == {(k, 0.5) for k in (1, 2, 3)}
    assert {r.doc_id for r in corpus_pipeline.run(spark, empty_dir).collect()} == {1}


def test_stages_keep_columns_with_clashing_names(spark):
    names = ["lines_removed", "kept_id", "kept_mark", "fingerprint", "__fingerprint", "language", "score", "candidates", "spans", "by_start"]
    run = "\n".join(f"{k} repeated words of a long passage that two documents share" for k in range(9))
    texts = [f"first\n{run}", f"second document with more of its own to say\n{run}", "mail me at a@b.com", "mail me at a@b.com", None]
    docs = spark.createDataFrame([(k if k < 3 else None, t, "en", "s", len(t or "")) for k, t in enumerate(texts)], TABLES["documents"])
    docs = docs.withColumns({n: F.lit(n) for n in names})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == [*[f.split()[0] for f in TABLES["documents"].split(", ")], *names], name
        assert all(r[n] == n for r in docs.collect() for n in names), name
    left = {r.text for r in docs.collect()}
    assert left == {f"first\n{run}", "second document with more of its own to say", "mail me at [email]"}


def test_near_copies_with_an_odd_column(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 7), (2, "a b c d e f", 8), (3, "other words here", 9)], "doc_id long, text string, kept_id long")
    assert {tuple(r) for r in simhash.keep_one_per_group(docs).collect()} == {(1, "a b c d e f", 7), (3, "other words here", 9)}


def test_a_model_without_languages_keeps_texts_with_letters(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, "1", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in language.keep_identified(docs, language.train(docs)).collect()] == [1]
