"""Requests sent as passages arrive: retries, a crash halfway, and the played-back log."""

import collections
import math

import pytest
from pyspark.sql import functions as F

import plain
from rxedges.operators.enrich import ReplayBackend, subject_key
from rxedges.plans import queries as Q
from rxedges.session import PUBLISHED_DIR_CONF
from rxedges.streaming import enrichment as SE


class CountingBackend:
    """Made-up model: request s fails s % 3 times (s = 9 always) and then echoes its text. Notes all it was sent."""

    def __init__(self, slices: float = math.inf):
        self.sent, self.slices = [], slices

    def reply(self, requests):
        if self.slices <= 0:
            raise RuntimeError("the client broke down")
        self.slices -= 1
        self.sent += [(int(r.subject), r.attempt) for r in requests.collect()]
        s = F.col("subject").cast("int")
        ok = (F.col("attempt") > s % 3) & (s != 9)
        return requests.select("request_key", F.when(ok, F.col("text")).alias("reply"), F.when(ok, "ok").otherwise("timeout").alias("status"))


def queue(spark, root, numbers):
    rows = [("indication_list", "FDA", str(k), "d", f"text {k}") for k in numbers]
    SE.add_passages(spark.createDataFrame(rows, "task string, source string, subject string, drug_name string, text string"), root)


def test_retries_and_restarts(spark, tmp_path):
    root = str(tmp_path / "stream")
    settings = {"attempts": 4, "wait": 0.1, "slice_size": 4, "every": "0 seconds"}
    queue(spark, root, range(12))
    broken = CountingBackend(slices=2)
    with pytest.raises(Exception, match="the client broke down"):
        SE.run_until_finished(spark, root, broken, **settings)
    assert 0 < len(broken.sent) < 12
    second = CountingBackend()
    first_results = {int(r.subject): (r.attempts, r.outcome, r.reply) for r in SE.run_until_finished(spark, root, second, **settings).collect()}
    assert first_results == {k: (4, "given_up", None) if k == 9 else (k % 3 + 1, "answered", f"text {k}") for k in range(12)}
    # Over both runs, every attempt was sent once, and none after an answer.
    assert collections.Counter(broken.sent + second.sent) == {(k, a): 1 for k, (n, *_) in first_results.items() for a in range(1, n + 1)}
    third = CountingBackend()
    queue(spark, root, range(10, 14))
    got = {int(r.subject): (r.attempts, r.outcome, r.reply) for r in SE.run_until_finished(spark, root, third, **settings).collect()}
    assert got == first_results | {12: (1, "answered", "text 12"), 13: (2, "answered", "text 13")}
    assert {k for k, _ in third.sent} == {12, 13}


def test_played_back_log(spark, small_dir, tmp_path):
    spark.conf.set(PUBLISHED_DIR_CONF, str(tmp_path))
    try:
        got = {(r.task, r.source, r.subject): (r.attempts, r.outcome, r.reply) for r in Q.enrichment_stream(spark, small_dir, wait=0.1).collect()}
    finally:
        spark.conf.unset(PUBLISHED_DIR_CONF)
    log = collections.defaultdict(list)
    replies = plain.load(small_dir, "model_replies").drop_duplicates("reply_id").sort_values(["requested_at", "reply_id"])
    for r in replies.itertuples():
        log[r.task, r.source, r.subject].append(r.reply if r.status == "ok" and not plain.isnull(r.reply) else None)
    want = {}
    for p in plain.passages(small_dir).itertuples():
        key = ("indication_list" if p.polarity == "indication" else "contraindication_list", p.source, p.passage_key)
        first = next((k for k, reply in enumerate(log[key][:5], 1) if reply is not None), None)
        want[key] = (first, "answered", log[key][first - 1]) if first else (5, "given_up", None)
    assert got == want


def test_log_is_numbered_once(spark):
    # Made-up replies: the first to every odd subject fails.
    log = spark.range(24).selectExpr(
        "id AS reply_id", "'indication_list' AS task", "'FDA' AS source", "CAST(id % 12 AS string) AS subject", "CONCAT('reply ', id) AS reply",
        "IF(id < 12 AND id % 2 = 1, 'timeout', 'ok') AS status", "timestamp_seconds(id) AS requested_at")
    backend = ReplayBackend(log.unionByName(log))
    asked = log.select("task", "source", "subject", F.when(F.col("reply_id") < 12, 1).otherwise(2).alias("attempt")).withColumn("request_key", subject_key())
    for part in (asked.where("subject < 5"), asked.where("subject >= 5"), asked.where("subject = 99")):
        replies = backend.reply(part)
        keys = {r.request_key: int(r.subject) for r in part.collect()}
        assert sorted((keys[r.request_key], r.reply, r.status) for r in replies.collect()) == sorted(
            (k, f"reply {k + at}", "timeout" if k % 2 and not at else "ok") for k in keys.values() for at in (0, 12))
        # A slice reads the numbered log; it doesn't order the whole log again.
        assert "Window" not in replies._jdf.queryExecution().toString()
