"""Positions, hash trees, conversation repair and chat formatting against plain versions, on rows made up here."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from rxedges.llm import chat, merkle, ordered, turns
from rxedges.session import Workspace


@pytest.fixture
def spread(spark):
    """Small inputs in many tasks, so that groups cross their borders."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_positions_in_groups_over_many_tasks(spread):
    rng = random.Random(1)
    rows = [(g, k) for g, n in [("a", 900), ("b", 1), (None, 70), ("c", 200)] for k in range(n)]
    rng.shuffle(rows)
    got = ordered.numbered(spread.createDataFrame(rows, "g string, k long"), "g", [F.col("k")], Workspace(spread), "t").collect()
    assert len(got) == len(rows) and all(r.at == r.k for r in got)


def test_digests_follow_the_order(spread):
    rows = [("a", 2, "x", 1), ("a", 1, "é", 2), ("a", 3, None, None), ("b", 1, None, 5), (None, 1, "", 1), (None, 2, "z", 1)]
    got = ordered.digests(spread.createDataFrame(rows, "g string, k int, t string, n int"), "g", ["k"], ["t"], "\n", ("n",))
    assert {r.g: (r.t_sha256, r.t_chars, r.n) for r in got.collect()} == {
        "a": (sha("é\nx"), 3, 3), "b": (sha(""), 0, 5), None: (sha("\nz"), 2, 2)}


def plain_tree(digests):
    """The root and each leaf's siblings, level by level."""
    proofs, places, nodes = [[] for _ in digests], list(range(len(digests))), digests
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            run = at // 16 * 16
            proofs[leaf] += nodes[run:at] + nodes[at + 1:run + 16]
            places[leaf] = at // 16
        nodes = [sha("".join(nodes[a:a + 16])) for a in range(0, len(nodes), 16)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {"b": 2, None: 17}, {"a": 256, "b": 257, "c": 1, "é": 700} | {f"s{k}": 1 for k in range(20)}])
def test_hash_tree_against_a_plain_one(spread, sizes):
    rng = random.Random(2)
    rows = [(k, source, rng.choice([None, "", "aé", "X"])) for source, n in sizes.items() for k in range(n)]
    rng.shuffle(rows)
    table = spread.createDataFrame(rows, "id long, source string, text string")
    now = merkle.row_digest(["id", "source", F.lower("text")])
    got = merkle.manifest(table, "id", "source", ["id", "source", "text"], now, keep_proofs=True)
    checked = got.withColumn("again", merkle.folded("leaf", "proof")).collect()

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    groups = {s: sorted(r for r in rows if r[1] == s) for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    trees = {s: plain_tree([leaf(r) for r in found]) for s, found in groups.items()}
    root, above = plain_tree([t[0] for t in trees.values()])
    want = {leaf(r): (trees[s][0], root, sha("".join(trees[s][1][k] + above[g])), r[2] != "X")
            for g, (s, found) in enumerate(groups.items()) for k, r in enumerate(found)}
    assert len(checked) == len(rows)
    assert {r.leaf: (r.subroot, r.root, r.proof_sha256, r.verified) for r in checked} == want
    assert all(r.again == root and (r.folded_root == root) == r.verified for r in checked)


def test_hash_tree_of_no_rows_and_of_copies(spark):
    empty = spark.createDataFrame([], "id long, source string")
    assert merkle.manifest(empty, "id", "source", ["id"]).collect() == []
    same = spark.createDataFrame([(1, "a")] * 3 + [(None, None)], "id long, source string")
    assert [r.verified for r in merkle.manifest(same, "id", "source", ["id"]).collect()] == [True] * 4


PATTERN = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}


def plain_repair(conversation):
    """(cost, audit, roles and texts) by a search that tries the cheapest and least audit first."""
    seen, bad = set(), []
    for role, text in conversation:
        blank = not text.strip(" \t\n\v\f\r")
        bad.append("blank" if blank else "duplicate" if (role, text) in seen
                   else "truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, 0, ())], set()
    while queue:
        cost, audit, at, state, out = heapq.heappop(queue)
        if at == len(conversation) and state in (0, 3):
            return cost, audit, list(out), bad
        if (at, state) in done:
            continue
        done.add((at, state))
        fitting = "assistant" if state == 2 else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", at, PATTERN[state][fitting[0]], (*out, (fitting, ""))))
        if at < len(conversation):
            role, text = conversation[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, state, out))
            if bad[at] not in ("blank", "duplicate"):
                more = 5 if bad[at] else 0
                if role[:1] in PATTERN[state]:
                    heapq.heappush(queue, (cost + more, audit + "K", at + 1, PATTERN[state][role[0]], (*out, (role, text))))
                heapq.heappush(queue, (cost + more + 1, audit + "R", at + 1, PATTERN[state][fitting[0]], (*out, (fitting, text))))


@pytest.mark.parametrize("run", [3, 256])
def test_repair_against_a_plain_search(spread, monkeypatch, run):
    monkeypatch.setattr(turns, "RUN", run)
    rng = random.Random(run)
    chats = {c: [(rng.choice(["user", "assistant"] * 3 + ["system", "tool", ""]), rng.choice([f"t{k}.", f"t{k}.", f"t{k}", "same?", " \n", ""]))
                 for k in range(rng.choice([1, 2, 3, 5, 9, 14]))] for c in range(300)}
    table = spread.createDataFrame([(c, k, *t) for c, chat_ in chats.items() for k, t in enumerate(chat_)],
                                   "conv_id long, turn long, role string, text string")
    edited, report = turns.repair(table)
    after = {}
    for r in sorted(turns.repaired(edited).collect(), key=lambda r: (r.conv_id, r.at, r.step)):
        after.setdefault(r.conv_id, []).append((r.role, r.text))
    rows = {r.conv_id: r for r in report.collect()}
    assert len(rows) == len(chats)
    for c, chat_ in chats.items():
        cost, audit, out, bad = plain_repair(chat_)
        assert (rows[c].cost, rows[c].audit, after.get(c, [])) == (cost, audit, out), chat_
        assert [rows[c][f] for f in ("blank", "duplicate", "truncated")] == [bad.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(chat_, chat_[1:])]
        assert rows[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_repair_of_odd_rows(spark):
    rows = [(1, None, None, None, 0), (1, 5, "user", "Hi.", 0), (1, 8, "assistant", "Yes.", 0), (1, 8, "assistant", "Yes.", 0), (2, None, "user", "a", 0),
            (None, 1, "system", "b.", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at long")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.audit) for r in turns.repair(table)[1].collect()}
    assert got == {1: (2, 1, 1, "DKKD"), 2: (0, 0, 0, "D"), None: (0, 0, 0, "D")}
    assert all(t.count() == 0 for t in turns.repair(table.limit(0)))


def test_formatted_chats_read_back(spread):
    # Made-up turns, some with the marks of chat templates.
    rng = random.Random(5)
    words = ["a", "</s>", "<s>", "[INST]", "[\\/INST]", "\\", "<", "\n", "s>", "é", chat.MARK]
    chats = {c: [(rng.choice(["user", "assistant", "a\n<s>b", ""]), "".join(rng.choices(words, k=rng.randrange(6))))
                 for _ in range(n)] for c, n in enumerate([1, 2, 63, 64, 65, 66, 67, 130, *range(3, 30)])}
    table = spread.createDataFrame([(c, k, *t) for c, chat_ in chats.items() for k, t in enumerate(chat_)],
                                   "conv_id long, turn long, role string, text string")
    parts = chat.format_conversations(table)
    texts = {}
    for r in sorted(parts.collect(), key=lambda r: (r.conv_id, r.part)):
        assert r.rewrites == 0
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.text
    assert texts == {c: chat.marked_turns(chat_) for c, chat_ in chats.items()}
    assert {c: chat.read_marked_turns(t) for c, t in texts.items()} == chats
    loss = {}
    for r in sorted(chat.read_back(parts).collect(), key=lambda r: (r.conv_id, r.part)):
        loss[r.conv_id] = loss.get(r.conv_id, "") + r.loss
    assert loss == {c: "".join(t for role, t in chat_ if role == "assistant") for c, chat_ in chats.items()}


def test_template_that_rewrites_history():
    def forgetful(conversation):
        """Keeps what an assistant thought in its last turn only."""
        last = len(conversation) - 1
        return "".join(f"{role}: {text if k == last else text.split('|')[-1]}\n" for k, (role, text) in enumerate(conversation))
    made_up = [("user", "hi"), ("assistant", "hm|hello"), ("user", "bye"), ("assistant", "well|bye")]
    text, spans, rewrites = chat.rendered(forgetful, made_up, 0)
    assert text == forgetful(made_up) and rewrites == 1
    assert [s and text[s[2]:s[3]] for s in spans] == ["hi", None, "bye", "well|bye"]


def test_formatting_no_rows(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.read_back(chat.format_conversations(table)).count() == 0
