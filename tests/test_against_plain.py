"""The Spark jobs against plain-Python versions written from the same definitions."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import plain
from rxedges.plans import queries as Q
from rxedges.plans.pipeline import Pipeline


def rows(df, cols):
    return sorted(tuple(None if pd.isna(v) else v for v in r) for r in df.select(*cols).toPandas().itertuples(index=False))


@pytest.fixture(scope="module")
def pipe(spark, medium_dir):
    return Pipeline(spark, medium_dir)


def test_label_mining_matches_plain(pipe, medium_dir):
    got = pipe.labels.toPandas().set_index("path")
    want = plain.labels(medium_dir).set_index("path")
    assert set(got.index) == set(want.index)
    for col in ["set_id", "indications_text", "usage_text", "contraindications_text"]:
        g = got[col].where(got[col].notna(), None).to_dict()
        w = want[col].where(want[col].notna(), None).to_dict()
        assert g == w, col
    assert {p: list(v) for p, v in got.ingredients.items()} == {p: list(v) for p, v in want.ingredients.items()}


def test_passages_match_plain(pipe, medium_dir):
    cols = ["source", "polarity", "passage_key", "drug_name", "text"]
    assert rows(pipe.passages, cols) == sorted(plain.passages(medium_dir)[cols].itertuples(index=False, name=None))


def test_current_replies_match_plain(spark, medium_dir):
    got = Q.current_replies(spark, medium_dir).select("task", "source", "subject", "reply_id").toPandas()
    want = plain.current_replies(medium_dir)[["task", "source", "subject", "reply_id"]]
    assert sorted(got.itertuples(index=False, name=None)) == sorted(want.itertuples(index=False, name=None))


def test_indication_mentions_match_plain(pipe, medium_dir):
    cols = ["source", "passage_key", "item_no", "raw_item", "disease_name"]
    want = plain.mentions(medium_dir)[cols]
    assert rows(pipe.indication_mentions, cols) == sorted(want.itertuples(index=False, name=None))


def test_contraindication_mentions_match_plain(pipe, medium_dir):
    cols = ["passage_key", "item_no", "raw_item", "disease_name"]
    want = plain.mentions(medium_dir, "contraindication")[cols]
    assert rows(pipe.contraindication_mentions, cols) == sorted(want.itertuples(index=False, name=None))


def test_link_mentions_match_plain(pipe, medium_dir):
    link = plain.link_table(medium_dir)
    got = pipe.links.toPandas()
    for r in got.itertuples():
        hit_id, hit_label, cid, clabel, status = link(r.concept_type, r.name)
        assert (r.hit_id, r.canonical_id, r.status) == (hit_id, cid, status), r


def test_indication_list_matches_plain(pipe, medium_dir):
    cols = ["drug_id", "drug_label", "disease_id", "disease_label", "disease_name", "indications_text",
            "fda", "ema", "pmda"]
    want = plain.indication_list(medium_dir)[cols]
    assert rows(pipe.indication_list, cols) == sorted(
        tuple(None if pd.isna(v) else v for v in t) for t in want.itertuples(index=False, name=None))


def test_downfill_matches_plain(pipe, medium_dir):
    lst = pipe.indication_list.select("drug_id", "disease_id").toPandas()
    want = plain.downfill(lst, plain.hierarchy(medium_dir))
    got = {(r.drug_id, r.disease_id, r.inferred)
           for r in pipe.downfilled_indications.select("drug_id", "disease_id", "inferred").collect()}
    assert got == want
    assert pipe.downfilled_indications.count() == len(want)


def test_descendants_match_plain(spark, medium_dir, pipe):
    children = plain.hierarchy(medium_dir)
    got = Q.descendants(spark, medium_dir).toPandas()
    targets = pipe.target_disease_ids.toPandas().id
    want = {(t, n, d) for t in targets for n, d in plain.bfs(children, t).items()}
    assert set(got.itertuples(index=False, name=None)) == want


def test_ontology_depth_matches_plain(spark, medium_dir):
    children = plain.hierarchy(medium_dir)
    want = {("MONDO:0005000", 0)} | {(n, d) for n, d in plain.bfs(children, "MONDO:0005000").items()
                                     if n != "MONDO:0005000"}
    got = set(Q.ontology_depth(spark, medium_dir).toPandas().itertuples(index=False, name=None))
    assert got == want


def test_ontology_cycles_match_plain(spark, medium_dir):
    children = plain.hierarchy(medium_dir)
    nodes = set(children) | {c for cs in children.values() for c in cs}
    want = {(n, plain.bfs(children, n)[n]) for n in nodes if n in plain.bfs(children, n)}
    got = set(Q.ontology_cycles(spark, medium_dir).toPandas().itertuples(index=False, name=None))
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = Q.indication_list(spark, small_dir).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = Q.indication_list(spark, small_dir).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_rejects_plus_kept_cover_all_mentions(pipe):
    linked = pipe.linked_indication_mentions.count()
    assert pipe.indication_rejects.count() + pipe.surviving_indication_mentions.count() == linked
    assert linked == pipe.indication_mentions.count()


def test_first_source_flags_law(spark, medium_dir, pipe):
    first = Q.indication_list_first_source(spark, medium_dir).toPandas()
    full = pipe.indication_list.toPandas().set_index(["drug_id", "disease_id"])
    assert len(first) == len(full)
    for r in first.itertuples():
        flags = [r.fda, r.ema, r.pmda]
        assert sum(flags) == 1
        src = ["fda", "ema", "pmda"][flags.index(True)]
        assert full.loc[(r.drug_id, r.disease_id), src]


def test_polarity_counts_law(spark, small_dir, pipe):
    pc = {r.polarity: r for r in Q.polarity_counts(spark, small_dir).collect()}
    p = Pipeline(spark, small_dir)
    assert pc["indication"].asserted == p.indication_list.count()
    assert pc["contraindication"].asserted == p.contraindication_list.count()
    for r in pc.values():
        assert r.total == r.asserted + r.inferred


def test_three_way_regions_sum_to_union(spark, small_dir):
    df = Q.three_way_overlap(spark, small_dir).toPandas()
    assert len(df) == 14
    p = Pipeline(spark, small_dir)
    kg = p.tables.reference_pairs.where(F.col("kg").isin("kg_a", "kg_b")).select(F.col("drug").alias("d"))
    ours = p.indication_list.select(F.col("drug_id").alias("d"))
    assert df[df.level == "drug"]["items"].sum() == kg.unionByName(ours).distinct().count()


def test_contraindication_list_matches_plain(pipe, medium_dir):
    cols = ["drug_id", "drug_label", "disease_id", "disease_label", "active_ingredient", "contraindications_text",
            "disease_name", "is_allergen", "is_diagnostic_agent"]
    want = plain.contraindication_list(medium_dir)[cols]
    assert rows(pipe.contraindication_list, cols) == sorted(
        tuple(None if pd.isna(v) else v for v in t) for t in want.itertuples(index=False, name=None))


def test_archive_scan_statuses_match_plain(spark, medium_dir):
    files = plain.load(medium_dir, "label_files")
    want = {p: plain.mine(c)[0] for p, c in zip(files.path, files.content) if not plain.junk(p)}
    got = {r.path: r.status for r in Q.label_archive_scan(spark, medium_dir).select("path", "status").collect()}
    assert got == want


def test_downfill_with_path_matches_plain(spark, medium_dir, pipe):
    children = plain.hierarchy(medium_dir)
    nodes = plain.load(medium_dir, "disease_nodes")
    names = {i: (None if pd.isna(n) else n) for i, n in zip(nodes.id, nodes.name)}
    lst = pipe.indication_list.select("drug_id", "disease_id").collect()
    want = sorted((r.drug_id, r.disease_id, reached, chain)
                  for r in lst for reached, chain in plain.paths_from(children, names, r.disease_id))
    got = sorted((r.drug_id, r.seed_id, r.reached_id, r.path_labels)
                 for r in Q.downfill_with_path(spark, medium_dir).collect())
    assert got == want


def test_linking_ambiguity_matches_plain(spark, medium_dir, pipe):
    syn = plain.load(medium_dir, "concept_synonyms")
    eq = dict(zip(*[plain.load(medium_dir, "concept_equivalents")[c] for c in ("curie", "canonical_id")]))
    by_form = {}
    for r in syn.itertuples():
        f = plain.nf(r.synonym)
        if f:
            by_form.setdefault((r.concept_type, f), set()).add(eq.get(r.curie, r.curie))
    link = plain.link_table(medium_dir)
    want = {}
    for r in pipe.names.collect():
        ids = by_form.get((r.concept_type, plain.nf(r.name)), set())
        if len(ids) >= 2:
            want[(r.concept_type, r.name)] = (sorted(ids), link(r.concept_type, r.name)[2])
    got = {(r.concept_type, r.name): (list(r.canonical_ids), r.chosen_id)
           for r in Q.linking_ambiguity(spark, medium_dir).collect()}
    assert got == want


def test_combine_evidence_matches_plain(spark, medium_dir):
    link = plain.link_table(medium_dir)
    overrides = {}
    for r in plain.load(medium_dir, "drug_overrides").sort_values("row_no").itertuples():
        overrides[(r.source, r.name)] = None if plain.isnull(r.curie) else r.curie
    rank = {"FDA": 0, "EMA": 1, "PMDA": 2}
    pairs = {}
    for r in plain.mentions(medium_dir).itertuples():
        dis = link("disease", r.disease_name)[2]
        drug = link("drug", r.drug_name)[2]
        if r.source in ("EMA", "PMDA") and (r.source, r.drug_name) in overrides:
            drug = overrides[(r.source, r.drug_name)]
        if drug is None or dis is None:
            continue
        pairs.setdefault((drug, dis), []).append(((rank[r.source], r.passage_key, r.item_no), r))

    def joined(values):
        seen = []
        for v in values:
            if v is not None and v not in seen:
                seen.append(v)
        return "; ".join(seen) if seen else None

    want = {}
    for key, ms in pairs.items():
        ms = [m for _, m in sorted(ms, key=lambda x: x[0])]
        want[key] = (joined(m.drug_name for m in ms), joined(m.disease_name for m in ms),
                     joined(m.text for m in ms), len(ms))
    got = {(r.drug_id, r.disease_id): (r.drug_names, r.disease_names, r.texts, r.mentions)
           for r in Q.combine_evidence(spark, medium_dir).collect()}
    assert got == want


def test_unlinked_mentions_match_plain(spark, medium_dir):
    link = plain.link_table(medium_dir)
    ind = plain.mentions(medium_dir)
    con = plain.mentions(medium_dir, "contraindication")
    usage = {}
    for frame in (ind, con):
        for r in frame.itertuples():
            for ctype, name in (("disease", r.disease_name), ("drug", r.drug_name)):
                usage.setdefault((ctype, name), []).append(r.source)
    names = {("disease", n) for n in set(ind.disease_name) | set(con.disease_name)}
    names |= {("drug", n) for n in plain.passages(medium_dir).drug_name.dropna()}
    want = {}
    for ctype, name in names:
        status = link(ctype, name)[4]
        if status != "ok":
            used = usage.get((ctype, name), [])
            want[(ctype, name)] = (status, len(used), sorted(set(used)))
    got = {(r.concept_type, r.name): (r.status, r.mentions, list(r.sources))
           for r in Q.unlinked_mentions(spark, medium_dir).collect()}
    assert got == want


def test_pending_requests_match_plain(spark, medium_dir):
    pas = plain.passages(medium_dir)
    needed = {}
    for r in pas.itertuples():
        if r.polarity == "indication":
            needed[("indication_list", r.source, r.passage_key)] = r.drug_name
        elif r.source == "FDA":
            needed[("contraindication_list", r.source, r.passage_key)] = r.drug_name
    for name in set(pas[pas.source == "FDA"].drug_name):
        for task in ("allergen_tag", "diagnostic_tag"):
            needed[(task, "FDA", name)] = name
    cur = plain.current_replies(medium_dir)
    done = set(zip(cur.task, cur.source, cur.subject))
    log = plain.load(medium_dir, "model_replies")
    want = {}
    for key, drug in needed.items():
        if key in done:
            continue
        rows = log[(log.task == key[0]) & (log.source == key[1]) & (log.subject == key[2])]
        last = rows.sort_values(["requested_at", "reply_id"]).status.iloc[-1] if len(rows) else None
        want[key] = (drug, rows.reply_id.nunique(), last)
    got = {(r.task, r.source, r.subject): (r.drug_name, r.attempts, r.last_status)
           for r in Q.pending_model_requests(spark, medium_dir).collect()}
    assert got == want


def test_latest_versions_and_history_match_plain(spark, medium_dir, pipe):
    lab = plain.labels(medium_dir)
    times = dict(zip(*[plain.load(medium_dir, "label_files")[c] for c in ("path", "modification_time")]))
    best = {}
    for r in lab.itertuples():
        if plain.isnull(r.set_id):
            continue
        v = None if r.version is None or r.version != r.version else int(r.version)
        key = (v is None, -(v or 0), -times[r.path].value, r.path)
        if r.set_id not in best or key < best[r.set_id][0]:
            best[r.set_id] = (key, v, r.path)
    got = {r.set_id: (r.version, r.path) for r in Q.label_latest_versions(spark, medium_dir).collect()}
    assert got == {s: (v, p) for s, (_, v, p) in best.items()}

    versions = {}
    for r in lab.itertuples():
        if plain.isnull(r.set_id) or r.version is None or r.version != r.version:
            continue
        versions.setdefault((r.set_id, int(r.version)), []).append((r.path, r.indications_text))
    want = {}
    for (s, v), rows in versions.items():
        lower = [w for (t, w) in versions if t == s and w < v]
        text = min(rows)[1]
        changed = None if not lower else text != min(versions[(s, max(lower))])[1]
        want[(s, v)] = (len(rows), changed)
    got = {(r.set_id, r.version): (r.paths, r.indications_changed)
           for r in Q.label_version_history(spark, medium_dir).collect()}
    assert got == want


def test_coverage_reports_match_plain(spark, medium_dir):
    ind = plain.indication_list(medium_dir)
    con = plain.contraindication_list(medium_dir)
    ours = set(zip(ind.drug_id, ind.disease_id))
    eq = dict(zip(*[plain.load(medium_dir, "concept_equivalents")[c] for c in ("curie", "canonical_id")]))
    ref = plain.load(medium_dir, "reference_pairs")
    want = {}
    for kg, g in ref.groupby("kg"):
        mapped = {(eq.get(d, d), eq.get(s, s)) for d, s in zip(g.drug, g.disease)}
        want[kg] = (len(mapped), len(mapped & ours), len(ours - mapped))
    got = {r.kg: (r.kg_pairs, r.shared, r.ours_only) for r in Q.reference_coverage_by_kg(spark, medium_dir).collect()}
    assert got == want

    labels = {v for v in list(ind.drug_label) + list(con.drug_label) if not plain.isnull(v)}
    t = plain.load(medium_dir, "target_entities")
    theirs = {v for v in t[t.entity_type == "drug"].label if not plain.isnull(v)}
    want = {x: "both" if x in labels and x in theirs else "ours_only" if x in labels else "list_only"
            for x in labels | theirs}
    got = {r.label: r.region for r in Q.drug_list_overlap(spark, medium_dir).collect()}
    assert got == want
