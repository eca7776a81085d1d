"""Merges and reports over the lists, against plain Python over the same mentions and lists."""

import collections

import pytest

import plain
from rxedges.operators import edges as E
from rxedges.operators import linking as LK
from rxedges.operators import reports as RP
from rxedges.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def pipe(spark, small_dir):
    return Pipeline(spark, small_dir)


@pytest.fixture(scope="module")
def mentions(pipe):
    """Linked indication mentions in the order in which lists take them."""
    rank = {"FDA": 0, "EMA": 1, "PMDA": 2}
    return sorted(pipe.surviving_indication_mentions.collect(), key=lambda m: (rank[m.source], m.passage_key, m.item_no))


@pytest.fixture(scope="module")
def listed(pipe):
    return pipe.indication_list.collect()


@pytest.fixture(scope="module")
def downfilled(pipe):
    return pipe.downfilled_indications.collect()


def grouped(rows, key):
    out = collections.defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def pair(r):
    return r.drug_id, r.disease_id


def test_names_of_a_pair_are_rolled_up(pipe, mentions):
    def first(rows, field):
        return next((r[field] for r in rows if r[field] is not None), None)

    got = {pair(r): tuple(r)[2:] for r in E.rollup_edge_names(pipe.surviving_indication_mentions).collect()}
    assert got == {key: (first(rows, "drug_label"), first(rows, "disease_label"),
                         sorted({r.drug_name.translate({ord(c): None for c in "{}'"}) for r in rows}),
                         sorted({r.disease_name for r in rows})) for key, rows in grouped(mentions, pair).items()}


def test_sources_merge_on_ids_and_labels(pipe, mentions):
    texts = {(r.source, r.passage_key): r.text for r in pipe.indication_texts.collect()}
    want = collections.defaultdict(dict)
    for (source, *_), rows in grouped(mentions, lambda r: (r.source, *pair(r))).items():
        r = rows[0]
        want[r.drug_id, r.drug_label, r.disease_id, r.disease_label][source] = texts[source, r.passage_key]
    got = E.outer_merge_sources(pipe.surviving_indication_mentions, pipe.indication_texts).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == {
        key: tuple(found.get(s) for s in ("EMA", "PMDA", "FDA")) for key, found in want.items()}


def test_pairs_resolve_on_both_sides(pipe):
    links = {(r.concept_type, r.name): r for r in pipe.links.collect()}
    want = set()
    for polarity, frame in (("indication", pipe.indication_mentions), ("contraindication", pipe.contraindication_mentions)):
        for m in frame.collect():
            drug, disease = links["drug", m.drug_name], links["disease", m.disease_name]
            if polarity == "contraindication" or disease.status == "ok":
                want.add((polarity, m["source"] if polarity == "indication" else "FDA", m.passage_key, m.item_no,
                          drug.canonical_id, disease.canonical_id, drug.status, disease.status))
    rows = LK.resolve_pairs(pipe.indication_mentions, pipe.contraindication_mentions, pipe.links).collect()
    assert len(rows) == len(want) and want == {
        (r.polarity, r.source, r.passage_key, r.item_no, r.drug_id, r.disease_id, r.drug_status, r.disease_status) for r in rows}


def test_stage_yield_counts_every_row_once(pipe):
    rows = RP.stage_yield(pipe.tables.label_files, pipe.parsed_labels, pipe.labels, pipe.passages, pipe.current_replies,
                          pipe.links).collect()
    totals = collections.Counter()
    for r in rows:
        totals[r.stage] += r.rows
    paths = [r.path for r in pipe.tables.label_files.select("path").collect()]
    counts = collections.Counter({(r.stage, r.status): r.rows for r in rows})
    assert totals["archive"] == len(paths) and counts["archive", "skipped"] == sum(map(plain.junk, paths))
    assert totals["indication_section"] == totals["contraindication_section"] == counts["archive", "ok"]
    assert totals["reply"] == pipe.passages.count()
    assert totals["link_disease"] + totals["link_drug"] == pipe.links.count()


def test_union_and_agreement(pipe, listed):
    contra = pipe.contraindication_list.collect()
    union = E.ground_truth_union(pipe.indication_list, pipe.contraindication_list).collect()
    assert sorted((*pair(r), r.indication, r.contraindication, r.source_text) for r in union) == sorted(
        [(*pair(r), True, False, r.indications_text) for r in listed] +
        [(*pair(r), False, True, r.contraindications_text) for r in contra])
    by_flags = grouped(listed, lambda r: (r.fda, r.ema, r.pmda))
    assert {tuple(r) for r in RP.regulator_agreement(pipe.indication_list).collect()} == {
        (*flags, len(rows), len({r.drug_id for r in rows})) for flags, rows in by_flags.items()}


def test_sufficiency_names_the_lost_words(pipe, listed):
    def lost(r):
        return None if r.disease_label is None else sorted(set(plain.toks(r.disease_name)) - set(plain.toks(r.disease_label)))

    got = {pair(r): (r.sufficient, r.missing_tokens) for r in RP.ontology_sufficiency(pipe.indication_list).collect()}
    assert got == {pair(r): (None if lost(r) is None else not lost(r), lost(r)) for r in listed}


def test_coverage_of_targets_and_other_graphs(pipe, listed, downfilled):
    known = {(r.drug, r.disease) for r in pipe.tables.reference_pairs.where("kg = 'kg_a'").collect()}
    novel = RP.novel_edges(pipe.indication_list, pipe.tables.reference_pairs).collect()
    assert sorted(map(tuple, novel)) == sorted({pair(r) for r in listed} - known)
    targets = {r.curie for r in pipe.tables.target_entities.where("entity_type = 'disease' and curie is not null").collect()}
    uncovered = RP.uncovered_diseases(pipe.tables.target_entities, pipe.downfilled_indications).collect()
    assert sorted(r.disease_id for r in uncovered) == sorted(targets - {r.disease_id for r in downfilled})
    flagged = RP.flag_in_disease_list(pipe.downfilled_indications, pipe.tables.target_entities).collect()
    assert sorted(map(tuple, flagged)) == sorted((*pair(r), r.inferred, r.disease_id in targets) for r in downfilled)


def test_profiles_of_drugs_and_diseases(pipe, downfilled):
    diseases = {r.disease_id: (r.direct, r.total) for r in RP.disease_drug_counts(pipe.downfilled_indications).collect()}
    assert diseases == {d: (len({r.drug_id for r in rows if not r.inferred}), len({r.drug_id for r in rows}))
                        for d, rows in grouped(downfilled, lambda r: r.disease_id).items()}
    drugs = {r.drug_id: (r.asserted, r.inferred, r.regulators) for r in RP.drug_indication_profile(pipe.downfilled_indications).collect()}
    assert drugs == {d: (sum(not r.inferred for r in rows), sum(r.inferred for r in rows),
                         sum(any(r[flag] for r in rows) for flag in ("fda", "ema", "pmda")))
                     for d, rows in grouped(downfilled, lambda r: r.drug_id).items()}


def test_most_frequent_mentions_and_slices(pipe, listed):
    names = grouped([m for m in pipe.indication_mentions.collect() if m.disease_name.strip()], lambda m: m.disease_name)
    ranked = sorted(names, key=lambda n: (-len(names[n]), n))[:20]
    assert [tuple(r) for r in RP.mention_frequency_topk(pipe.indication_mentions, 20).orderBy("rank").collect()] == [
        (k, n, len(names[n]), len({(m.source, m.passage_key) for m in names[n]})) for k, n in enumerate(ranked, 1)]
    page = [(r.pos, *pair(r)) for r in RP.trial_slice(pipe.indication_list, 5, 10).orderBy("pos").collect()]
    assert page == [(k + 1, *key) for k, key in list(enumerate(sorted(map(pair, listed))))[5:15]]
