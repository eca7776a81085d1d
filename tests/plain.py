"""Plain-Python versions of the jobs, written straight from their definitions.

They run on one machine over small tables and serve only as a brute-force
yardstick for the Spark jobs in the tests.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections import defaultdict, deque
from xml.etree import ElementTree

import pandas as pd

NS = "{urn:hl7-org:v3}"
STOP = {"LLM EXTRACTION ERROR", "None ", "None", "", "none", "ERROR"}
MISSING = {"", "#N/A", "#N/A N/A", "#NA", "<NA>", "N/A", "n/a", "NA", "NULL", "null", "NaN", "-NaN", "nan",
           "-nan", "None"}


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def isnull(v) -> bool:
    return v is None or (isinstance(v, float) and v != v)


def clean(s: str) -> str:
    return re.sub(r"[^a-z0-9 ]", "", s.lower())


def nf(s) -> str:
    if isnull(s):
        return ""
    return re.sub(" +", " ", clean(s)).strip(" ")


def toks(s) -> list[str]:
    f = nf(s)
    return f.split(" ") if f else []


# ---- labels ----------------------------------------------------------------------------

def junk(path: str) -> bool:
    name = path.rsplit("/", 1)[-1]
    return name.startswith("._") or name.startswith("~$") or not name.endswith(".zip")


def mine(content: bytes):
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        names = z.namelist()
    except Exception:
        return "bad_archive", None
    xs = [n for n in names if n.endswith(".xml")]
    if not xs:
        return "no_xml", None
    try:
        raw = z.read(xs[-1])
    except Exception:
        return "bad_archive", None
    try:
        raw.decode("utf-8")
        root = ElementTree.fromstring(raw)
    except Exception:
        return "bad_xml", None
    out = {}
    e = root.find(NS + "setId")
    out["set_id"] = None if e is None else e.get("root")
    e = root.find(NS + "versionNumber")
    try:
        out["version"] = int(e.get("value"))
    except Exception:
        out["version"] = None
    names = set()
    for am in root.iter(NS + "activeMoiety"):
        for n in am.findall(NS + "name"):
            names.add("".join(n.itertext()).strip().upper())
    out["ingredients"] = sorted(names)
    for key, code in (("indications_text", "34067-9"), ("usage_text", "34068-7"),
                      ("contraindications_text", "34070-3")):
        val = None
        for sec in root.iter(NS + "section"):
            codes = list(sec.iter(NS + "code"))
            if codes and codes[0].get("code") == code:
                texts = list(sec.iter(NS + "text"))
                val = "" if not texts else " ".join(" ".join(texts[0].itertext()).split())
                break
        out[key] = val
    return "ok", out


def labels(data_dir: str) -> pd.DataFrame:
    files = load(data_dir, "label_files")
    rows = []
    for path, content in zip(files.path, files.content):
        if junk(path):
            continue
        status, out = mine(content)
        if status == "ok":
            rows.append({"path": path, **out})
    return pd.DataFrame(rows)


# ---- passages and replies -------------------------------------------------------------

def passages(data_dir: str) -> pd.DataFrame:
    rows = {}
    lab = labels(data_dir).sort_values("path", kind="stable")
    for r in lab.itertuples():
        if isnull(r.set_id) or r.version is None or r.version != r.version:
            continue
        key = f"{r.set_id}:{int(r.version)}"
        for pol, text in (("indication", r.indications_text), ("contraindication", r.contraindications_text)):
            rows.setdefault(("FDA", pol, key), (", ".join(r.ingredients), text))
    ema = load(data_dir, "ema_medicines").sort_values("row_no")
    for r in ema.itertuples():
        if r.category == "Human" and r.authorisation_status == "Authorised":
            rows.setdefault(("EMA", "indication", r.product_number), (r.inn_common_name, r.condition_indication))
    pm = load(data_dir, "pmda_approvals").sort_values("row_no")
    for r in pm.itertuples():
        if isnull(r.active_ingredient) or r.active_ingredient in MISSING:
            continue
        if isnull(r.indications) or r.indications in MISSING:
            continue
        rows.setdefault(("PMDA", "indication", r.approval_id), (r.active_ingredient, r.indications))
    out = []
    for (src, pol, key), (drug, text) in rows.items():
        if isnull(text) or text == "":
            continue
        if src != "FDA" and isnull(drug):
            continue
        out.append({"source": src, "polarity": pol, "passage_key": key, "drug_name": drug, "text": text})
    return pd.DataFrame(out)


def current_replies(data_dir: str) -> pd.DataFrame:
    r = load(data_dir, "model_replies")
    r = r[(r.status == "ok") & r.reply.notna()]
    r = r.sort_values(["requested_at", "reply_id"]).groupby(["task", "source", "subject"], as_index=False).last()
    return r[["task", "source", "subject", "drug_name", "reply", "model", "requested_at", "reply_id"]]


def mentions(data_dir: str, polarity: str = "indication") -> pd.DataFrame:
    task = "indication_list" if polarity == "indication" else "contraindication_list"
    cur = current_replies(data_dir)
    cur = cur[cur.task == task].set_index(["source", "subject"]).reply.to_dict()
    rows = []
    for p in passages(data_dir).itertuples():
        if p.polarity != polarity or (polarity == "contraindication" and p.source != "FDA"):
            continue
        reply = cur.get((p.source, p.passage_key))
        if reply is None or reply == "LLM EXTRACTION ERROR" or reply.strip() == "None":
            continue
        for i, item in enumerate(reply.split("|"), start=1):
            if item in STOP:
                continue
            rows.append({"source": p.source, "passage_key": p.passage_key, "item_no": i,
                         "drug_name": p.drug_name, "text": p.text, "raw_item": item, "disease_name": clean(item)})
    return pd.DataFrame(rows)


# ---- linking and lists --------------------------------------------------------------------

def link_table(data_dir: str) -> dict:
    syn = load(data_dir, "concept_synonyms")
    eq = load(data_dir, "concept_equivalents").set_index("curie")
    hits: dict = {}
    for r in syn.itertuples():
        f = nf(r.synonym)
        if not f:
            continue
        key = (r.concept_type, f)
        cand = (r.curie, r.label)
        if key not in hits or cand < hits[key]:
            hits[key] = cand

    def link(ctype: str, name: str):
        f = nf(name)
        hit = hits.get((ctype, f)) if f else None
        if hit is None:
            return (None, None, None, None, "no_match")
        if hit[0] not in eq.index:
            return (hit[0], hit[1], None, None, "no_canonical")
        row = eq.loc[hit[0]]
        return (hit[0], hit[1], row.canonical_id, None if isnull(row.canonical_label) else row.canonical_label, "ok")
    return link


def indication_list(data_dir: str) -> pd.DataFrame:
    link = link_table(data_dir)
    ov = load(data_dir, "drug_overrides").sort_values("row_no")
    overrides = {}
    for r in ov.itertuples():
        overrides[(r.source, r.name)] = (None if isnull(r.curie) else r.curie,
                                         None if isnull(r.curie_label) else r.curie_label)
    m = mentions(data_dir)
    rank = {"FDA": 0, "EMA": 1, "PMDA": 2}
    pairs: dict = {}
    for r in m.itertuples():
        _, _, dis_id, dis_label, _ = link("disease", r.disease_name)
        _, _, drug_id, drug_label, _ = link("drug", r.drug_name)
        if r.source in ("EMA", "PMDA") and (r.source, r.drug_name) in overrides:
            drug_id, drug_label = overrides[(r.source, r.drug_name)]
        if drug_id is None or dis_id is None:
            continue
        order = (rank[r.source], r.passage_key, r.item_no)
        entry = pairs.setdefault((drug_id, dis_id), {"first": None, "src": set()})
        entry["src"].add(r.source)
        if entry["first"] is None or order < entry["first"][0]:
            entry["first"] = (order, drug_label, dis_label, r.disease_name, r.text)
    rows = []
    for (drug, dis), e in pairs.items():
        _, dl, disl, dn, text = e["first"]
        rows.append({"drug_id": drug, "drug_label": dl, "disease_id": dis, "disease_label": disl,
                     "disease_name": dn, "indications_text": text, "fda": "FDA" in e["src"],
                     "ema": "EMA" in e["src"], "pmda": "PMDA" in e["src"]})
    return pd.DataFrame(rows)


# ---- hierarchy ----------------------------------------------------------------------------

def hierarchy(data_dir: str) -> dict:
    e = load(data_dir, "disease_edges")
    e = e[(e.predicate == "biolink:subclass_of") & e.subject.str.contains("MONDO") & e.object.str.contains("MONDO")]
    children = defaultdict(set)
    for s, o in zip(e.subject, e.object):
        children[o].add(s)
    return children


def bfs(children: dict, start: str, limit: int | None = None) -> dict:
    """node -> least depth, expanding only nodes with at most ``limit`` children."""
    depth = {}
    queue = deque([(start, 0)])
    while queue:
        node, d = queue.popleft()
        if d > 0 and limit is not None and len(children.get(node, ())) > limit:
            continue
        if d == 0 and limit is not None and len(children.get(node, ())) > limit:
            continue
        for c in children.get(node, ()):
            if c not in depth:
                depth[c] = d + 1
                queue.append((c, d + 1))
    return depth


def downfill(lst: pd.DataFrame, children: dict, limit: int = 99) -> set:
    """Set of (drug_id, disease_id, inferred) after downfill."""
    asserted = set(zip(lst.drug_id, lst.disease_id))
    out = {(d, s, False) for d, s in asserted}
    for d, s in asserted:
        for node in bfs(children, s, limit):
            if (d, node) not in asserted:
                out.add((d, node, True))
    return out


def candidates(names, syn: pd.DataFrame, concept_type: str = "disease", k: int = 30) -> dict:
    """name -> [(rank, curie, score)] by shared-token Jaccard (1.0 for equal normal forms)."""
    syn = syn[syn.concept_type == concept_type]
    forms = defaultdict(set)
    for r in syn.itertuples():
        f = nf(r.synonym)
        if f:
            forms[f].add(r.curie)
    out = {}
    for name in names:
        f = nf(name)
        if not f:
            continue
        nt = set(f.split(" "))
        best = {}
        for sf, curies in forms.items():
            st = set(sf.split(" "))
            inter = len(nt & st)
            if not inter:
                continue
            score = 1.0 if sf == f else inter / len(nt | st)
            for c in curies:
                best[c] = max(best.get(c, 0.0), score)
        ranked = sorted(best.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        out[name] = [(i + 1, c, s) for i, (c, s) in enumerate(ranked)]
    return out


def longest_matches(text: str, vocab: set, max_n: int) -> list[str]:
    t = toks(text)
    i, out = 0, []
    while i < len(t):
        for n in range(min(max_n, len(t) - i), 0, -1):
            g = " ".join(t[i:i + n])
            if g in vocab:
                out.append(g)
                i += n
                break
        else:
            i += 1
    return out


def contraindication_list(data_dir: str) -> pd.DataFrame:
    link = link_table(data_dir)
    cur = current_replies(data_dir)
    tags = {}
    for r in cur.itertuples():
        if r.task in ("allergen_tag", "diagnostic_tag"):
            v = r.reply.strip().upper()
            tags[(r.task, r.subject)] = True if v == "TRUE" else False if v == "FALSE" else None
    pairs: dict = {}
    for r in mentions(data_dir, "contraindication").itertuples():
        _, _, dis_id, dis_label, _ = link("disease", r.disease_name)
        _, _, drug_id, drug_label, _ = link("drug", r.drug_name)
        if drug_id is None or dis_id is None:
            continue
        order = (r.passage_key, r.item_no)
        cur_first = pairs.get((drug_id, dis_id))
        if cur_first is None or order < cur_first[0]:
            pairs[(drug_id, dis_id)] = (order, drug_label, dis_label, clean(r.drug_name), r.text, r.disease_name,
                                        r.drug_name)
    rows = []
    for (drug, dis), (_, dl, disl, ai, text, dn, name) in pairs.items():
        rows.append({"drug_id": drug, "drug_label": dl, "disease_id": dis, "disease_label": disl,
                     "active_ingredient": ai, "contraindications_text": text, "disease_name": dn,
                     "is_allergen": tags.get(("allergen_tag", name)),
                     "is_diagnostic_agent": tags.get(("diagnostic_tag", name))})
    return pd.DataFrame(rows)


def paths_from(children: dict, names: dict, seed: str, limit: int = 2) -> list[tuple[str, str]]:
    """(reached, 'a-->b') for every simple path from seed, expanding nodes with at most ``limit`` children."""
    out = []
    if len(children.get(seed, ())) > limit:
        return out

    def walk(node, trail, labels):
        for child in sorted(children.get(node, ())):
            if child in trail:
                continue
            label = names.get(node)
            chain = labels + ([label.lower()] if label is not None else [])
            out.append((child, "-->".join(chain)))
            if len(children.get(child, ())) <= limit:
                walk(child, trail | {child}, chain)
    walk(seed, {seed}, [])
    return out
