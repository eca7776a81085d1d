"""Jobs compared with the SQL statements kept beside them, run in DuckDB over the same tables."""

import glob
import os

import duckdb
import pandas as pd
import pytest

from rxedges.operators import edges, intake, ontology, replies
from rxedges.plans import queries as Q

CASES = [
    ("ema_intake", intake.EMA_INTAKE_SQL),
    ("ema_not_refused", intake.EMA_NOT_REFUSED_SQL),
    ("pmda_intake", intake.PMDA_INTAKE_SQL),
    ("source_profile", intake.SOURCE_PROFILE_SQL),
    ("current_replies", replies.CURRENT_REPLIES_SQL),
    ("failed_reply_quarantine", replies.FAILED_REPLY_QUARANTINE_SQL),
    ("reply_health", replies.REPLY_HEALTH_SQL),
    ("explode_bracket_list", replies.EXPLODE_BRACKET_LIST_SQL),
    ("override_conflicts", edges.OVERRIDE_CONFLICTS_SQL),
    ("ontology_filter", ontology.ONTOLOGY_FILTER_SQL),
    ("ontology_children", ontology.ONTOLOGY_CHILDREN_SQL),
    ("hub_nodes", ontology.HUB_NODES_SQL),
    ("dangling_ontology_edges", ontology.DANGLING_ONTOLOGY_EDGES_SQL),
]


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return v.item()
    return v


def as_rows(pdf: pd.DataFrame):
    return sorted((tuple(norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        table = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    want = con.execute(sql).df()
    got = getattr(Q, name)(spark, folder).toPandas()
    assert list(got.columns) == list(want.columns)
    assert as_rows(got) == as_rows(want)
