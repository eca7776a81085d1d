"""Key uniqueness and column sets of the main jobs on the table copy with nulls and repeats."""

import os

import pytest
from pyspark.sql import functions as F

from rxedges.plans import queries as Q

KEYS = {
    "passage_corpus": ["source", "polarity", "passage_key"],
    "current_replies": ["task", "source", "subject"],
    "indication_mentions": ["source", "passage_key", "item_no"],
    "contraindication_mentions": ["passage_key", "item_no"],
    "link_mentions": ["concept_type", "name"],
    "indication_list": ["drug_id", "disease_id"],
    "contraindication_list": ["drug_id", "disease_id"],
    "downfilled_indications": ["drug_id", "disease_id"],
    "combine_evidence": ["drug_id", "disease_id"],
    "candidate_concepts": ["name", "rank"],
    "label_mining": ["path"],
    "label_latest_versions": ["set_id"],
    "pending_model_requests": ["task", "source", "subject"],
    "ingredient_tags": ["drug_name"],
    "ontology_depth": ["id"],
    "descendants": ["ancestor", "descendant"],
}


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_unique_on_odd_rows(spark, odd_dir, name):
    df = getattr(Q, name)(spark, odd_dir)
    key = KEYS[name]
    dupes = df.groupBy(*key).count().where(F.col("count") > 1).count()
    assert dupes == 0
    assert df.where(" or ".join(f"`{k}` is null" for k in key)).count() == 0
