"""Jobs that keep or learn something, on tables without a row."""

import pytest

from rowsmith.plans import lake
from rowsmith.sources.tables import SCHEMAS


def test_merging_nothing_leaves_an_empty_claims_table(spark, scratch):
    lake.merge_claim_versions(spark, f"{scratch}/current", spark.createDataFrame([], SCHEMAS["claims"]))
    assert lake.read_current_claims(spark, f"{scratch}/current").count() == 0
