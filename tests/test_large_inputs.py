"""Test the operators' fallback paths for large inputs, triggered here by low size limits."""

import re
from itertools import groupby

from logtriage.analytics.search import known_issue_matches
from logtriage.operators.bundles import bundle_parts
from logtriage.plans.inputs import Inputs
from tests.support import assert_matches, collect_sorted_rows, run_reference_sql


def test_chunked_catalogue_join_matches_reference(spark, folders):
    inputs = Inputs(spark, folders["messy"])
    matches_df = known_issue_matches(
        inputs.sections, inputs.table("known_issues"), broadcast_bytes=100
    )
    assert_matches(
        matches_df, run_reference_sql("known_issue_matches", folders["messy"])
    )


def test_chunked_catalogue_join_does_not_shuffle_log_text(
    spread_spark, folders, recorded_plans
):
    inputs = Inputs(spread_spark, folders["messy"])
    matches_df = known_issue_matches(
        inputs.sections, inputs.table("known_issues"), broadcast_bytes=100
    )
    assert len([plan for plan in recorded_plans if "container_records" in plan]) > 1
    assert not re.search(
        r"Exchange\nInput.*\b(value|log_text|_text)#", "\n".join(recorded_plans)
    )
    assert_matches(
        matches_df, run_reference_sql("known_issue_matches", folders["messy"])
    )


def test_bundle_parts_concatenate_to_full_bundle(spread_spark, folders):
    bundles = {
        row[:3]: row[-1]
        for row in run_reference_sql("attempt_log_bundles", folders["messy"]).fetchall()
    }
    rows = collect_sorted_rows(
        bundle_parts(Inputs(spread_spark, folders["messy"]).sections, part_bytes=500)
    )
    reassembled = {
        key: "\n\n".join(row[-1] for row in parts)
        for key, parts in groupby(rows, key=lambda row: row[:3])
    }
    assert reassembled == bundles
    assert len(rows) > 2 * len(bundles)
    assert all(
        bundles[tuple(key)].encode()[offset:].startswith(text.encode())
        for *key, offset, text in rows
    )
