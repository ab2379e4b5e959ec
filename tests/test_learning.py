"""Test the models using held-out metrics, brute-force reference results and data leakage checks."""

from collections import Counter, defaultdict
from threading import Timer

import numpy as np
import pytest

from logtriage.keys import ATTEMPT_KEY, ATTEMPT_SCHEMA
from logtriage.learning.category import train_category_model
from logtriage.learning.features import extract_failure_features
from logtriage.learning.proposals import propose_rules
from logtriage.learning.risk import build_launch_features
from logtriage.learning.templates import learn_log_templates
from logtriage.operators.containers import parse_container_sections
from logtriage.plans.inputs import Inputs
from logtriage.plans.learning import queries
from tests.logs import Attempt, at, entry, failure, format_rm_time
from tests.support import (
    to_table_rows,
    write_data_dir,
    frame,
    collect_sorted_rows,
    run_reference_sql,
    create_text_df,
)


def keys_of(rows) -> list[tuple]:
    return sorted(row[:3] for row in rows)


def group_by_attempt(rows) -> dict[tuple, list]:
    grouped = defaultdict(list)
    for row in rows:
        grouped[row[:3]].append(row[3:])
    return grouped


@pytest.mark.parametrize(
    "query",
    [
        queries.learned_failure_category,
        queries.learned_failure_risk,
        queries.unknown_failure_clusters,
        queries.similar_labeled_failures,
        queries.learned_log_templates,
        queries.learned_triage_rules,
    ],
)
def test_empty_tables_return_no_rows(spark, folders, query):
    assert query(spark, folders["empty"]).collect() == []


def test_category_model_outperforms_rules_on_held_out_applications(
    spark, test_data, tmp_path
):
    rows = queries.learned_failure_category(
        spark, str(test_data / "sf0.1"), str(tmp_path)
    ).collect()
    test_rows = [row for row in rows if row.subset == "test"]
    accuracy = np.mean([row.label == row.predicted_category for row in test_rows])
    metrics = spark.read.parquet(str(tmp_path / "category_quality")).first()
    assert all(row.app_id % 5 == 0 for row in test_rows)
    assert metrics.model_accuracy == pytest.approx(accuracy)
    assert accuracy > metrics.rule_accuracy + 0.05 > 0.5
    assert (
        accuracy
        >= np.bincount([row.label for row in test_rows]).max() / len(test_rows) + 0.25
    )


def test_held_out_labels_do_not_leak_into_category_model(spark, folders, tmp_path):
    inputs = Inputs(spark, folders["messy"])
    features = extract_failure_features(inputs.sections)
    predictions = []
    for test_label in (1, 2):
        label_expr = f"if(app_id % 5 = 0, {test_label}, if(label < 5, 4, 7)) AS label"
        labels_df = inputs.labels.selectExpr(*ATTEMPT_KEY, label_expr)
        predictions_df = train_category_model(features, labels_df, str(tmp_path))
        predictions.append(
            collect_sorted_rows(predictions_df, *ATTEMPT_KEY, "predicted_category")
        )
    assert predictions[0] == predictions[1]
    assert {row[3] for row in predictions[0]} == {4, 7}
    assert keys_of(predictions[0]) == keys_of(
        run_reference_sql("attempt_diagnoses", folders["messy"]).fetchall()
    )


def test_models_return_defaults_without_training_rows(spark, tmp_path):
    attempt = Attempt()
    lines = attempt.events(start=at(days=15), end=at(days=16))
    data_dir = write_data_dir(
        tmp_path,
        rm_log=to_table_rows(lines),
        container_records=to_table_rows([attempt.section(1)]),
    )
    assert collect_sorted_rows(queries.learned_failure_category(spark, data_dir)) == [
        (*attempt.key, "unlabeled", None, 9)
    ]
    assert collect_sorted_rows(queries.learned_failure_risk(spark, data_dir)) == [
        (*attempt.key, "test", True, 0.5)
    ]


def test_models_handle_single_training_row(spark, tmp_path):
    attempt = Attempt()
    tables = {
        "rm_log": to_table_rows(attempt.events()),
        "container_records": to_table_rows(
            [attempt.section(1), Attempt(2).section(1, failure("a.B"))]
        ),
        "triage_labels": [(1, attempt.id, 6, None)],
    }
    data_dir = write_data_dir(tmp_path, **tables)
    assert collect_sorted_rows(
        queries.learned_failure_category(spark, data_dir), "predicted_category"
    ) == [(6,), (6,)]
    assert collect_sorted_rows(queries.learned_failure_risk(spark, data_dir)) == [
        (*attempt.key, "train", True, 1.0)
    ]


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.6), ("sf0.1", 0.65)])
def test_risk_model_meets_minimum_auc_on_test_set(
    spark, test_data, tmp_path, scale, least_area
):
    risks_df = queries.learned_failure_risk(
        spark, str(test_data / scale), output_dir=str(tmp_path)
    )
    test_rows = risks_df.filter("subset = 'test'").collect()
    failure_scores, success_scores = [
        np.array([row.risk for row in test_rows if row.failed == outcome])
        for outcome in (True, False)
    ]
    auc = (np.sign(failure_scores[:, None] - success_scores[None, :]).mean() + 1) / 2
    metrics = (
        spark.read.parquet(str(tmp_path / "risk_quality"))
        .filter("subset = 'test'")
        .first()
    )
    assert metrics.area_under_roc == pytest.approx(auc)
    assert auc >= least_area


def test_risk_model_scores_all_finished_attempts_deterministically(
    spark, spread_spark, folders
):
    first_run, second_run = [
        collect_sorted_rows(
            queries.learned_failure_risk(
                session, folders["messy"], split_at="2025-03-30 02:00:00"
            )
        )
        for session in (spark, spread_spark)
    ]
    history = run_reference_sql("attempt_history", folders["messy"]).filter(
        "status <> 'open' AND started_at IS NOT NULL"
    )
    subset_expr = "if(started_at < '2025-03-30 02:00:00', 'train', 'test')"
    expected = history.select(
        f"cluster_ts, app_id, attempt, {subset_expr}, status = 'failed'"
    )
    assert [row[:5] for row in first_run] == sorted(expected.fetchall())
    assert all(0 <= row[5] <= 1 for row in first_run)
    assert first_run == second_run


def test_risk_features_use_only_events_logged_before_launch(spark):
    def make_events(app_id, start, end, user="ana"):
        return Attempt(app_id).events(
            user=user, start=at(minutes=start), end=at(minutes=end)
        )

    late_exit = [
        *make_events(4, 0, 1, "zoe")[:3],
        Attempt(4).end(time=at(minutes=1)),
        Attempt(4).exit(time=at(minutes=50)),
    ]
    lines = [
        *make_events(1, 0, 10),
        *make_events(2, 9, 20),
        *make_events(3, 10, 30),
        *late_exit,
        *make_events(5, 40, 39, "zoe"),
    ]
    features = collect_sorted_rows(
        build_launch_features(create_text_df(spark, lines)),
        "app_id",
        "user_log_odds",
        "application_log_odds",
    )
    assert features == [(1, 0, 0), (2, 0, 0), (3, 0.4, 0), (4, 0, 0), (5, 0, 0)]


@pytest.mark.parametrize("tables", ["generated", "messy"])
def test_clusters_are_compact_and_deterministic(spark, spread_spark, folders, tables):
    def sum_squared_errors(vectors) -> float:
        return sum(
            n - n * n / len(vectors)
            for n in Counter(item for vector in vectors for item in vector).values()
        )

    rows = collect_sorted_rows(queries.unknown_failure_clusters(spark, folders[tables]))
    templates = group_by_attempt(
        run_reference_sql("problem_templates", folders[tables]).fetchall()
    )
    vectors = [
        frozenset(template for template, _ in templates[row[:3]]) for row in rows
    ]
    clusters = [
        [vector for vector, row in zip(vectors, rows) if row[4] == cluster_no]
        for cluster_no in range(8)
    ]
    unknown_failures = (
        run_reference_sql("attempt_diagnoses", folders[tables])
        .filter("category = 9")
        .fetchall()
    )

    assert keys_of(rows) == keys_of(unknown_failures)
    assert [row[3] for row in rows] == [len(vector) for vector in vectors]
    assert sum(len(set(cluster)) for cluster in clusters) == len(set(vectors)) > 8
    assert sum(
        sum_squared_errors(cluster) for cluster in clusters
    ) <= 0.75 * sum_squared_errors(vectors)
    assert rows == collect_sorted_rows(
        queries.unknown_failure_clusters(spread_spark, folders[tables])
    )


def test_few_distinct_failures_get_separate_clusters(spark, tmp_path):
    warnings = [entry(f"WARN A: {word}") for word in "xyz"]
    records = [
        Attempt(app_id).section(1, *warnings[: app_id % 4]) for app_id in range(12)
    ]
    clusters_df = queries.unknown_failure_clusters(
        spark, write_data_dir(tmp_path, container_records=to_table_rows(records))
    )
    pairs = set(collect_sorted_rows(clusters_df, "template_count", "cluster_no"))
    assert len(pairs) == len({cluster_no for _, cluster_no in pairs}) == 4


@pytest.mark.parametrize("tables", ["generated", "messy"])
def test_match_similarity_is_within_ten_percent_of_exact_nearest_neighbour(
    spark, folders, tables
):
    candidates = group_by_attempt(
        run_reference_sql("labeled_failure_similarities", folders[tables]).fetchall()
    )
    diagnosed_keys = set(
        keys_of(run_reference_sql("attempt_diagnoses", folders[tables]).fetchall())
    )
    labeled_keys = set(
        keys_of(run_reference_sql("attempt_labels", folders[tables]).fetchall())
    )
    rows = collect_sorted_rows(queries.similar_labeled_failures(spark, folders[tables]))
    assert keys_of(rows) == sorted(diagnosed_keys - labeled_keys)
    for row in rows:
        max_similarity = max((match[-1] for match in candidates[row[:3]]), default=None)
        assert (
            row[-1] is None
            if max_similarity is None
            else row[-1] >= 0.9 * max_similarity
        )
        assert row[3:] in (candidates[row[:3]] or [(None,) * 5])


def test_templates_infer_wildcards_and_report_parser_coverage(spark):
    users = ["ana", "bo", "cy", "dee", "eli"]
    queues = ["red", "green", "blue", "grey"]
    known_lines = [
        Attempt(n).activation(user, queue=queue)
        for n, user in enumerate(users)
        for queue in queues
    ]
    unknown_lines = [
        f"{format_rm_time(at(minutes=n))} WARN Quota - {user} is over by {n} GB\r"
        for n, user in enumerate(users)
    ]
    # Synthetic truncated lines.
    full_line = entry("INFO Hooks: all in place")
    container_lines = [full_line] * 40 + [full_line[:-n] for n in range(1, 5)]
    templates_df = learn_log_templates(
        create_text_df(spark, [*known_lines, *unknown_lines, None, " "]),
        create_text_df(spark, ["\n".join(container_lines), None]),
    )
    counts_by_template = {
        template: counts
        for template, *counts in collect_sorted_rows(
            templates_df, "template", "slots", "lines", "parsed_lines"
        )
    }
    assert counts_by_template == {
        "<*> <*> INFO capacity.LeafQueue <*> - Application <*> from user: <*> activated in queue: <*>": [
            6,
            20,
            20,
        ],
        "<*> <*> WARN Quota - <*> is over by <*> GB": [4, 5, 0],
        "<*> <*> INFO Hooks: all in place": [2, 40, 0],
        "<*> <*> INFO Hooks: all in <*>": [3, 4, 0],
    }


def test_templates_mask_adjacent_variable_tokens_without_merging_formats(spark):
    words = [f"{first}{second}" for first in "abcdefgh" for second in "stuvwxyz"]
    variable_lines = [
        f"INFO Audit: note {' '.join(words[i : i + 3])} saved" for i in range(0, 60, 3)
    ]
    same_prefix_lines = ["INFO Audit: disk is full of logs"] * 3
    constant_lines = [
        f"INFO Jobs: {' '.join(words[i : i + 4])}" for i in range(0, 40, 4)
    ]
    templates_df = learn_log_templates(
        create_text_df(spark, variable_lines + same_prefix_lines + constant_lines * 5),
        create_text_df(spark, []),
    )
    assert dict(collect_sorted_rows(templates_df, "template", "lines")) == {
        "INFO Audit: note <*> <*> <*> saved": 20,
        same_prefix_lines[0]: 3,
        **dict.fromkeys(constant_lines, 5),
    }


def test_templates_handle_very_long_lines_without_truncation_or_timeout(spark):
    # Synthetic long lines. Rescanning the first one for each of its tokens would take minutes.
    unique_line = f"WARN Audit: {'note ' * 100_000}saved"
    variable_lines = [
        "INFO Audit: " + f"{word} and 7 " * 300 + "saved" for word in "abcdefgh"
    ]
    timeout_timer = Timer(60, spark.sparkContext.cancelAllJobs)
    timeout_timer.start()
    try:
        rows = collect_sorted_rows(
            learn_log_templates(
                create_text_df(spark, [unique_line, *variable_lines]),
                create_text_df(spark, []),
            ),
            "template",
            "lines",
        )
    finally:
        timeout_timer.cancel()
    assert rows == [(f"INFO Audit: {'<*> and <*> ' * 300}saved", 8), (unique_line, 1)]


def test_audit_lines_produce_at_most_five_templates(spark, test_data):
    templates_df = queries.learned_log_templates(spark, str(test_data / "sf0.1"))
    assert 0 < templates_df.filter("contains(template, 'RMAuditLogger')").count() <= 5


def test_proposed_rules_correct_injected_misclassifications(spark):
    labeled_lines = {
        0: (failure("a.Heap"), 3),
        1: (entry("WARN Disk: full at 99"), 6),
        2: (failure("a.Other"), 9),
    }
    attempts = [
        (Attempt(app_id), *labeled_lines[min(app_id % 7 // 3 + app_id % 7 // 5, 2)])
        for app_id in range(70)
    ]
    sections_df = parse_container_sections(
        create_text_df(
            spark, [attempt.section(1, line) for attempt, line, _ in attempts]
        )
    )
    labels_df = frame(
        spark,
        [(*attempt.key, label) for attempt, _, label in attempts],
        f"{ATTEMPT_SCHEMA}, label int",
    )
    columns = (
        "rule_no",
        "proposal_no",
        "condition",
        "proposed_category",
        "test_precision",
        "test_rule_precision",
    )
    assert collect_sorted_rows(
        propose_rules(extract_failure_features(sections_df), labels_df), *columns
    ) == [
        (5, 1, "final exception is a.Heap", 3, 1.0, 0.0),
        (5, 2, "a container logs WARN Disk: full at <*>", 6, 1.0, 0.0),
    ]


def test_proposed_rules_generalize_to_held_out_applications(spark, test_data):
    proposals = (
        queries.learned_triage_rules(spark, str(test_data / "sf0.1"))
        .filter("test_attempts > 0")
        .collect()
    )
    correct_count = sum(row.test_precision * row.test_attempts for row in proposals)
    baseline_correct_count = sum(
        row.test_rule_precision * row.test_attempts for row in proposals
    )
    assert (
        correct_count
        > 0.75 * sum(row.test_attempts for row in proposals)
        > 3 * baseline_correct_count
    )
