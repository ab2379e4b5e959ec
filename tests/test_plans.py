"""Test physical query plans, including the plans of intermediate checkpoints and table writes."""

import re

import pytest

from logtriage.plans.catalog import named_queries
from tests.logs import Attempt, node_loss
from tests.support import to_table_rows, write_data_dir, get_query_plan

QUERIES = named_queries()


@pytest.fixture
def plans_of(spread_spark, test_data, recorded_plans):
    def capture_plans(name: str, data_dir: str = str(test_data / "sf0.1")) -> str:
        recorded_plans.append(get_query_plan(QUERIES[name](spread_spark, data_dir)))
        return "\n".join(recorded_plans)

    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "failure_report",
        "failure_reports_by_request",
        "attempt_timeline",
        "last_good_run_diff",
        "host_load_at_failure",
        "user_failure_rates",
        "rule_change_impact",
        "known_issue_matches",
        "user_frames",
        "log_anomaly_scores",
    ],
)
def test_each_log_is_scanned_once_and_its_text_is_never_shuffled(plans_of, name):
    plans = plans_of(name)
    scanned_tables = re.findall(
        r"Location: .*/(rm_log|container_records)\.parquet", plans
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans)
    assert scanned_tables and len(scanned_tables) == len(set(scanned_tables))
    assert shuffle_inputs and not any(
        re.search(r"\b(log_text|value)#", columns) for columns in shuffle_inputs
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plans)


def test_matching_many_phrases_uses_single_scan(plans_of, tmp_path):
    issues = [(issue_id, None, f"phrase {issue_id}") for issue_id in range(1000)]
    data_dir = write_data_dir(
        tmp_path,
        known_issues=issues,
        container_records=to_table_rows([Attempt().section(1, "phrase 7")]),
    )
    assert (
        len(
            re.findall(
                r"Location: .*container_rec", plans_of("known_issue_matches", data_dir)
            )
        )
        == 1
    )


def test_report_reads_only_text_column(plans_of):
    assert set(re.findall(r"ReadSchema: (.*)", plans_of("report_rows"))) == {
        "struct<value:string>"
    }


@pytest.mark.parametrize("name", ["report_blocks", "attempt_log_parts"])
def test_no_text_is_sampled_for_range_partitioning(plans_of, name):
    range_keys = re.findall(r"rangepartitioning\(.*", plans_of(name))
    assert range_keys and not any(
        re.search("block_text|log_text", key) for key in range_keys
    )


def test_report_is_rendered_after_last_shuffle(plans_of):
    assert not re.search(r"Exchange\nInput.*block_text", plans_of("report_blocks"))


def test_container_logs_query_scans_records_once(spread_spark, test_data):
    logs_df = QUERIES["container_logs"](spread_spark, str(test_data / "sf0.001"))
    logs_df.collect()
    final_plan = get_query_plan(logs_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1 and "ReusedExchange" in final_plan


def test_containers_on_healthy_hosts_are_filtered_before_joining_releases(
    plans_of, tmp_path
):
    lines = [Attempt().allocation(1, "a"), Attempt().allocation(2, "b"), node_loss("a")]
    plans = plans_of(
        "node_loss_impact", write_data_dir(tmp_path, rm_log=to_table_rows(lines))
    )
    assert re.search(r"Condition : .*xxhash64\(earliest#\d+\.host, 42\)", plans)


def test_successful_driver_log_text_is_dropped_before_shuffle(plans_of):
    pre_shuffle_plan = plans_of("unsuccessful_drivers").partition(") Exchange\n")[0]
    assert re.search(r"CASE WHEN NOT Contains\(.*SUCCEEDED", pre_shuffle_plan)


def test_repeated_rows_are_exploded_after_joining_requests(spread_spark, test_data):
    plan = get_query_plan(
        QUERIES["failure_reports_by_request"](spread_spark, str(test_data / "sf0.001"))
    )
    assert plan.index("Generate") < plan.index("Join")


def test_building_plan_does_not_modify_session_config(spark, test_data):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    original_conf = session.conf.getAll
    QUERIES["failed_attempts"](session, str(test_data / "sf0.001"))
    assert session.conf.getAll == original_conf
