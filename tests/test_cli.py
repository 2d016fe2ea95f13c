"""End-to-end tests that run the platform through the CLI."""

import pytest

from tests.building import make_user
from tests.comparing import assert_matches_sql
from tillhouse.catalog import QUERIES
from tillhouse.cli import main
from tillhouse.model import PRODUCTS, TOPIC_MESSAGES, USERS
from tillhouse.plans.marts import refresh, sql


def test_pipeline_builds_marts_end_to_end(spark, small_dir, new_store, tmp_path):
    source = new_store("source")
    replica = new_store("replica")
    topics_dir = tmp_path / "topics"
    groups_path = f"{small_dir}/category_groups.parquet"
    for command in (
        f"generate --store {source.location} --groups {groups_path} --scale 0.1",
        f"bootstrap --source {source.location} --replica {replica.location}",
        f"generate --store {tmp_path}/other --groups {groups_path} --scale 0.01 --users 30 --seed 1",
        f"publish --store {tmp_path}/other --topics {topics_dir} --user-topic signups",
        f"consume ingest --store {source.location} --topics {topics_dir} --folder {tmp_path}/ingest --user-topic signups",
        f"replicate --source {source.location} --replica {replica.location} --marts",
        f"query mart_average_check --data {replica.location} --save {tmp_path}/result",
    ):
        main(command.split(), spark)

    assert replica.read(USERS).count() == 50 + 30
    assert_matches_sql(
        replica.read(refresh.PRODUCTS_RATING.table),
        sql.MART_PRODUCTS_RATING,
        source.location,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        sql.MART_AVERAGE_CHECK,
        source.location,
    )


def test_delete_and_compare_report_matching_row_counts(
    spark, small_dir, tmp_path, capsys
):
    def run_and_parse_output(command: str) -> list[list[str]]:
        main(command.split(), spark)
        return [
            line.replace("|", " ").split()
            for line in capsys.readouterr().out.splitlines()
            if line[:1] == "|"
        ][1:]

    target_dir = tmp_path / "kept"
    requests_path = f"{small_dir}/delete_requests.parquet"
    deleted_counts = run_and_parse_output(
        f"delete --store {small_dir} --target {target_dir} --requests {requests_path}"
    )
    differences = run_and_parse_output(
        f"compare --source {small_dir} --replica {target_dir}"
    )
    missing_count = sum(
        int(count) for _, operation, count in differences if operation == "INSERT"
    )
    assert missing_count == sum(int(count) for *_, count in deleted_counts) > 0


def test_every_query_is_listed(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
