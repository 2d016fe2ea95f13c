"""Measure task skew in the queries when a single hot key accounts for a third of a table's rows.

    python tools/skew_report.py make SOURCE_DIR NEW_DIR [COPIES] [even]   # scale up the tables, with hot keys
    python tools/skew_report.py run NEW_DIR [QUERY ...]                   # time the queries, list skewed stages

The run lowers Spark's size thresholds to simulate very large tables: tables that grow with the data
are never broadcast, and shuffles keep many partitions. Metrics come from the event log.
"""

from __future__ import annotations

import json
import sys
import tempfile
import time
from collections import defaultdict
from pathlib import Path

import duckdb

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

HOT_ID = 100

# A synthetic message whose duplicates make up a third of all deliveries.
HOT_KEY_MESSAGE = """'new_review_events', 0, -1, TIMESTAMP '2024-12-20',
    encode('{"user_id":100,"product_id":100,"rating":4,"review_text":"Fine.","created_at":"2024-12-20T00:00:00"}')"""

SETTINGS = {
    "spark.master": "local[8]",
    "spark.driver.memory": "20g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.maxPlanStringLength": "200",
    "spark.sql.shuffle.partitions": "48",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.sql.autoBroadcastJoinThreshold": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "96k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def make(source: str, target: str, copies: str = "30", layout: str = "hot") -> None:
    """Replicate each table ``copies`` times with new ids and, unless ``even``, a third of its rows on a hot key."""

    def is_hot_row(row_id: str, salt: int) -> str:
        return (
            f"hash({row_id} * 1000 + copy * 7 + {salt}) % 3 = 0"
            if layout == "hot"
            else "false"
        )

    def remap_id(column: str) -> str:
        return f"{column} * 100 + copy AS {column}"

    def skew_key(column: str, row_id: str, salt: int) -> str:
        return f"CASE WHEN {is_hot_row(row_id, salt)} THEN {HOT_ID} ELSE {column} * 100 + copy END AS {column}"

    def skew_json(json_expr: str, row_id: str) -> str:
        id_pattern = (
            r"'(\"(?:user|product|order|order_detail|review|loyalty)_id\": )(\d+)'"
        )
        remapped_ids = rf"regexp_replace({json_expr}, {id_pattern}, '\1\2' || lpad(copy::VARCHAR, 2, '0'), 'g')"
        hot_ids = rf"regexp_replace({json_expr}, {id_pattern}, '\1 {HOT_ID}', 'g')"
        hot_json = rf"regexp_replace({hot_ids}, '[\w.]+@[\w.]+', 'hot@shop.example')"
        return f"CASE WHEN {is_hot_row(row_id, 0)} THEN {hot_json} ELSE replace({remapped_ids}, '@', '.' || copy || '@') END"

    def skew_value(column: str, value: str, row_id: str, salt: int) -> str:
        return f"CASE WHEN {is_hot_row(row_id, salt)} THEN {value} ELSE {column} END AS {column}"

    replacements = {
        "shop_users": [
            remap_id("user_id"),
            "replace(email, '@', '.' || copy || '@') AS email",
            f"CASE WHEN {is_hot_row('t.user_id', 0)} THEN '+000' ELSE copy || phone END AS phone",
        ],
        "shop_products": [
            remap_id("product_id"),
            skew_value("category_id", "1", "t.product_id", 0),
        ],
        "shop_orders": [remap_id("order_id"), skew_key("user_id", "t.order_id", 0)],
        "shop_order_details": [
            remap_id("order_detail_id"),
            skew_key("order_id", "t.order_detail_id", 0),
            skew_key("product_id", "t.order_detail_id", 1),
        ],
        "shop_reviews": [
            remap_id("review_id"),
            skew_key("user_id", "t.review_id", 0),
            skew_key("product_id", "t.review_id", 1),
            skew_value("review_text", "'Fine.'", "t.review_id", 0),
            skew_value("created_at", "TIMESTAMP '2024-06-01'", "t.review_id", 0),
            skew_value("rating", "4", "t.review_id", 0),
        ],
        "shop_loyalty_points": [
            remap_id("loyalty_id"),
            skew_key("user_id", "t.loyalty_id", 0),
        ],
        "audit_log": [
            remap_id("log_id"),
            remap_id("change_id"),
            f"{skew_json('old_data', 't.log_id')} AS old_data",
            f"{skew_json('new_data', 't.log_id')} AS new_data",
        ],
        "topic_messages": [
            remap_id("msg_offset"),
            f"coalesce(encode({skew_json('try(decode(msg_value))', 't.msg_offset')}), msg_value) AS msg_value",
        ],
        "intake_rows": [
            remap_id("intake_id"),
            f"{skew_json('row_json', 't.intake_id')} AS row_json",
        ],
        "delete_requests": [
            remap_id(column)
            for column in ("request_id", "user_id", "product_id", "order_id")
        ],
    }
    replacements["rejected_messages"] = [
        remap_id("reject_id"),
        *replacements["topic_messages"],
    ]
    replacements |= {
        f"replica_{name}": replacements[f"shop_{name}"]
        for name in ("users", "products", "orders")
    }
    for name in (*replacements, "shop_categories", "category_groups"):
        folder = Path(target, f"{name}.parquet")
        folder.mkdir(parents=True)
        replace_clause = (
            f"REPLACE ({', '.join(replacements[name])})" if name in replacements else ""
        )
        for copy_index in range(int(copies) if name in replacements else 1):
            source_query = (
                f"SELECT *, {copy_index} AS copy FROM '{source}/{name}.parquet'"
            )
            query = f"SELECT * EXCLUDE (copy) {replace_clause} FROM ({source_query}) t"
            if name == "topic_messages" and layout == "hot":
                query += f" UNION ALL SELECT {HOT_KEY_MESSAGE} FROM ({source_query}) WHERE msg_offset % 2 = 0"
            duckdb.execute(
                f"COPY ({query}) TO '{folder}/part-{copy_index:02d}.parquet'"
            )


def run(data_dir: str, *names: str) -> None:
    from pyspark.sql import SparkSession

    from tillhouse.catalog import QUERIES

    temp_dir = Path(tempfile.mkdtemp(prefix="run-"))
    dir_settings = {
        "spark.eventLog.dir": str(temp_dir),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
    }
    spark = SparkSession.builder.config(map={**SETTINGS, **dir_settings}).getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    query_intervals = {}
    for name in names or QUERIES:
        start = time.time()
        QUERIES[name](spark, data_dir).write.format("noop").mode("overwrite").save()
        query_intervals[name] = (start, time.time())
        print(f"{name} {time.time() - start:.1f}", end=", ", flush=True)
    event_log = temp_dir / spark.sparkContext.applicationId
    spark.stop()

    tasks_by_stage = defaultdict(list)
    for line in event_log.open():
        if line.startswith('{"Event":"SparkListenerTaskEnd"') and "Task Metrics" in (
            event := json.loads(line)
        ):
            metrics = event["Task Metrics"]
            records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            tasks_by_stage[event["Stage ID"]].append(
                (
                    records_read,
                    metrics["Executor Run Time"],
                    event["Task Info"]["Launch Time"],
                )
            )
    print(
        "\nStages with a task that read over six times its share of the shuffled rows, or took a fifth of the time:"
    )
    for stage_id, tasks in tasks_by_stage.items():
        records_read, run_times_ms, launch_times = zip(*tasks)
        mean_records = sum(records_read) / max(
            len(tasks), int(SETTINGS["spark.sql.shuffle.partitions"])
        )
        if max(records_read) > max(30_000, 6 * mean_records) or max(run_times_ms) > max(
            2500, sum(run_times_ms) / 5
        ):
            name = next(
                name
                for name, (_, end) in query_intervals.items()
                if launch_times[0] / 1000 <= end
            )
            summary = f"rows {max(records_read)}/{sum(records_read)}, ms {max(run_times_ms)}/{sum(run_times_ms)}"
            print(f"{name} #{stage_id}: {len(tasks)} tasks, {summary}")


if __name__ == "__main__":
    {"make": make, "run": run}[sys.argv[1]](*sys.argv[2:])
