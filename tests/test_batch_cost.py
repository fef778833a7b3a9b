"""Tests that incremental load cost depends on the affected data, not the warehouse size.

Cost comes from Spark's event log, which must be enabled at startup, so loads run in a subprocess.
"""

from __future__ import annotations

import json
import subprocess
import sys
from collections import Counter
from pathlib import Path

from tests.builders import NOW, make_envelope, make_df
from tests.conftest import SPARK_CONF
from tillhouse.plans.star import load_envelopes, load_star_schema
from tillhouse.queries.inputs import create_seeded_warehouse
from tillhouse.session import build_session
from tillhouse.sources.envelopes import parse_envelopes
from tillhouse.sources.scratch import materialize
from tillhouse.tables import ENVELOPES, FACT_ORDERS, OPERATIONAL_TABLES, ORDERS


def run_loads(data_dir: str, work_dir: str) -> None:
    """Build the star schema, then incrementally load one order for a returning customer."""
    extra_conf = {
        "spark.checkpoint.dir": f"{work_dir}/shared",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": work_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = build_session("batch cost", SPARK_CONF | extra_conf)
    warehouse = create_seeded_warehouse(spark, data_dir, *OPERATIONAL_TABLES)
    order_counts_df = (
        warehouse.read(ORDERS).groupBy("restaurant_id", "customer_id").count()
    )
    restaurant_id, customer_id, _ = (
        order_counts_df.filter("count = 5").orderBy("customer_id").first()
    )
    envelope = make_envelope(1, 2**60, restaurant=restaurant_id, customer=customer_id)
    parsed_df = materialize(parse_envelopes(make_df(spark, ENVELOPES, [envelope])))

    spark.sparkContext.setLocalProperty("load", "whole")
    load_star_schema(warehouse, NOW)
    spark.sparkContext.setLocalProperty("load", "batch")
    load_envelopes(warehouse, parsed_df, NOW)
    spark.sparkContext.setLocalProperty("load", None)
    assert warehouse.read(FACT_ORDERS, parsed_df.select("order_id")).count() == 1
    spark.stop()


def count_jobs_and_rows_read(event_log: Path) -> tuple[Counter, Counter]:
    job_counts = Counter()
    rows_read = Counter()
    load_by_stage = {}
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerJobStart":
            load = event["Properties"].get("load")
            job_counts[load] += 1
            load_by_stage |= dict.fromkeys(event["Stage IDs"], load)
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            task_rows_read = event["Task Metrics"]["Input Metrics"]["Records Read"]
            rows_read[load_by_stage[event["Stage ID"]]] += task_rows_read
    return job_counts, rows_read


def test_incremental_load_costs_fraction_of_full_load(medium_data, tmp_path):
    command = [sys.executable, "-m", __name__, medium_data, str(tmp_path)]
    subprocess.run(command, cwd=Path(__file__).parent.parent, check=True, timeout=900)
    job_counts, rows_read = count_jobs_and_rows_read(next(tmp_path.glob("local-*")))
    assert rows_read["batch"] < rows_read["whole"] / 10
    assert job_counts["batch"] < job_counts["whole"]
    # All staging data is cleaned up except the parsed envelope, which the caller materialized.
    assert len(list(tmp_path.glob("shared/tillhouse/stage-*"))) == 1


if __name__ == "__main__":
    run_loads(*sys.argv[1:])
