import csv
from pathlib import Path

import pytest

from arenalytics.plans import project


def test_user_list_is_sorted_across_part_files(spark, sf001, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        project.raw_to_country_reports(spark, sf001, scratch)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(Path(scratch, "user_list").glob("part-*.csv"))
    places = [int(row["sort_order"]) for part in parts for row in csv.DictReader(part.open(encoding="utf-8", newline=""))]
    assert len(parts) > 1 and places == sorted(places) and places
