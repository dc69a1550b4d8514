"""Gold refreshed in one run, and published only after its tests."""

import posixpath

import pytest

from civicflow.config import DEFAULT_AS_OF, BusinessRules
from civicflow.plans.layers import Layers
from civicflow.plans.refresh import gold_incremental_run

from rows import bronze_df, bronze_row, ts


def request(key, created, **more):
    values = {"agency": "NYPD", "complaint_type": "Noise", "borough": "Bronx", "status": "Closed", "community_board": "01 BRONX", "closed_date": ts(created)}
    return bronze_row(unique_key=key, created_date=ts(created), **values | more)


OLD = [request("1", "2026-05-01 10:00:00"), request("2", "2026-06-20 10:00:00", agency="DOT")]
NEW = [*OLD, request("3", "2026-07-01 10:00:00", agency="DSNY", complaint_type="Rodent"), request("4", "2026-05-02 10:00:00")]


def layers(spark, folder, rows):
    made = Layers(spark, None, DEFAULT_AS_OF, bronze=bronze_df(spark, rows), rules=BusinessRules(), work_dir=str(folder))
    for name in Layers.GOLD_TABLES:
        made.table(name)
    return made


def test_refresh_counts_keys_and_settles(spark, tmp_path):
    prior = layers(spark, tmp_path / "gold", OLD)
    silver = layers(spark, tmp_path / "new", NEW).silver()
    report = {r["table_name"]: tuple(r)[1:] for r in gold_incremental_run(spark, prior.work_dir, silver, BusinessRules(), DEFAULT_AS_OF).collect()}
    # request 4 is older than the lookback, so the fact takes it at the next full build
    assert report["fact_requests"] == (2, 3, 1, 0)
    assert report["dim_agency"] == (2, 3, 1, 0) and report["dim_complaint_type"] == (1, 2, 1, 0) and report["dim_location"] == (1, 1, 0, 0)
    assert report["mart_complaint_trends"] == (2, 3, 1, 0)
    contents = lambda: {n: sorted(map(repr, spark.read.parquet(posixpath.join(prior.work_dir, n)).collect())) for n in Layers.GOLD_TABLES}
    before = contents()
    again = gold_incremental_run(spark, prior.work_dir, silver, BusinessRules(), DEFAULT_AS_OF).collect()
    assert all(r["rows_added"] == r["rows_removed"] == 0 for r in again) and contents() == before
