"""Tests that bundled repartitioning reduces the shuffle size of a large history without changing its data."""

from datetime import date
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest

from plumecast import runtime
from plumecast.domain import POLLUTANT_COLUMNS, SITE_KEY, WEATHER_COLUMNS
from plumecast.operators.bundles import repartition_bundled
from plumecast.operators.features import FeatureSpec, build_example_calendar
from plumecast.sources.tables import read_table
from tests.support import write_table


def treat_as_large(df, monkeypatch):
    n_tasks = df.sparkSession.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(runtime, "TASK_BYTES", runtime._get_input_bytes(df) / n_tasks)


def measure_shuffle_bytes(df):
    sc = df.sparkSession.sparkContext
    job_tag = uuid4().hex
    sc.addJobTag(job_tag)
    df.write.format("noop").mode("overwrite").save()
    sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc._jsc.sc().statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(job_tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize("order", ["site_id", "obs_date"])
def test_large_history_calendar_shuffles_fewer_bytes_than_plain_repartition(
    spark, tmp_path, monkeypatch, order
):
    rng, (site_ids, day_offsets) = np.random.default_rng(0), np.divmod(
        np.arange(40_000), 1000
    )
    columns = {
        "site_id": site_ids,
        "obs_date": np.datetime64("2020-01-01") + day_offsets,
    }
    columns |= {
        name: rng.lognormal(3, size=len(day_offsets)) for name in POLLUTANT_COLUMNS
    }
    columns |= {
        name: rng.integers(200, size=len(day_offsets)) for name in WEATHER_COLUMNS
    }
    write_table(tmp_path, "daily_history", pa.table(columns).sort_by(order))
    history_df = read_table(spark, str(tmp_path), "daily_history")
    treat_as_large(history_df, monkeypatch)
    baseline_bytes = measure_shuffle_bytes(
        runtime.repartition_by_size(history_df, SITE_KEY)
    )
    assert (
        0
        < measure_shuffle_bytes(build_example_calendar(history_df, FeatureSpec("NO2")))
        < 0.65 * baseline_bytes
    )


def test_preserves_extreme_values_nulls_and_duplicates(spark, tmp_path, monkeypatch):
    extreme_row = (
        1,
        date.min,
        -0.0,
        np.inf,
        -(2**63),
        2**63 - 1,
        -1,
        0,
        127,
        128,
        2**53 + 1,
    )
    byte_boundary_row = (
        1,
        date.max,
        5e-324,
        0.1,
        -257,
        -256,
        -129,
        -128,
        255,
        256,
        None,
    )
    write_table(
        tmp_path,
        "daily_history",
        [
            extreme_row,
            (2,),
            byte_boundary_row,
            (None, date(1969, 12, 31)),
            extreme_row,
            (),
        ],
    )
    history_df = read_table(spark, str(tmp_path), "daily_history")
    treat_as_large(history_df, monkeypatch)
    actual_df = repartition_bundled(history_df, SITE_KEY)
    assert actual_df is not history_df and actual_df.dtypes == history_df.dtypes
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, history_df.collect())
    )
