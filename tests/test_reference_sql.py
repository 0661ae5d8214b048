"""Jobs compared with their reference SQL, run by DuckDB over the same tables."""

import os
import tempfile

import duckdb
import pandas as pd
import pytest

from spokes.jobs import checks, core, reports
from spokes.plans.health import LATEST_RUN_SUMMARY_SQL
from spokes.plans.quality import ACCEPTED_VALUES_SQL
from spokes.plans.reconcile import INGEST_RATE_SQL
from spokes.plans.reports import STATION_DAILY_USAGE_SQL
from spokes.plans.staging import STAGED_TRIPS_SQL
from spokes.sources.tables import RAW_TABLES

CASES = [
    ("stage_trips", core.stage_trips, STAGED_TRIPS_SQL),
    ("latest_run_summary", checks.latest_run_summary, LATEST_RUN_SUMMARY_SQL),
    ("check_accepted_values", checks.check_accepted_values, ACCEPTED_VALUES_SQL),
    ("station_daily_usage", reports.station_daily_usage, STATION_DAILY_USAGE_SQL),
    ("ingest_rate_per_minute", reports.ingest_rate_per_minute, INGEST_RATE_SQL),
]


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetch_df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = pd.to_datetime(out[c]).dt.tz_localize(None).astype("datetime64[us]")
            if (col.dropna() == col.dropna().dt.normalize()).all():
                out[c] = col.dt.date.map(str)
            else:
                out[c] = col
        elif pd.api.types.is_float_dtype(out[c]):
            out[c] = out[c].round(9)
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: str(v) if v is not None and not (isinstance(v, float) and pd.isna(v)) else None)
    out = out.astype(object).where(out.notna(), None)
    return out.sort_values(list(out.columns), key=lambda s: s.map(lambda v: (v is None, str(v)))).reset_index(drop=True)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, name, job, sql):
    folder = os.path.join(data_dir, "sf0.01")
    got = job(spark, folder).toPandas()
    want = _duck(folder, sql)
    got, want = _norm(got), _norm(want[list(got.columns)])
    assert len(got) == len(want)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)
