"""Each job against its check SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from hailgrid.plans import  maps, outputs, scores
from tests.conftest import assert_same_rows, duckdb_views, tables_dir

ORDERED = {"rank_risky_tracts", "rank_risky_tracts_combined", "state_options"}


SAVING_JOBS = [
    (outputs.write_centroid_layers, maps.WRITE_CENTROID_LAYERS_SQL),
    (outputs.load_or_compute_scores, scores.SCORE_TRACTS_COMBINED_SQL),
    (outputs.reload_scored_with_income, outputs.RELOAD_SCORED_WITH_INCOME_SQL),
    (outputs.tract_dimension_saved, scores.ENRICH_TRACTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", SAVING_JOBS, ids=[j.__name__ for j, _ in SAVING_JOBS])
def test_saving_job_returns_what_its_check_sql_states(spark, data_root, folder, job, sql):
    path = tables_dir(data_root, folder)
    actual = job(spark, path).toPandas()
    expected = duckdb_views(path).execute(sql).df()
    assert_same_rows(actual, expected[list(actual.columns)])
