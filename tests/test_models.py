"""Saved models score rows exactly as they did before."""

from ledgerline.plans.models import save_load_fitted_models


def test_reloaded_models_agree(spark, tiny):
    rows = {r.pipeline: r for r in save_load_fitted_models(spark, tiny).collect()}
    cases = spark.read.parquet(f"{tiny}/tumor_cases.parquet").count()
    assert len(rows) == 4 and all(r.n_mismatched == 0 and r.n_scored > 0 for r in rows.values())
    assert all(r.n_scored % cases == 0 for name, r in rows.items() if name.startswith("prep"))
