"""Each job with a reference SQL statement gives the same multiset of rows
as DuckDB over the same tables, on the small folder and on the folder of odd
rows (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from tests.conftest import duck
from tests.helpers import duck_rows, spark_rows
from vigia.plans import cleaning, explore, forecast, mapping, panel, registry, reporting_delay

CASES = {
    "clean_incidents": (cleaning.run_clean_incidents, cleaning.CLEAN_INCIDENTS_SQL),
    "cleaning_stage_counts": (cleaning.run_cleaning_stage_counts, cleaning.CLEANING_STAGE_COUNTS_SQL),
    "unmapped_offences": (cleaning.run_unmapped_offences, cleaning.UNMAPPED_OFFENCES_SQL),
    "lookup_repeated_keys": (cleaning.run_lookup_repeated_keys, cleaning.LOOKUP_REPEATED_KEYS_SQL),
    "lookup_spacing_variants": (cleaning.run_lookup_spacing_variants, cleaning.LOOKUP_SPACING_VARIANTS_SQL),
    "imputed_age": (cleaning.run_imputed_age, cleaning.IMPUTED_AGE_SQL),
    "raw_value_frequencies": (cleaning.run_raw_value_frequencies, cleaning.RAW_VALUE_FREQUENCIES_SQL),
    "monthly_panel": (panel.run_monthly_panel, panel.MONTHLY_PANEL_SQL),
    "neighbourhood_ids": (panel.run_neighbourhood_ids, panel.NEIGHBOURHOOD_IDS_SQL),
    "sparse_monthly_counts": (panel.run_sparse_monthly_counts, panel.SPARSE_MONTHLY_COUNTS_SQL),
    "period_bounds": (panel.run_period_bounds, panel.PERIOD_BOUNDS_SQL),
    "monthly_cumulative_share": (panel.run_monthly_cumulative_share, panel.MONTHLY_CUMULATIVE_SHARE_SQL),
    "panel_rows_per_id": (panel.run_panel_rows_per_id, panel.PANEL_ROWS_PER_ID_SQL),
    "observed_cells_per_neighbourhood": (panel.run_observed_cells_per_neighbourhood,
                                         panel.OBSERVED_CELLS_PER_NEIGHBOURHOOD_SQL),
    "panel_rows_per_month": (panel.run_panel_rows_per_month, panel.PANEL_ROWS_PER_MONTH_SQL),
    "panel_coverage_by_borough": (panel.run_panel_coverage_by_borough, panel.PANEL_COVERAGE_BY_BOROUGH_SQL),
    "category_frequencies": (explore.run_category_frequencies, explore.CATEGORY_FREQUENCIES_SQL),
    "neighbourhood_frequencies": (explore.run_neighbourhood_frequencies, explore.NEIGHBOURHOOD_FREQUENCIES_SQL),
    "distinct_neighbourhood_count": (explore.run_distinct_neighbourhood_count,
                                     explore.DISTINCT_NEIGHBOURHOOD_COUNT_SQL),
    "clean_preview": (explore.run_clean_preview, explore.CLEAN_PREVIEW_SQL),
    "export_clean_csv": (explore.run_export_clean_csv, explore.EXPORT_CLEAN_CSV_SQL),
    "publish_map_points": (explore.run_publish_map_points, explore.PUBLISH_MAP_POINTS_SQL),
    "incident_points": (mapping.run_incident_points, mapping.INCIDENT_POINTS_SQL),
    "incident_point_count": (mapping.run_incident_point_count, mapping.INCIDENT_POINT_COUNT_SQL),
    "map_center": (mapping.run_map_center, mapping.MAP_CENTER_SQL),
    "keyword_search": (mapping.run_keyword_search, mapping.KEYWORD_SEARCH_SQL),
    "map_facet_values": (mapping.run_map_facet_values, mapping.MAP_FACET_VALUES_SQL),
    "map_neighbourhoods": (mapping.run_map_neighbourhoods, mapping.MAP_NEIGHBOURHOODS_SQL),
    "selection_point_counts": (mapping.run_selection_point_counts, mapping.SELECTION_POINT_COUNTS_SQL),
    "map_selection_table": (mapping.run_map_selection_table, mapping.MAP_SELECTION_TABLE_SQL),
    "estimate_unfiled_incidents": (reporting_delay.run_estimate_unfiled_incidents,
                                   reporting_delay.ESTIMATE_UNFILED_INCIDENTS_SQL),
    "latest_model": (registry.run_latest_model, registry.LATEST_MODEL_SQL),
    "stack_neighbourhoods": (None, panel.STACK_NEIGHBOURHOODS_SQL),
    "category_series": (None, panel.CATEGORY_SERIES_SQL),
    "neighbourhood_matrices": (None, panel.NEIGHBOURHOOD_MATRICES_SQL),
    "temporal_split": (None, panel.TEMPORAL_SPLIT_SQL),
    "area_series": (None, None),
    "training_windows": (None, None),
    "last_windows": (None, None),
    "validation_holdout": (None, None),
    "axis_labels": (None, None),
    "month_by_neighbourhood_wide": (None, None),
    "area_next_step_windows": (None, None),
}


def _sequence_sql(name):
    from vigia.plans import sequences

    return getattr(sequences, f"{name.upper()}_SQL")


def _job(name):
    from vigia.plans import sequences

    job, _ = CASES[name]
    return job or getattr(forecast if name == "axis_labels" else sequences, f"run_{name}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} folder")
    df = _job(name)(spark, path)
    got = spark_rows(df)
    want = duck_rows(duck(path), CASES[name][1] or _sequence_sql(name), df.columns)
    assert got == want
