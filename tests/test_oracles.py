"""Jobs compared with independent SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from blockwatch.plans import (
     cycle, cycle_sql, panels, panels_sql, persistent, persistent_sql, publishing, quality,
    records, records_sql, spatial, spatial_sql,
)

TABLES = ["cad_calls", "rms_reports", "dv_blocklist", "incident_type_map", "call_type_categories", "cycle_calendar",
          "gazetteer", "patrol_zones", "street_segments"]


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet/**/*.parquet', "
                    f"union_by_name=true)" if os.path.isdir(os.path.join(data_dir, t + ".parquet")) else
                    f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(data_dir, t)}.parquet'")
    return con.execute(sql).fetchall()


def _key(row):
    return tuple("" if v is None else (f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def same_rows(got, want):
    """Equal multisets of rows; floating values compare with a relative tolerance of 1e-9."""
    import math

    if len(got) != len(want):
        return False
    for a, b in zip(sorted(map(tuple, got), key=_key), sorted(map(tuple, want), key=_key)):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif ("" if x is None else str(x)) != ("" if y is None else str(y)):
                return False
    return True


@pytest.mark.parametrize("job,sql", [
    (persistent.exclude_sensitive_reports, persistent.REPORT_EXCLUSION_SQL),
    (persistent.unified_events, persistent_sql.UNIFIED_EVENTS_SQL),
    (persistent.persistent_hotspots, persistent_sql.PERSISTENT_HOTSPOTS_SQL),
    (persistent.risk_classes, persistent_sql.RISK_CLASSES_SQL),
    (persistent.deployment_tiers, persistent_sql.DEPLOYMENT_TIERS_SQL),
    (persistent.briefing_table, persistent_sql.BRIEFING_TABLE_SQL),
    (panels.citywide_weekly_trend, persistent_sql.CITYWIDE_WEEKLY_TREND_SQL),
    (panels.post_workload, persistent_sql.POST_WORKLOAD_SQL),
    (panels.year_over_year, persistent_sql.YEAR_OVER_YEAR_SQL),
    (panels.temporal_distribution, persistent_sql.TEMPORAL_DISTRIBUTION_SQL),
    (cycle.cycle_scores, cycle_sql.CYCLE_SCORES_SQL),
    (cycle.patrol_feedback, cycle_sql.PATROL_FEEDBACK_SQL),
    (cycle.top_locations, cycle_sql.TOP_LOCATIONS_SQL),
    (cycle.cycle_scores_backfill, cycle_sql.CYCLE_SCORES_BACKFILL_SQL),
    (panels.rolling_outliers, panels_sql.ROLLING_OUTLIERS_SQL),
    (panels.classify_hotspots, panels_sql.CLASSIFY_HOTSPOTS_SQL),
    (panels.cycle_movers, panels_sql.CYCLE_MOVERS_SQL),
    (panels.effectiveness, panels_sql.EFFECTIVENESS_SQL),
    (panels.cycle_rollup, panels_sql.CYCLE_ROLLUP_SQL),
    (spatial.getis_ord, spatial_sql.GETIS_ORD_SQL),
    (spatial.local_moran, spatial_sql.LOCAL_MORAN_SQL),
    (spatial.kernel_density, spatial_sql.KERNEL_DENSITY_SQL),
    (panels.top_by_post, persistent_sql.TOP_BY_POST_SQL),
    (spatial.geocode_locations, persistent_sql.GEOCODE_LOCATIONS_SQL),
    (spatial.priority_overlay, spatial_sql.PRIORITY_OVERLAY_SQL),
    (spatial.displacement, spatial_sql.DISPLACEMENT_SQL),
    (spatial.point_features, persistent_sql.POINT_FEATURES_SQL),
    (records.property_loss, records_sql.PROPERTY_LOSS_SQL),
    (records.revised_records, records_sql.REVISED_RECORDS_SQL),
    (quality.cycle_readiness, records_sql.CYCLE_READINESS_SQL),
    (publishing.publish_cycles, cycle_sql.PUBLISH_CYCLES_SQL),
    (panels.patrol_schedule, records_sql.PATROL_SCHEDULE_SQL),
])
def test_job_matches_sql(spark, small_dir, job, sql):
    got = [tuple(r) for r in job(spark, small_dir).collect()]
    want = duck(small_dir, sql)
    assert same_rows(got, want)
