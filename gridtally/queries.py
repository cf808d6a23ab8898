"""Jobs and reports that read a directory of input tables, called as `name(spark, data_dir)`."""

from gridtally.models.anomalies import meter_day_anomaly_scores
from gridtally.models.baseline import meter_baseline_fit
from gridtally.models.faults import meter_fault_classifier
from gridtally.models.forecast import meter_day_ahead_forecast
from gridtally.models.limits import meter_limits_by_clipping
from gridtally.models.load_shapes import load_shape_clusters, similar_load_meters
from gridtally.models.long_gaps import long_gap_estimation, settlement_series
from gridtally.plans.archive import feed_append_resume, feed_validation_quarantine
from gridtally.plans.dimensions import catalog_dimension_upkeep
from gridtally.plans.enrichment import enriched_readings_table
from gridtally.plans.factors import factor_merge_update, factor_table_first_load
from gridtally.plans.maintenance import readings_clustered_rewrite, table_layout_report
from gridtally.plans.topology import topology_snapshot_sync, topology_table_load
from gridtally.plans.variants import (
    channel_rows_export,
    feed_priority_backfill,
    latest_row_upsert,
)
from gridtally.reports.billing import time_of_use_bill
from gridtally.reports.completeness import (
    daily_completeness,
    expected_reading_grid,
    gap_interpolation,
    reading_gap_runs,
)
from gridtally.reports.consumption import (
    channel_daily_totals,
    load_duration_curve,
    monthly_meter_statement,
    rolling_day_consumption,
)
from gridtally.reports.corrections import (
    audit_sample,
    batch_upsert_metrics,
    daily_totals_as_known,
    reading_version_history,
    sequence_tie_conflicts,
)
from gridtally.reports.factors import (
    factor_calendar_fill,
    factor_change_feed,
    factor_validity_runs,
)
from gridtally.reports.feeds import (
    arrival_lateness_profile,
    batch_tick_inventory,
    cross_feed_reconciliation,
    feed_exclusive_rows,
    feed_high_water_marks,
    newest_rows_preview,
)
from gridtally.reports.meters import (
    meter_clock_audit,
    meter_cohort_assignment,
    meter_id_range_audit,
)
from gridtally.reports.outages import regional_outage_events
from gridtally.reports.regional_load import (
    coincident_peak_shares,
    region_calendar_subtotals,
    regional_daily_peak,
    settled_regional_totals,
    top_meters_per_region,
)
from gridtally.reports.rereads import reread_missing_ranges, reread_request_coverage
from gridtally.reports.sketches import (
    approx_heavy_senders,
    approx_reporting_meters,
    approx_value_quantiles,
)
from gridtally.reports.suspect_readings import (
    enrichment_coverage_audit,
    reading_spike_outliers,
    stuck_meter_runs,
)
from gridtally.reports.topology import (
    ninety_day_period_grid,
    region_daily_meter_counts,
    region_transfer_counts,
    topology_interval_audit,
    topology_timeline_repair,
)
from gridtally.reports.topology_history import (
    interval_lineage,
    topology_snapshot_diff,
    topology_version_history,
)
from gridtally.streaming.confirmations import stream_feed_confirmation
from gridtally.streaming.factors import stream_factor_upsert
from gridtally.streaming.logs import stream_drop_resends, stream_overload_alerts
from gridtally.streaming.sessions import stream_reporting_sessions
from gridtally.streaming.silence import stream_silent_meters
from gridtally.streaming.traffic import stream_sliding_traffic

__all__ = sorted(name for name in dir() if not name.startswith("_"))
