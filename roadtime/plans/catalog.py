"""Every job by name, for the command line and for callers that pick a job at run time."""

from __future__ import annotations

from roadtime.plans import features, forecasts, models, movements, network, quality, traffic

JOBS = {
    "link_window_travel_times": traffic.link_window_travel_times,
    "freeflow_errors": traffic.freeflow_errors,
    "freeflow_metrics": traffic.freeflow_metrics,
    "freeflow_metrics_by_link": traffic.freeflow_metrics_by_link,
    "worst_freeflow_windows": traffic.worst_freeflow_windows,
    "best_freeflow_windows": traffic.best_freeflow_windows,
    "most_overpredicted_windows": traffic.most_overpredicted_windows,
    "most_underpredicted_windows": traffic.most_underpredicted_windows,
    "scored_preview": traffic.scored_preview,
    "duration_text": traffic.duration_text,
    "travel_time_flags": traffic.travel_time_flags,
    "hourly_link_profile": traffic.hourly_link_profile,
    "busiest_windows": traffic.busiest_windows,
    "slowest_links": traffic.slowest_links,
    "network_time_profile": traffic.network_time_profile,
    "link_traffic_summary": traffic.link_traffic_summary,
    "multi_duration_window_aggregate": traffic.multi_duration_window_aggregate,
    "congestion_ratios": traffic.congestion_ratios,
    "validate_traversals": quality.validate_traversals,
    "validate_road_links": quality.validate_road_links,
    "dedup_traversals": quality.dedup_traversals,
    "null_audit": quality.null_audit,
    "single_link_rows": quality.single_link_rows,
    "orphan_traversals": quality.orphan_traversals,
    "busy_links": quality.busy_links,
    "cohort_ids": quality.cohort_ids,
    "cohort_coverage": quality.cohort_coverage,
    "hourly_raw_rows": quality.hourly_raw_rows,
    "hourly_averages_typed": quality.hourly_averages_typed,
    "hourly_calibration_gap": quality.hourly_calibration_gap,
    "approx_travel_time_quantiles": quality.approx_travel_time_quantiles,
    "approx_distinct_vehicles": quality.approx_distinct_vehicles,
    "node_degrees": network.node_degrees,
    "link_neighbours": network.link_neighbours,
    "neighbour_attribute_stats": network.neighbour_attribute_stats,
    "neighbour_reach_counts": network.neighbour_reach_counts,
    "dead_end_links": network.dead_end_links,
    "link_metadata_job": network.link_metadata_job,
    "link_occupancy": features.link_occupancy,
    "occupancy_peaks": features.occupancy_peaks,
    "traversal_features_job": features.traversal_features_job,
    "window_aggregate_job": features.window_aggregate_job,
    "training_table_job": features.training_table_job,
    "capped_link_rows": features.capped_link_rows,
    "cohort_window_rows": features.cohort_window_rows,
    "split_assignment": features.split_assignment,
    "feature_vectors": features.feature_vectors,
    "conform_traversals": features.conform_traversals,
    "conform_link_metadata": network.conform_link_metadata,
    "network_model_job": models.network_model_job,
    "network_importances": models.network_importances,
    "fine_boosted_network_model": models.fine_boosted_network_model,
    "gain_importances": models.gain_importances,
    "split_importances": models.split_importances,
    "network_linear_coefficients": models.network_linear_coefficients,
    "network_metrics_by_link": models.network_metrics_by_link,
    "network_error_by_hour": models.network_error_by_hour,
    "model_comparison": models.model_comparison,
    "hourly_linear_model_job": models.hourly_linear_model_job,
    "hourly_boosted_model_job": models.hourly_boosted_model_job,
    "normalized_hourly_model": models.normalized_hourly_model,
    "link_speed_profile": traffic.link_speed_profile,
    "congestion_episodes": traffic.congestion_episodes,
    "neighbour_occupancy_long": features.neighbour_occupancy_long,
    "turn_flows": movements.turn_flows,
    "trip_summary_job": movements.trip_summary_job,
    "fastest_times_from_link": movements.fastest_times_from_link,
    "hourly_model_comparison": models.hourly_model_comparison,
    "travel_time_forecast_job": forecasts.travel_time_forecast_job,
    "complete_travel_time_table_job": forecasts.complete_travel_time_table_job,
    "tune_network_model_job": forecasts.tune_network_model_job,
    "network_areas": network.network_areas,
    "routable_network_job": network.routable_network_job,
    "merged_roads": network.merged_roads,
    "congestion_spread": movements.congestion_spread,
    "vehicles_together": movements.vehicles_together,
    "network_error_report_job": models.network_error_report_job,
}
