"""Every job by name, for command-line runs and tests."""

from __future__ import annotations

from contrail.plans import enrichment, flights, models, positions, segments, streams, turnarounds, weather

JOBS = {
        # flight records
        "airport_code_normalization": flights.airport_code_normalization,
        "clock_padding": flights.clock_padding,
        "clock_parsing": flights.clock_parsing,
        "flight_date_parsing": flights.flight_date_parsing,
        "flight_year_month": flights.flight_year_month,
        "event_time_rounding": flights.event_time_rounding,
        "departure_delay_minutes": flights.departure_delay_minutes,
        "flight_legs_dedupe": flights.flight_legs_dedupe,
        "duplicate_flight_report": flights.duplicate_flight_report,
        "late_file_rows": flights.late_file_rows,
        "flight_hub_filter": flights.flight_hub_filter,
        "flight_legs_validation": flights.flight_legs_validation,
        "hub_daily_operations": flights.hub_daily_operations,
        "hub_hourly_departure_profile": flights.hub_hourly_departure_profile,
        "route_on_time_performance": flights.route_on_time_performance,
        "delay_percentiles_approx": flights.delay_percentiles_approx,
        "flight_file_repair": flights.flight_file_repair,
        "hub_turnaround_times": turnarounds.hub_turnaround_times,
        "late_inbound_delay": turnarounds.late_inbound_delay,
        "hub_ground_peak": turnarounds.hub_ground_peak,
        # segments and aircraft types
        "segment_canonical_scan": segments.segment_canonical_scan,
        "segment_file_layout_report": segments.segment_file_layout_report,
        "carrier_hub_segment_filter": segments.carrier_hub_segment_filter,
        "numeric_key_coercion": segments.numeric_key_coercion,
        "segment_dedupe_keep_first": segments.segment_dedupe_keep_first,
        "aircraft_code_normalization": segments.aircraft_code_normalization,
        "description_normalization": segments.description_normalization,
        "aircraft_lookup_last_wins": segments.aircraft_lookup_last_wins,
        "aircraft_lookup_conflicts": segments.aircraft_lookup_conflicts,
        "segment_aircraft_description": segments.segment_aircraft_description,
        "segment_summary_merge": segments.segment_summary_merge,
        "segment_network_merge": segments.segment_network_merge,
        "route_month_capacity": segments.route_month_capacity,
        "busiest_routes_topk": segments.busiest_routes_topk,
        "aircraft_mix_by_route_month": segments.aircraft_mix_by_route_month,
        "hub_reachability": segments.hub_reachability,
        # weather
        "weather_observation_scan": weather.weather_observation_scan,
        "quarter_hour_rounding": weather.quarter_hour_rounding,
        "weather_buckets": weather.weather_buckets,
        "weather_bucket_fill": weather.weather_bucket_fill,
        "station_bucket_gaps": weather.station_bucket_gaps,
        "weather_station_monthly_stats": weather.weather_station_monthly_stats,
        # enrichment
        "flight_aircraft_enrichment": enrichment.flight_aircraft_enrichment,
        "route_month_aircraft": enrichment.route_month_aircraft,
        "aircraft_code_backfill": enrichment.aircraft_code_backfill,
        "aircraft_coverage_by_month": enrichment.aircraft_coverage_by_month,
        "flight_weather_enrichment": enrichment.flight_weather_enrichment,
        "weather_coverage_by_hub_month": enrichment.weather_coverage_by_hub_month,
        "weather_delay_profile": enrichment.weather_delay_profile,
        "full_flight_enrichment": enrichment.full_flight_enrichment,
        "flight_export_enrichment": enrichment.flight_export_enrichment,
        # positions
        "route_batches": positions.route_batches,
        "request_plan": positions.request_plan,
        "response_retry_resolve": positions.response_retry_resolve,
        "failed_request_report": positions.failed_request_report,
        "position_refetch_plan": positions.position_refetch_plan,
        "response_unnest": positions.response_unnest,
        "position_dedupe": positions.position_dedupe,
        "position_bbox_filter": positions.position_bbox_filter,
        "position_attribute_filter": positions.position_attribute_filter,
        "snapshot_limit": positions.snapshot_limit,
        "position_ingest": positions.position_ingest,
        "ingest_counts": positions.ingest_counts,
        "positions_to_csv": positions.positions_to_csv,
        "airspace_load_by_tick": positions.airspace_load_by_tick,
        "flight_track_summary": positions.flight_track_summary,
        "route_speed_profile": positions.route_speed_profile,
        "distinct_flights_per_route_approx": positions.distinct_flights_per_route_approx,
        "position_gap_report": positions.position_gap_report,
        "route_month_delay_by_aircraft": enrichment.route_month_delay_by_aircraft,
        "weather_delay_by_visibility": enrichment.weather_delay_by_visibility,
        "position_weather_enrichment": enrichment.position_weather_enrichment,
        # cross-source matching and models
        "track_to_leg_matching": models.track_to_leg_matching,
        "cancellation_risk_model": models.cancellation_risk_model,
        "arrival_time_model": models.arrival_time_model,
        # streaming
        "position_stream_ingest": streams.position_stream_ingest,
        "position_table_compaction": streams.position_table_compaction,
        "weather_stream_buckets": streams.weather_stream_buckets,
        "flight_stream_weather": streams.flight_stream_weather,
}
