"""Registry of all jobs and their reference SQL queries, where available."""

from pitwall.plans import (
    dominance,
    dominance_sql,
    drivers,
    drivers_sql,
    ingestion,
    ingestion_sql,
    performance,
    performance_sql,
    quality,
    quality_sql,
    seasons,
    seasons_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    venues,
    venues_sql,
    versions,
    versions_sql,
)

JOBS_WITH_SQL = {
    ingestion.ingest_all_feeds: ingestion_sql.LOAD_REPORTS,
    ingestion.reload_earlier_delivery: ingestion_sql.RESULTS_AFTER_RELOAD,
    ingestion.quarantine_summary: ingestion_sql.REJECTED_RECORDS,
    dominance.dominant_drivers: dominance_sql.DOMINANT_DRIVERS,
    dominance.dominant_teams: dominance_sql.DOMINANT_TEAMS,
    dominance.dominant_teams_era: dominance_sql.DOMINANT_TEAMS_OF_ERA,
    dominance.driver_ranking: dominance_sql.DRIVER_RANKING,
    dominance.team_ranking: dominance_sql.TEAM_RANKING,
    dominance.top_driver_trend: dominance_sql.TOP_DRIVER_TREND,
    dominance.top_team_trend: dominance_sql.TOP_TEAM_TREND,
    storage.overwrite_race_partitions: storage_sql.LAPS_OF_LATEST_DELIVERY_PER_RACE,
    storage.drop_and_append_races: storage_sql.RACE_REPLACEMENTS,
    storage.partition_results_by_constructor: storage_sql.RESULTS_PER_CONSTRUCTOR,
    storage.external_results_table: storage_sql.RESULTS_PER_STATUS,
    storage.managed_season_table: storage_sql.SEASON_SHEET,
    storage.append_to_typed_table: storage_sql.APPENDED_EXTRACT,
    storage.insert_missing_qualifying: storage_sql.FIRST_DELIVERED_QUALIFYING,
    storage.rescore_top_ten: storage_sql.RESCORED_RESULTS,
    storage.delete_unscored_results: storage_sql.RESULTS_WITHOUT_UNSCORED,
    storage.season_views: storage_sql.SEASONS_BY_SOURCE,
    versions.driver_change_history: versions_sql.DRIVER_CHANGES,
    versions.results_history_summary: versions_sql.RESULT_VERSIONS,
    versions.results_as_of_version: versions_sql.RESULTS_AT_SECOND_VERSION,
    versions.lap_times_as_of_timestamp: versions_sql.LAPS_AT_AUDIT_TIMESTAMP,
    versions.restore_deleted_drivers: versions_sql.DRIVERS_AFTER_RESTORE,
    versions.prune_results_history: versions_sql.ENTRIES_AFTER_PRUNING,
    versions.append_delete_log: versions_sql.PIT_STOP_WRITE_LOG,
    quality.landing_profile: quality_sql.DELIVERY_PROFILE,
    quality.partition_profile: quality_sql.RACE_PROFILE,
    quality.duplicate_result_keys: quality_sql.DUPLICATE_ENTRIES,
    quality.delivery_reconcile: quality_sql.RECONCILED_DELIVERIES,
    quality.orphan_results: quality_sql.ORPHAN_RESULTS,
    quality.merge_key_violations: quality_sql.KEY_VIOLATIONS,
    quality.laps_against_results: quality_sql.LAP_DISCREPANCIES,
    seasons.standings_movement: seasons_sql.STANDINGS_MOVEMENT,
    seasons.touched_season_rows: seasons_sql.AFFECTED_SEASON_ROWS,
    seasons.championship_progression: seasons_sql.CHAMPIONSHIP_PROGRESSION,
    seasons.season_summary: seasons_sql.SEASON_SUMMARY,
    seasons.driver_points_rank: seasons_sql.DRIVER_POINTS_RANK,
    seasons.season_comparison: seasons_sql.DRIVER_SEASONS_SIDE_BY_SIDE,
    seasons.team_season_comparison: seasons_sql.TEAM_SEASONS_SIDE_BY_SIDE,
    seasons.returning_drivers: seasons_sql.RETURNING_DRIVERS,
    seasons.departed_drivers: seasons_sql.DEPARTED_DRIVERS,
    seasons.team_lineup_comparison: seasons_sql.LINEUP_COMPARISON,
    drivers.drivers_by_nationality_and_birth: drivers_sql.SCOUTED_DRIVERS,
    drivers.driver_derived_fields: drivers_sql.DISPLAY_FIELDS,
    drivers.youngest_drivers: drivers_sql.YOUNGEST_DRIVERS,
    drivers.driver_age_rank: drivers_sql.AGE_RANK,
    drivers.sorted_driver_list: drivers_sql.NUMBERED_LIST,
    drivers.driver_list_preview: drivers_sql.DRIVER_LIST_PREVIEW,
    drivers.nationality_number_counts: drivers_sql.NUMBER_GROUPS,
    venues.season_opening_races: venues_sql.OPENING_RACES,
    venues.circuits_with_season_races: venues_sql.CIRCUITS_WITH_RACES,
    venues.season_races_with_circuit: venues_sql.RACES_WITH_CIRCUIT,
    venues.season_calendar_coverage: venues_sql.FULL_CALENDAR,
    venues.season_host_circuits: venues_sql.HOST_CIRCUITS,
    venues.season_idle_circuits: venues_sql.IDLE_CIRCUITS,
    venues.race_circuit_pairs: venues_sql.VENUE_GRID,
    performance.qualifying_to_finish: performance_sql.QUALIFYING_CONVERSION,
    performance.pit_stop_team_ranking: performance_sql.PIT_CREW_RANKING,
    performance.fastest_laps_per_race: performance_sql.FASTEST_LAPS,
    streams.stream_latest_results: streams_sql.LATEST_RESULTS,
    streams.stream_constructor_standings: streams_sql.LIVE_CONSTRUCTOR_STANDINGS,
    streams.stream_lap_totals: streams_sql.LAP_TOTALS,
    streams.stream_landed_result_files: streams_sql.RESULT_FILE_RECEIPTS,
}

# These jobs also return the write timestamp in the specified column.
JOBS_WITH_SQL_AND_TIMESTAMP = {
    ingestion.ingest_circuits: (ingestion_sql.PROCESSED_CIRCUITS, "ingestion_date"),
    ingestion.ingest_races: (ingestion_sql.PROCESSED_RACES, "ingestion_date"),
    ingestion.ingest_constructors: (
        ingestion_sql.PROCESSED_CONSTRUCTORS,
        "ingestion_date",
    ),
    ingestion.ingest_drivers: (ingestion_sql.PROCESSED_DRIVERS, "ingestion_date"),
    ingestion.ingest_results: (ingestion_sql.PROCESSED_RESULTS, "ingestion_date"),
    ingestion.ingest_pit_stops: (ingestion_sql.PROCESSED_PIT_STOPS, "ingestion_date"),
    ingestion.ingest_lap_times: (ingestion_sql.PROCESSED_LAP_TIMES, "ingestion_date"),
    ingestion.ingest_qualifying: (ingestion_sql.PROCESSED_QUALIFYING, "ingestion_date"),
    versions.convert_to_versioned: (versions_sql.CONVERTED_DRIVERS, "changed_at"),
}

# Fitted values differ in their least significant digits, so compare them with a tolerance.
JOBS_WITH_SQL_AND_TOLERANCE = {performance.stint_pace: performance_sql.STINT_PACE}

JOBS_WITHOUT_SQL = (
    quality.approx_feed_cardinality,
    performance.approx_lap_time_percentiles,
    performance.teammate_groups,
    performance.driver_team_strength,
    performance.predict_top_ten,
)

ALL_JOBS = (
    *JOBS_WITHOUT_SQL,
    *JOBS_WITH_SQL_AND_TIMESTAMP,
    *JOBS_WITH_SQL_AND_TOLERANCE,
    *JOBS_WITH_SQL,
)
