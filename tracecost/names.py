"""Default warehouse table names."""

SESSIONS = "sessions"
CALLS = "calls"
ATTEMPTS = "attempts"
AUDIT = "calibration_audit"
ACCEPTED_CALLS = "accepted_calls"
QUARANTINE = "quarantined_calls"
DAILY_COSTS = "daily_costs"
COUNTED_SESSIONS = "counted_sessions"
KNOWN_HARNESSES = "known_harnesses"
MART_SUBTOTALS = "mart_subtotals"
ANALYST_VIEW = "analyst_view"

COST_MART = "cost_per_success_mart"
ANOMALY_MART = "cost_anomalies_mart"
RECONCILIATION_MART = "success_reconciliation_mart"

# Suffixes appended to a table's name for its rejected rows and its rejected files.
REJECTED_SUFFIX = "kept_out"
REJECTED_FILES = "rejected_files"
