"""Market reports for dashboards and analysts, computed from the history table and snapshots."""
