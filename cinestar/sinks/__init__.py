"""Writers: warehouse tables, month-partitioned layouts, small report and state files."""
