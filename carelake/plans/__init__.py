"""Jobs: the per-folder query entry points, the full rebuild with audit logs, the
incremental monthly load and header-drift reporting."""
