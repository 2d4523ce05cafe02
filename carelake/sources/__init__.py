"""Reading monthly exports (tables or CSV files), header-drift reports and storage."""
