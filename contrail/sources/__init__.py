"""Sources: landed feed snapshots and stored tables."""
