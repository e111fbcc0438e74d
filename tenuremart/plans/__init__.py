"""Jobs that build and maintain the warehouse tables: builds, refreshes, backfills and merges."""
