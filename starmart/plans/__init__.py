"""Multi-step loads that write tables: raw load, mart load, backfill, refresh."""
