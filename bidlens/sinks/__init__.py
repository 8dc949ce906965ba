"""Writers: report tables, text exports, JDBC, and stores that are upserted."""
