"""Word counts, regional case reports and per-minute streaming means on Apache Spark."""
