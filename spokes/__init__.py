"""spokes: Spark jobs for a bike-share data platform.

Raw trip archives, station-information loads and the live station-status feed are
turned into a deduplicated silver layer, a type-2 station history and a star
schema of trip and availability facts, with data checks, a health mart,
operational reports and streaming ingestion.  Every job is a DataFrame plan
that Spark partitions, shuffles and optimises; Python runs only where a
format needs it (zip members, per-station streaming state).
"""

__version__ = "0.1.0"
