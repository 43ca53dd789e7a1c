"""Data quality reports on completeness, timeliness, delivery frequency and anomalies."""
