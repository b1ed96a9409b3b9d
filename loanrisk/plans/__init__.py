"""End-to-end jobs: each takes a Spark session and a data folder."""
