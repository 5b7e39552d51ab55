"""Materialized aggregates that dashboards and reports read instead of the fact table."""
