"""Scans and sinks: project tables, raw CSV, prepared splits and model bundles."""
