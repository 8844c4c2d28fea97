"""Audits that report on load results and detect data issues the quality rules miss."""
