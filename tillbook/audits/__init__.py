"""Completeness checks, reconciliations and detection of suspicious charges."""
