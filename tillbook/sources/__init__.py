"""Definitions of the five feeds, and readers for tables, CSV folders and uploaded statements."""
