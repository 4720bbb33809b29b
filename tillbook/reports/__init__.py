"""The ten reports for business owners, available as DataFrames and as published SQL views."""
