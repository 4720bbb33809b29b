"""Models trained across all businesses: seasonality, segmentation, shortage risk, forecasts and ledger categories."""
