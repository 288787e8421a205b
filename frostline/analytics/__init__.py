"""Reports on location climate and per-sensor time series."""
