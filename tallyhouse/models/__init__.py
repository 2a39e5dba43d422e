"""Statistical models for sales forecasting, payment risk, segmentation and customer matching."""
