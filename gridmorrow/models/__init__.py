"""The forecasting model."""
