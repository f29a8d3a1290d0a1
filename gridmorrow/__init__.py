"""Day-ahead electricity load forecasting for many series at once, on Apache Spark."""
