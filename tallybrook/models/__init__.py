"""Models trained on Spark: case forecasting, case curve clustering and topic modelling."""
