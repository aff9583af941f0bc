"""End-to-end reports, forecasts and jobs built from the operators."""
