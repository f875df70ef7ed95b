"""Forecasting and estimation models. All are deterministic and fitted on the cluster."""
