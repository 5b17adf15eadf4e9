"""Forecasts of outcomes, customer returns and demand, trained only on data before a cutoff."""
