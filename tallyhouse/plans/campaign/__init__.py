"""Exploratory analysis of a bank's deposit campaign dataset, which has one row per client call."""
