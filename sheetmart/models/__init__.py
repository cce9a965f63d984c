"""Regression models for predicting purchase price."""
