"""Analyses and the churn model pipeline, as DataFrame functions over ``Tables``."""
