"""Restartable batch jobs that keep persisted tables up to date."""
