"""Readers: recursive file scans, table scans, landed JSON Lines, file listings."""
