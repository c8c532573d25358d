"""Readers for raw agency CSV lines, update-message logs and history documents."""
