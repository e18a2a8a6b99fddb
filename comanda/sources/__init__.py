"""Readers for landed feeds, warehouse tables and event files."""
