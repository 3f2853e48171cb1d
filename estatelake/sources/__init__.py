"""Readers and writers: landed tables, CSV files and exports, warehouse tables."""
