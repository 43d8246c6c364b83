"""Warehouse tables, load pipelines, repeatable reloads and the audit log."""
