"""Readers for the panel's inputs: saved feed tables, the landing table and metadata lists."""

from panelkit.sources.tables import read_table, PanelInputs, load_inputs

__all__ = ["read_table", "PanelInputs", "load_inputs"]
