"""Batch jobs over warehouse tables. Every job can be interrupted at any point and safely rerun."""
