"""Batch jobs that write to the store. Each can be interrupted at any point and safely rerun."""
