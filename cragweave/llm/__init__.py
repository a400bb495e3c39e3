"""Preparing training text: deduplication, decontamination, filters, token counts, mixing and archives."""
