"""cragweave: Spark jobs for hierarchical catalogs of rated, text-described items.

The worked example is a catalog of climbing areas and routes: pages are turned
into records, records into a clean catalog, the catalog into text features,
indexes, search answers, recommendations, reports and a character model for
name generation.  Every job is a DataFrame -> DataFrame function; the
``plans`` package holds the end-to-end jobs that read the stored tables.
"""

__all__ = ["session"]
