"""Reports defined as DataFrame transformations. ``queries`` runs them against a table folder."""
