"""DataFrame operators: dedup, exclusion, events, profiles, panels, linkage and spatial jobs."""
