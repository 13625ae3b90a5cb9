"""Multi-step jobs: curation of the eight tables, the nightly run, keyed
upserts and the incremental KPI refresh."""
