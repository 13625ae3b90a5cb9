"""DataFrame-to-DataFrame operators: cleaning, enrichment, KPIs, checks,
reports, dashboard queries, analyses, sketches, clusters, models and the star
schema projection."""
