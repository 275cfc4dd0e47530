"""DataFrame-to-DataFrame operators of the audit: joins, classifiers, rollups,
views, cohorts, data-quality checks and seat provisioning."""
