"""DataFrame-to-DataFrame steps of the mart: conform, build, audit, merge, report."""
