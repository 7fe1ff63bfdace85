"""DataFrame operators: parsing, reports, quantiles, snapshots, clusters and models."""
