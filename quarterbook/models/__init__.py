"""Statistical models of the filings, fitted and applied on the cluster."""
