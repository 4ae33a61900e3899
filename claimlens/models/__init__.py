"""Models for values suppressed or not yet reported in the filings. All are fitted on the cluster, without sampling."""
