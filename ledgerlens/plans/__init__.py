"""Jobs: compositions of operators over the service's tables, one per report."""
