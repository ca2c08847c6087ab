"""Ad analytics: clicks by region, the daily click cap and click fraud."""
