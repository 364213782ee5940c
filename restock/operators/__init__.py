"""DataFrame-to-DataFrame operators of the replenishment job."""
