"""Reports over the star schema: rankings, time and location breakdowns, and listener profiles."""
