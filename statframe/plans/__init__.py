"""Named analyses of the survey returns, the business register and the observation store."""
