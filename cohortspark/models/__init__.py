"""Feature encoding, learners, scoring and validation."""
