"""End-to-end cohort jobs. Each takes an input and an output folder, and writes named outputs under that folder."""
