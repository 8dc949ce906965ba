"""Training-corpus operators: scoring, near-duplicates, decontamination, secrets, mixing, archives and search."""
