"""Models that infer information missing from the sheets. All are deterministic across reruns."""
