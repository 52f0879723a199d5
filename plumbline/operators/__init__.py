"""Table-in, table-out operators: profiles, detectors, assertions, repairs, lineage, roll-ups."""
