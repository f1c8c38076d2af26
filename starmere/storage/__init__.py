"""Storage for job outputs: the processed zone, quarantine, audit log, exports and scratch tables."""
