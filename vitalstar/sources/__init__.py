"""Source manifest, layout rules, raw extract scans and the CSV format."""
