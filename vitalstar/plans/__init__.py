"""The star model, its analyses, audits, load jobs and named jobs."""
