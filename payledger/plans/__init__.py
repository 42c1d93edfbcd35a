"""End-to-end plans: reconciliation runs, reports, audits and quality checks."""
