"""Data quality: profiles, rule checks, validation, reconciliation and audits of delivered files."""
