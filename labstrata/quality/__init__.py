"""Data quality audits that locate issues in deliveries and raw tables and measure downstream impact."""
