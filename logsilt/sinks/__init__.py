"""Output sinks: archive files, their commit ledger and the catalog."""
