"""DataFrame operators, one module per domain, plus ``ordered``: ordered scans that stay distributed."""
