"""Text operators for preparing training corpora: scans, filters, labels, de-duplication, mixing, tokens."""
