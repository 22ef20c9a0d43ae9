"""Anti-money-laundering review of flagged clients using a caller-supplied chat model."""
