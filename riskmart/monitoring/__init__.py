"""Transaction monitoring: anomalous amounts and suspicious temporal patterns."""
