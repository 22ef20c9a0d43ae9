"""Graph analysis of payments between the bank's own clients."""
