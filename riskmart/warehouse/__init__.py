"""The star schema, the risk mart and the reports published on top of them."""
