"""The table store and the load jobs composed from the operators."""
