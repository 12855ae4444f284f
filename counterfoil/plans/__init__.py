"""Jobs that run the operators against a store, in steps that are safe to interrupt and retry."""
