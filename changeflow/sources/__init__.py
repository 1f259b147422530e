"""Inputs and outputs: feed tables, CSV files, stored tables, the key log, topics."""
