"""Flows: graphs of steps defined in JSON and compiled into lazy DataFrames that Spark plans and executes."""
