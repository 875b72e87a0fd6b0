"""Training, scoring and persistence for the seven model types.

Models are fitted with Spark ML where possible. Learned parameters are stored as plain numbers or as a table, so newly
trained and loaded models score rows the same way: with column expressions, which also support streaming, or with joins.
"""
