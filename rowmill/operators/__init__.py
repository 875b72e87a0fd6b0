"""DataFrame operators.

Two DataFrame layouts are supported. A *ragged* DataFrame stores each row in one array column, ``fields``, alongside
any key columns, which pass through unchanged. Any other DataFrame is *typed*, with one column per field.
"""
