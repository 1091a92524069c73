"""Bar operators: each is a ``DataFrame -> DataFrame`` function.

Modules also carry reference SQL (DuckDB dialect, over views named after the
landed tables) stating what the operators return; the tests compare both.
"""
