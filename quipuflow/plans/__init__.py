"""Business pipelines, one package per domain.

In each package, the topic modules define DataFrame transformations, `jobs` holds the entry points that
handle I/O, and `queries` runs each analysis on a directory of the standard tables. The `.sql` files
are reference implementations in plain DuckDB SQL that the tests compare results against.
"""
