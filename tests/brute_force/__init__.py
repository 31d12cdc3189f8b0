"""Naive reference implementations of the queries that SQL cannot express. They share only term lists with the library.

Each takes ``tables``, a mapping from table name to a list of row dictionaries, and returns such a list.
"""

from collections import defaultdict


def group_rows(rows, *keys):
    """Group rows by ``keys``, preserving input order. A single key is not wrapped in a tuple."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def sort_and_deduplicate(rows, *keys):
    """Sort rows by ``keys``, keeping the first row for each key."""
    return [group[0] for _, group in sorted(group_rows(rows, *keys).items())]


def pick(row, column_names, **extra_columns):
    return {name: row[name] for name in column_names.split()} | extra_columns
